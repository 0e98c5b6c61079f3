"""Groups of similar items from shared keys, without expanding a group into all its pairs.

Items that share a key may be similar.  Each key first proposes one item
against the others (a star); links found merge items into components, and
from then on only pairs between different components are proposed.  When few
such pairs are left, or another star finds nothing, all of them are tested, so
no link that could change a component is missed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.llm.components import components
from canvass.session import persist_table

# Test all remaining pairs once there are at most so many for each item and key.
FEW_PAIRS = 16


class Linker:
    """One run over ``keys (key, node, ...)``, a written table.

    ``verify`` turns candidate pairs ``(a, b)`` with ``a < b`` into the
    similar ones among them; each pair reaches it once.  ``may_link`` is a
    condition on two rows ``x`` and ``y`` of ``keys`` that every similar pair
    fulfils under at least one shared key.  ``links`` that are known before,
    and the ``known_roots`` that follow from them, save the first star.
    """

    def __init__(self, keys: DataFrame, verify: Callable[[DataFrame], DataFrame], may_link: Column, work_dir: str,
                 links: DataFrame | None = None, known_roots: DataFrame | None = None):
        self.keys, self.verify, self.may_link, self.dir = keys, verify, may_link, work_dir
        self.links, self.known_roots = links, known_roots
        self.tested: DataFrame | None = None

    def _test(self, pairs: DataFrame, name: str) -> bool:
        """Verify pairs not seen before; tell whether any is a link."""
        pairs = pairs.distinct()
        if self.tested is not None:
            pairs = pairs.join(self.tested, ["a", "b"], "left_anti")
        pairs = persist_table(pairs, f"{self.dir}/{name}-pairs")
        self.tested = pairs if self.tested is None else self.tested.unionByName(pairs)
        found = persist_table(self.verify(pairs), f"{self.dir}/{name}-links")
        self.links = found if self.links is None else self.links.unionByName(found)
        return not found.isEmpty()

    def _open(self, roots: DataFrame, name: str) -> DataFrame:
        """The rows of keys that still meet several components."""
        placed = self.keys.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        several = placed.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
        return persist_table(placed.join(several.select("key"), "key"), f"{self.dir}/{name}-open")

    def _star(self, rows: DataFrame, order: Column) -> DataFrame:
        """Pairs of each key's first item in ``order`` with the others it may link to."""
        centre = rows.groupBy("key").agg(F.min_by(F.struct(*[c for c in rows.columns if c != "key"]), order).alias("s")).select("key", "s.*")
        met = rows.alias("x").join(centre.alias("y"), F.expr("x.key = y.key AND x.node <> y.node") & self.may_link)
        if "root" in rows.columns:
            met = met.where("x.root <> y.root")
        return met.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"))

    def roots(self) -> DataFrame:
        """``(node, root)`` for every linked item; root is the smallest item of its group."""
        if self.known_roots is None:
            self._test(self._star(self.keys, F.col("node")), "star-0")
        turn = 0
        while True:
            known = self.known_roots if turn == 0 else None
            roots = components(self.links, f"{self.dir}/components-{turn}") if known is None else known
            left = self._open(roots, f"turn-{turn}")
            per_key = left.groupBy("key", "root").count().groupBy("key").agg(
                F.sum("count").alias("n"), F.sum(F.col("count") * F.col("count")).alias("within"))
            rows, pairs = per_key.agg(F.sum("n"), F.sum((F.col("n") * F.col("n") - F.col("within")) / 2)).first()
            if not rows:
                return roots
            turn += 1
            if pairs <= FEW_PAIRS * rows:
                break
            # Another item for each key, so that an item missed by one star meets others.
            met = self._star(left, F.xxhash64("node", "key", F.lit(turn)))
            if not self._test(met, f"star-{turn}"):
                break
        rest = left.alias("x").join(left.alias("y"), F.expr("x.key = y.key AND x.node < y.node AND x.root <> y.root") & self.may_link)
        if self._test(rest.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")), "rest"):
            roots = components(self.links, f"{self.dir}/components-all")
        return roots
