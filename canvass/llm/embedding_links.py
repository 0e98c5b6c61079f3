"""Link near-equal embeddings by counting collisions of one-dimensional projections.

Vectors are projected on many random directions.  Around a query's value on
each sorted projection lies a window; near vectors fall into most windows, far
ones into few.  Pairs that collide often enough are verified by their cosine.
Window width and count follow from the wanted recall at the threshold itself,
where it is hardest.

Only vectors of one label meet.  A large label is first cut in halves at the
medians of some projections; vectors just below a cut are also sent across, as
guests, so that near pairs still meet.  What can't be cut this way, such as a
crowd of near copies, is compared block by block.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log, sqrt
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.llm.components import components
from canvass.session import configure_session, new_work_dir, persist_table
from canvass.sources.tables import scan_table

COSINE = 0.98
PROJECTIONS = 24
RECALL = 0.995
BLOCK_ROWS = 2048
MAX_CUTS = 24
# How far below a cut guests are taken, in standard deviations of a projected
# difference of two vectors at the threshold; cutting shrinks a half by GAIN.
GUEST_WIDTH = 2.0
GAIN = 1.7


def _directions(size: int, count: int, seed: int) -> np.ndarray:
    return np.random.Generator(np.random.PCG64([size, seed])).standard_normal((size, count))


def calibrate(cosine: float, projections: int, recall: float) -> tuple[float, int]:
    """Half width of the windows, and how many must collide.

    The projected difference of two unit vectors at distance d is normal with
    deviation d, so the number of collisions is binomial.
    """
    distance = sqrt(2 - 2 * cosine)
    width = 1.5 * distance
    hit = 2 * NormalDist().cdf(1.5) - 1
    chance, need = 1.0, 0
    term = (1 - hit) ** projections
    while chance - term >= recall:
        chance -= term
        need += 1
        term *= (projections - need + 1) / need * hit / (1 - hit)
    return width, need


def _unit(vectors: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    x = np.stack(vectors.to_numpy()).astype(np.float64)
    return x, np.sqrt((x * x).sum(axis=1))


def _place(cuts: int, cosine: float):
    """Values of the cutting projections for vectors of any length."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            for size, part in f.groupby("size"):
                x, norm = _unit(part["embedding"])
                values = (x / norm[:, None]) @ _directions(int(size), max(1, cuts), 1)
                yield part.assign(at=list(values))

    return run


def _spread(cuts: int, cosine: float):
    """One row for each cell that a vector belongs to or visits."""
    margin = GUEST_WIDTH * sqrt(2 - 2 * cosine)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            if not len(f):
                continue
            below = np.stack(f["at"].to_numpy()) - np.stack(f["medians"].to_numpy())
            wanted = f["cuts"].to_numpy()
            row = np.arange(len(f))
            cell, guest = np.zeros(len(f), np.int64), np.zeros(len(f), np.int64)
            for k in range(cuts):
                gap, cut = below[row, k], wanted[row] > k
                visits = cut & (gap < 0) & (gap >= -margin)
                home = cell | ((cut & (gap >= 0)).astype(np.int64) << k)
                cell = np.concatenate([home, cell[visits] | 1 << k])
                guest = np.concatenate([guest, guest[visits] | 1 << k])
                row = np.concatenate([row, row[visits]])
            yield f[["node", "label", "size", "embedding", "copies"]].iloc[row].assign(cell=cell, guest=guest)

    return run


def _link(cosine: float):
    width, need = calibrate(cosine, PROJECTIONS, RECALL)

    def run(f: pd.DataFrame) -> pd.DataFrame:
        """Links within one cell or pair of blocks: per vector their number and one step towards its group."""
        x, norm = _unit(f["embedding"])
        node, guest, copies = (f[c].to_numpy() for c in ("node", "guest", "copies"))
        block, same = f["block"].to_numpy(), f["low"].iloc[0] == f["high"].iloc[0]
        values = (x / norm[:, None]) @ _directions(x.shape[1], PROJECTIONS, 2)
        order = np.argsort(values, axis=0, kind="stable")
        ranked = np.take_along_axis(values, order, axis=0)
        low = np.stack([np.searchsorted(r, v - width, "left") for r, v in zip(ranked.T, values.T, strict=True)], axis=1)
        high = np.stack([np.searchsorted(r, v + width, "right") for r, v in zip(ranked.T, values.T, strict=True)], axis=1)
        columns = np.ascontiguousarray(order.T)
        near, links = [], np.zeros(len(f), np.int64)
        for q in range(len(f)):
            met = np.concatenate([columns[p, low[q, p]:high[q, p]] for p in range(PROJECTIONS)])
            found = np.flatnonzero(np.bincount(met, minlength=len(f)) >= need)
            # A pair counts where at least one of the two is at home, and in one pair of blocks.
            found = found[(found != q) & (guest[found] & guest[q] == 0) & (same | (block[found] != block[q]))]
            found = found[(x[found] @ x[q]) / (norm[found] * norm[q]) >= cosine]
            near.append(found)
            links[q] = copies[found].sum()
        towards, seen = np.full(len(f), -1), np.zeros(len(f), bool)
        for start in range(len(f)):
            stack = [] if seen[start] else [start]
            seen[start] = True
            while stack:
                q = stack.pop()
                new = near[q][~seen[near[q]]]
                seen[new], towards[new] = True, q
                stack.extend(new.tolist())
        out = pd.DataFrame({"node": node, "links": links, "towards": np.where(towards >= 0, node[towards], node)})
        return out[out["links"] > 0]

    return run


def link_embeddings(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Group vectors of one label whose cosine is ``cosine`` or more.

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label``; other columns
    are ignored.  One row per input row: ``vec_id, n_links`` (other rows
    linked directly), ``component_id`` (smallest vec_id reachable by links),
    ``kept`` (whether it is the row itself).  A null label, and a vector that
    is null, empty, zero or holds null or non-finite values, links with
    nothing; so do vectors of different lengths.  Repeated rows link with each other.
    """
    spark = configure_session(vectors.sparkSession)
    work_dir = new_work_dir(spark, "embedding-links")
    values = F.col("embedding").cast("array<double>")
    sound = F.col("label").isNotNull() & F.coalesce(F.size("embedding") > 0, F.lit(False)) & F.coalesce(F.forall(
        values, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))), F.lit(False)) & F.coalesce(
        F.exists(values, lambda v: v != 0), F.lit(False))
    rows = vectors.select("vec_id", "label", values.alias("embedding"), sound.alias("sound")).withColumn(
        "node", F.when(F.col("sound"), F.xxhash64("label", "embedding")))
    nodes = persist_table(
        rows.where("sound").groupBy("node").agg(
            F.count("*").alias("copies"), F.min("vec_id").alias("first"), F.first("label").alias("label"),
            F.first("embedding").alias("embedding")).withColumn("size", F.size("embedding")), f"{work_dir}/nodes")

    # Cut each label until its cells have about BLOCK_ROWS rows.
    counts = nodes.groupBy("label", "size").count()
    largest = counts.agg(F.max("count")).first()[0] or 0
    cuts = min(MAX_CUTS, max(0, ceil(log(max(1, largest) / BLOCK_ROWS) / log(GAIN))))
    label = nodes.schema["label"].dataType.simpleString()
    base = f"node long, label {label}, size int, embedding array<double>, copies long"
    placed = persist_table(nodes.select("node", "label", "size", "embedding", "copies").mapInPandas(
        _place(cuts, cosine), base + ", at array<double>"), f"{work_dir}/placed")
    plan = placed.groupBy("label", "size").agg(
        F.array(*[F.percentile_approx(F.get("at", F.lit(k)), 0.5) for k in range(max(1, cuts))]).alias("medians"),
        F.greatest(F.lit(0), F.least(F.lit(MAX_CUTS), F.ceil(F.log(F.count("*") / BLOCK_ROWS) / log(GAIN)))).cast("int").alias("cuts"))
    spread = persist_table(placed.join(plan, ["label", "size"]).mapInPandas(
        _spread(cuts, cosine), base + ", cell long, guest long"), f"{work_dir}/cells")
    cell = ["label", "size", "cell"]
    blocks = spread.groupBy(*cell).agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64(F.lit("block"), "node"), F.col("blocks")).cast("int")
    paired = spread.join(blocks, cell).withColumn("block", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    found = persist_table(
        paired.groupBy(*cell, "low", "high").applyInPandas(_link(cosine), "node long, links long, towards long"), f"{work_dir}/links")

    roots = components(found.select(F.col("node").alias("a"), F.col("towards").alias("b")), work_dir)
    linked = nodes.select("node", "copies", "first").join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(
        roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = linked.groupBy("root").agg(F.min("first").alias("component_id"))
    of_node = linked.join(names, "root").select(
        "node", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id")
    return rows.select("vec_id", "node").join(of_node, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"),
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-equal groups of all embeddings."""
    return link_embeddings(scan_table(spark, f"{data_dir.rstrip('/')}/embeddings.parquet"))
