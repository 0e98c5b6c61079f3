"""Connected components of an edge table, as grouped minima and joins.

Works on any orderable node type.  Every round is written under the shared
checkpoint folder, so lineage stays one round deep.  Labels only ever
decrease, so the loop ends by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.session import persist_table


def components(edges: DataFrame, work_dir: str) -> DataFrame:
    """``(node, root)`` for every node of ``edges (a, b)``; root is the component's smallest node.

    A hub linked to very many nodes is safe: minima are combined before the
    shuffle, and the joins can be split by adaptive execution.
    """
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = persist_table(both.where("a <> b").distinct(), f"{work_dir}/edges")
    labels = persist_table(
        both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
        .select("node", F.least("node", "b").alias("root")),
        f"{work_dir}/labels-0",
    )
    step = 0
    while True:
        step += 1
        via = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("root").alias("via"))
        near = labels.join(via, labels["node"] == via["a"]).select("node", F.col("root").alias("was"),
                                                                   F.least("root", "via").alias("root"))
        hop = labels.select(F.col("node").alias("_at"), F.col("root").alias("_next"))
        moved = near.join(hop, near["root"] == hop["_at"]).select("node", "was", F.least("root", "_next").alias("root"))
        moved = persist_table(moved, f"{work_dir}/labels-{step}")
        labels = moved.select("node", "root")
        if moved.where("root < was").isEmpty():
            return labels
