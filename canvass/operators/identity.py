"""People as connected components of contact rows linked by shared keys.

Every row that shares an email or phone key is linked to the first row with
that key; rows that share none stay out of the search.  The links are then
contracted: each row joins the lowest row it is linked to, and links inside
one group disappear.  Rounds repeat on what is left, under changing orders of
the rows, so that chains shrink by a constant share too.  Rows travel as
numbers, and every round is written under the checkpoint folder, so lineage
stays one round deep.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.functions.text import normalize_email, normalize_phone
from canvass.session import new_work_dir, persist_table

MASTER_SOURCE = "master"


def contact_nodes(master: DataFrame, conformed: DataFrame) -> DataFrame:
    """``(source_id, row_no, emails, phones)``: each master or sheet row once, with its keys."""
    m = master.select(
        F.lit(MASTER_SOURCE).alias("source_id"), "row_no",
        normalize_email("email").alias("ek"), normalize_phone("phone").alias("pk"),
    )
    s = conformed.select("source_id", "row_no", F.col("email").alias("ek"), F.col("phone").alias("pk"))
    return m.unionByName(s).groupBy("source_id", "row_no").agg(
        F.collect_set("ek").alias("emails"), F.collect_set("pk").alias("phones"))


def shared_key_links(nodes: DataFrame) -> DataFrame:
    """``(a, b)``: each row ``a`` that shares a key with an earlier row, and the first row ``b`` with that key."""
    keys = nodes.select("id", F.lit("e").alias("kind"), F.explode("emails").alias("key")).unionByName(
        nodes.select("id", F.lit("p").alias("kind"), F.explode("phones").alias("key")))
    shared = keys.groupBy("kind", "key").agg(F.min("id").alias("b"), F.max("id").alias("last")).where("b < last")
    return keys.join(shared, ["kind", "key"]).where("id > b").select(F.col("id").alias("a"), "b").distinct()


def connected_groups(links: DataFrame, work_dir: str) -> DataFrame:
    """``(node, root)`` for every node of ``links (a, b)``; ``root`` is one node of its component, the same for all."""
    links = persist_table(links, f"{work_dir}/links-0")
    steps = []
    while not steps or not links.isEmpty():
        # Two rounds share an order: the first turns a group into a star around its lowest node, the second closes it.
        turn = len(steps)
        order = F.lit(random.Random((turn + 1) // 2).getrandbits(62) if turn else 0).cast("bigint")
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy(F.col("a").alias("node")).agg(F.min(F.col("b").bitwiseXOR(order)).alias("low"))
        step = persist_table(
            low.select("node", F.least("low", F.col("node").bitwiseXOR(order)).bitwiseXOR(order).alias("root")),
            f"{work_dir}/step-{turn}")
        steps.append(step)
        for side in ("a", "b"):
            to = step.select(F.col("node").alias(side), F.col("root").alias(f"{side}_root"))
            links = links.join(to, side)
        links = links.where("a_root <> b_root").select(
            F.least("a_root", "b_root").alias("a"), F.greatest("a_root", "b_root").alias("b")).distinct()
        links = persist_table(links, f"{work_dir}/links-{turn + 1}")
    roots = steps.pop()
    while steps:
        later = roots.select(F.col("node").alias("root"), F.col("root").alias("later"))
        roots = steps.pop().join(later, "root", "left").select("node", F.coalesce("later", "root").alias("root"))
    return roots


def contact_identity_clusters(master: DataFrame, conformed: DataFrame) -> DataFrame:
    """One row per master or sheet row with the smallest row of its cluster, by source id in binary order, then row."""
    work_dir = new_work_dir(master.sparkSession, "identity")
    nodes = persist_table(
        contact_nodes(master, conformed).withColumn("id", F.monotonically_increasing_id()), f"{work_dir}/nodes")
    groups = connected_groups(shared_key_links(nodes), work_dir)
    placed = persist_table(
        nodes.join(groups, nodes["id"] == groups["node"], "left").select("source_id", "row_no", "root"), f"{work_dir}/placed")
    linked = placed.where("root IS NOT NULL")
    first = linked.groupBy("root").agg(F.min(F.struct("source_id", "row_no")).alias("first"))
    alone = placed.where("root IS NULL").select(
        "source_id", "row_no", F.col("source_id").alias("cluster_source_id"), F.col("row_no").alias("cluster_row_no"))
    return linked.join(first, "root").select(
        "source_id", "row_no", F.col("first.source_id").alias("cluster_source_id"),
        F.col("first.row_no").alias("cluster_row_no")).unionByName(alone)
