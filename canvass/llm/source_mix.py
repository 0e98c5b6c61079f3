"""Mix sources to target weights with hash thresholds.

Every document draws a fixed ticket, a hash of its id.  Words are summed by
source and ticket range; running sums show in which range a source's budget
ends, and only that range is cut finer, until it holds one ticket.  A source
then takes all documents below its threshold: no sort, and the same choice on
every run.  A larger budget keeps all that a smaller one takes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from canvass.llm.tokens import word_counts
from canvass.session import configure_session, new_work_dir, persist_table
from canvass.sources.tables import scan_table

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MAX_REPEATS = 2

# Tickets have 60 bits, cut into 4,096 ranges a level: five levels reach single tickets.
TICKET_BITS = 60
LEVEL_BITS = 12


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pa.array(word_counts(batch.column("text")), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("source"), sizes], names=["doc_id", "source", "size"])


def source_targets(sized: DataFrame, weights: Sequence[float], share: float) -> DataFrame:
    """Per source (``key``): its size, its target in words, and how often it is taken whole.

    Sources in code-point order, null last, get the weights in turn.  A target
    stops at twice the source's size; what it can't use goes to the others by
    weight.  Equivalently, each gets its weight times one common level, or its
    limit; the level is the largest that any order-of-limits prefix implies.
    The windows see one row per source.
    """
    per_source = sized.groupBy("key", "source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    limits = per_source.withColumn("weight", weight).withColumn("limit", F.col("source_size") * MAX_REPEATS)
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "key")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(Window.partitionBy()) * share - F.coalesce(F.sum("limit").over(before), F.lit(0))) / (
        F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)))
    target = F.least(F.col("limit").cast("double"), F.col("weight") * F.max("level").over(Window.partitionBy()))
    return limits.withColumn("level", level).withColumn("target", target).select(
        "key", "source_size", "target",
        F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).alias("whole"),
    ).withColumn("left", F.col("target") - F.col("whole") * F.col("source_size"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """How many words of each document a mix by source takes.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; other columns are
    ignored.  One row per input row: ``doc_id, size, source_size, target,
    taken, repeats``.  A null or blank text has size 0 and takes 0 words.  A
    null source is a source of its own.  Rows with equal ids share a ticket
    and so are taken together.
    """
    spark = configure_session(docs.sparkSession)
    work_dir = new_work_dir(spark, "source-mix")
    rows = docs.select("doc_id", F.col("source").cast("string").alias("source"), F.col("text").cast("string").alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    sized = persist_table(
        rows.mapInArrow(_sizes, f"doc_id {id_type}, source string, size long").select(
            "*", F.coalesce(F.concat(F.lit("+"), "source"), F.lit("-")).alias("key"),
            F.shiftrightunsigned(F.xxhash64(F.lit("mix"), "doc_id"), 64 - TICKET_BITS).alias("ticket")),
        f"{work_dir}/sized")
    targets = persist_table(source_targets(sized, weights, share), f"{work_dir}/targets")

    # The open range of each source: ``at`` is its number among the ranges of this level.
    open_ranges = targets.select("key", "left", F.lit(0).cast("long").alias("at"))
    cuts = []
    for bits in range(TICKET_BITS - LEVEL_BITS, -1, -LEVEL_BITS):
        here = F.shiftright("ticket", bits + LEVEL_BITS)
        sums = sized.join(open_ranges, "key").where(here == F.col("at")).groupBy(
            "key", "left", F.shiftright("ticket", bits).alias("range")).agg(
            F.sum("size").alias("words"), F.min("ticket").alias("low"), F.max("ticket").alias("high"))
        upto = F.sum("words").over(Window.partitionBy("key").orderBy("range"))
        edges = sums.withColumn("upto", upto).where("upto > left").groupBy("key").agg(
            F.min_by(F.struct("range", "low", "high", "words", (F.col("left") - F.col("upto") + F.col("words")).alias("rest")),
                     "range").alias("edge")).select("key", "edge.*")
        edges = persist_table(edges, f"{work_dir}/edges-{bits}")
        # One ticket can't be cut: take it if that comes nearer to the target.
        cuts.append(edges.where("low = high").select(
            "key", F.when(F.col("rest") * 2 >= F.col("words"), F.col("low") + 1).otherwise(F.col("low")).alias("cut")))
        open_ranges = edges.where("low < high").select("key", F.col("rest").alias("left"), F.col("range").alias("at"))
        if open_ranges.isEmpty():
            break
    cut = cuts[0]
    for more in cuts[1:]:
        cut = cut.unionByName(more)
    plan = targets.join(cut, "key", "left")
    repeats = F.col("whole") + F.when(F.col("left") > 0, F.coalesce(F.col("ticket") < F.col("cut"), F.lit(True))).otherwise(
        F.lit(False)).cast("int")
    return sized.join(plan, "key").select(
        "doc_id", "size", "source_size", "target", (repeats * F.col("size")).alias("taken"), repeats.cast("int").alias("repeats"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents by source."""
    return mix_sources(scan_table(spark, f"{data_dir.rstrip('/')}/documents.parquet"))
