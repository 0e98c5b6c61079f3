"""Dense 1-based numbering within groups, without a single-task window.

``row_number()`` over ``Window.partitionBy(group)`` sends every row of a
group to one task; one hub or one batch can hold a large share of the rows.
Here the rows are range-partitioned on (group, order) so every task gets a
bounded slice, each slice is numbered locally, and a small table of
per-slice counts supplies the offsets.  The order must be total (include a
unique key) so retries reproduce the same numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from canvass.session import checkpoint_root
from canvass.sources.tables import broadcast_if_small


def number_within(
    df: DataFrame, group_cols: list[str], order_cols: list[Column], name: str = "seq",
) -> DataFrame:
    """Add ``name``: the 1-based rank of each row within ``group_cols`` by ``order_cols``."""
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    sort_cols = [F.col(c).asc_nulls_last() for c in group_cols] + list(order_cols)
    ranged = df.repartitionByRange(parts, *sort_cols).sortWithinPartitions(*sort_cols)
    tagged = ranged.select(
        "*",
        F.spark_partition_id().alias("_slice"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    # Freeze slice membership and positions: both branches below must see the same rows.
    tagged = tagged.checkpoint(eager=True)
    slices = tagged.groupBy("_slice", *group_cols).agg(
        F.count("*").alias("_n"), F.min("_pos").alias("_first")
    )
    before = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select(
        F.col("_slice").alias("_o_slice"),
        *[F.col(c).alias(f"_o_{i}") for i, c in enumerate(group_cols)],
        F.col("_first").alias("_o_first"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_o_offset"),
    )
    cond = [F.col("_slice") == F.col("_o_slice")] + [
        F.col(c).eqNullSafe(F.col(f"_o_{i}")) for i, c in enumerate(group_cols)
    ]
    joined = tagged.join(broadcast_if_small(offsets), cond, "inner")
    return joined.select(
        *[F.col(c) for c in df.columns],
        (F.col("_o_offset") + F.col("_pos") - F.col("_o_first") + 1).alias(name),
    )
