"""Running totals within groups that stay balanced when one group is huge.

``sum(...).over(Window.partitionBy(g).orderBy(o))`` sends a whole group to
one task.  Here rows are range-partitioned on (group, order) into bounded
slices, running sums are computed inside each (slice, group) piece, and a
small per-slice totals table supplies what earlier slices of the same group
contributed.  The order must be total (end with a unique key).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from canvass.session import checkpoint_root
from canvass.sources.tables import broadcast_if_small


def running_totals(
    df: DataFrame, group_cols: list[str], order_cols: list[Column], values: dict[str, Column],
    include_current: bool = False,
) -> DataFrame:
    """Add, for each ``name -> expr`` in ``values``, the sum of ``expr`` over the
    group's earlier rows (and the current row when ``include_current``)."""
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    sort_cols = [F.col(c).asc_nulls_last() for c in group_cols] + list(order_cols)
    tagged = (
        df.select("*", *[expr.cast("bigint").alias(f"_v_{name}") for name, expr in values.items()])
        .repartitionByRange(parts, *sort_cols)
        .withColumn("_slice", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    upper = Window.currentRow if include_current else -1
    within = Window.partitionBy("_slice", *group_cols).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, upper
    )
    local = tagged.select(
        "*", *[F.coalesce(F.sum(f"_v_{n}").over(within), F.lit(0)).alias(f"_l_{n}") for n in values]
    )
    totals = tagged.groupBy("_slice", *group_cols).agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in values])
    earlier = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        F.col("_slice").alias("_o_slice"),
        *[F.col(c).alias(f"_o_{i}") for i, c in enumerate(group_cols)],
        *[F.coalesce(F.sum(f"_t_{n}").over(earlier), F.lit(0)).alias(f"_o_{n}") for n in values],
    )
    cond = [F.col("_slice") == F.col("_o_slice")] + [
        F.col(c).eqNullSafe(F.col(f"_o_{i}")) for i, c in enumerate(group_cols)
    ]
    joined = local.join(broadcast_if_small(offsets), cond, "inner")
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[(F.col(f"_o_{n}") + F.col(f"_l_{n}")).alias(n) for n in values],
    )
