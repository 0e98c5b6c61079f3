"""A table kept in hash buckets, of which each stream batch rewrites only those it touches."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from canvass.sources.sinks import latest_snapshot
from canvass.streaming.sources import batch_version, previous_version

BUCKETS = 64


def bucket_of(*columns: str) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(BUCKETS)).cast("int")


class BucketedTable:
    """Buckets as of each batch.

    A batch writes its buckets into a folder of its own.  Last it writes the
    list of every bucket's newest folder, as the table's next version; until
    then readers see the version before.  A replayed batch starts from the
    version that its first attempt started from and writes the same again.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark, self.root, self.schema = spark, root, schema

    def _folders(self, batch_id: int | None) -> dict[int, int]:
        """The batch that last wrote each bucket that has rows, before ``batch_id`` or up to now."""
        index = f"{self.root}/index"
        path = latest_snapshot(self.spark, index) if batch_id is None else previous_version(self.spark, index, batch_id)
        return {r["bucket"]: r["batch"] for r in self.spark.read.parquet(path).collect()} if path else {}

    def _read(self, folders: dict[int, int]) -> DataFrame:
        paths = [f"{self.root}/rows/batch={batch}/bucket={bucket}" for bucket, batch in sorted(folders.items())]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def read(self) -> DataFrame:
        """The whole table as of now."""
        return self._read(self._folders(None))

    def read_before(self, batch_id: int, buckets: Iterable[int]) -> DataFrame:
        """Some buckets as they were before a batch."""
        wanted = set(buckets)
        return self._read({k: v for k, v in self._folders(batch_id).items() if k in wanted})

    def write(self, rows: DataFrame, bucket: Column, batch_id: int, buckets: Iterable[int]) -> DataFrame:
        """Replace ``buckets`` by ``rows`` and return them as written."""
        path = f"{self.root}/rows/batch={batch_id}"
        rows.withColumn("bucket", bucket).repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(path)
        written = self.spark.read.schema(StructType([*self.schema.fields, StructField("bucket", IntegerType())])).parquet(path)
        folders = {k: v for k, v in self._folders(batch_id).items() if k not in set(buckets)}
        folders |= {r["bucket"]: batch_id for r in written.select("bucket").distinct().collect()}
        index = self.spark.createDataFrame(list(folders.items()), "bucket int, batch long")
        index.coalesce(1).write.mode("overwrite").parquet(batch_version(f"{self.root}/index", batch_id))
        return written.drop("bucket")
