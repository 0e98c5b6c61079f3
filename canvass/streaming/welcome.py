"""Welcome messages produced continuously as form responses arrive, once each.

Form sheets stream in as rows in any order.  Header rows and data rows meet in
a stream-to-stream join by form: Spark keeps headers for later responses, and
responses for a header that is still missing, in its state store.  A batch so
reads only its own rows and the state of the forms it touches.

The file sink commits each batch's messages together with the checkpoint, so a
restart neither loses nor repeats one; rows that arrive again are dropped by
their key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from canvass.operators import messaging as ops
from canvass.schemas import SHEET_ROWS
from canvass.session import configure_session, new_work_dir
from canvass.sources.sinks import path_exists
from canvass.sources.tables import read_table
from canvass.streaming.sources import configure_streams, stream_table

OUTBOX = StructType([StructField(c, LongType() if c == "row_no" else StringType()) for c in ops.OUTBOX_COLUMNS])

# The responses of one form are dealt over so many keys, each with a copy of its header.
SHARES = 32


def welcome_messages(rows: DataFrame, registry: DataFrame, templates: DataFrame) -> DataFrame:
    """The welcome outbox of a stream of sheet rows."""
    forms = ops.form_rows(rows, registry)
    headers = ops.form_columns(forms).withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    responses = forms.where(F.col("row_no") > ops.HEADER_ROW).withColumn("share", F.pmod("row_no", F.lit(SHARES)).cast("int"))
    addressed = ops.read_responses(responses.join(headers, ["source_id", "share"]))
    return ops.welcome_outbox(addressed, templates).dropDuplicates(["source_id", "row_no"]).select(*ops.OUTBOX_COLUMNS)


def start_welcome_stream(
    spark: SparkSession, sheet_rows_location: str, registry: DataFrame, templates: DataFrame,
    out_dir: str, max_files_per_trigger: int | None = None, available_now: bool = True,
):
    """Start (or resume from ``out_dir``'s checkpoint) the streaming welcome outbox."""
    configure_streams(spark)
    rows = stream_table(spark, sheet_rows_location, SHEET_ROWS, max_files_per_trigger)
    writer = welcome_messages(rows, registry, templates).writeStream.format("parquet").option(
        "path", f"{out_dir}/outbox").option("checkpointLocation", f"{out_dir}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_welcome_outbox(spark: SparkSession, out_dir: str) -> DataFrame:
    """The messages of all committed batches."""
    outbox = f"{out_dir}/outbox"
    return spark.read.schema(OUTBOX).parquet(outbox) if path_exists(spark, outbox) else spark.createDataFrame([], OUTBOX)


def welcome_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the sheet rows of ``data_dir`` to completion and return the outbox folder's rows."""
    configure_session(spark)
    out_dir = new_work_dir(spark, "welcome-stream")
    query = start_welcome_stream(
        spark, f"{data_dir.rstrip('/')}/sheet_rows.parquet",
        read_table(spark, data_dir, "sheet_sources"), read_table(spark, data_dir, "form_templates"), out_dir,
    )
    query.awaitTermination()
    return read_welcome_outbox(spark, out_dir)
