"""Exported sheets (one CSV file per sheet) loaded into one grid table.

Spark's CSV reader has no row index and skips blank lines, but a sheet's row
position is data here (first match, last response, header row).  So each file
is parsed by one task with Python's RFC 4180 reader inside ``mapInPandas``:
every line keeps its 1-based position, empty cells stay empty strings, and an
empty line is a row with no cells.  Rows leave the task as they are read, some
thousand at a time, so a sheet's size doesn't matter for memory.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator
from itertools import batched
from typing import BinaryIO

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from canvass.schemas import SHEET_ROWS
from canvass.sources.tables import broadcast_if_small

ROWS_PER_BATCH = 4096


def parse_sheet(stream: BinaryIO) -> Iterator[list[str]]:
    """The rows of one CSV file in turn, blank lines included as empty rows."""
    csv.field_size_limit(2**31 - 1)  # a cell may be of any length
    return csv.reader(io.TextIOWrapper(stream, encoding="utf-8", newline=""))


def _parse_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    from pyarrow import fs

    for files in batches:
        for path, source_id in zip(files["path"], files["source_id"]):
            filesystem, inner = fs.FileSystem.from_uri(path)
            with filesystem.open_input_stream(inner) as stream:
                for rows in batched(enumerate(parse_sheet(stream), 1), ROWS_PER_BATCH):
                    numbers, cells = zip(*rows, strict=True)
                    yield pd.DataFrame({"source_id": source_id, "row_no": numbers, "cells": cells})


def sheet_files(spark: SparkSession, location: str, suffix: str = ".csv") -> DataFrame:
    """``(path, source_id)`` of every ``*<suffix>`` file under ``location``; nothing is opened.

    The source id is the file name without the suffix.
    """
    listing = spark.read.format("binaryFile").option("pathGlobFilter", f"*{suffix}").load(location)
    name = F.regexp_extract("path", r"([^/]+)$", 1)
    return listing.select("path", F.substring(name, F.lit(1), F.length(name) - len(suffix)).alias("source_id"))


def parse_sheets(files: DataFrame) -> DataFrame:
    """The rows ``(source_id, row_no, cells)`` of listed files, each file read by its own task."""
    numbered = files.select("path", "source_id", F.row_number().over(Window.orderBy("path")).alias("_idx"))
    count = numbered.count()
    if count == 0:
        return files.sparkSession.createDataFrame([], SHEET_ROWS)
    one_per_task = numbered.repartitionByRange(count, "_idx").select("path", "source_id")
    return one_per_task.mapInPandas(_parse_files, SHEET_ROWS)


def read_sheets(spark: SparkSession, location: str, suffix: str = ".csv") -> DataFrame:
    """Read every ``*<suffix>`` file under ``location`` into ``(source_id, row_no, cells)``."""
    return parse_sheets(sheet_files(spark, location, suffix))


def select_sources(rows: DataFrame, registry: DataFrame) -> DataFrame:
    """Restrict listed files or sheet rows to registered sheets, and add the
    registry's other columns (a hub's name, a source's position) to them."""
    return rows.join(broadcast_if_small(registry), "source_id")


def sheet_to_table(
    grid: DataFrame, skip_rows: int, schema, key_cols: tuple[str, ...] = ("source_id", "row_no"),
) -> DataFrame:
    """Name and type a positional sheet: drop the first ``skip_rows`` rows,
    then read cell ``i`` as field ``i`` of ``schema``.

    Missing and empty cells are NULL; a cell that does not convert to its
    field's type is NULL rather than failing the job.
    """
    cells = F.col("cells")
    fields = [
        F.nullif(F.get(cells, F.lit(i)), F.lit("")).try_cast(field.dataType).alias(field.name)
        for i, field in enumerate(schema.fields)
    ]
    return grid.where(F.col("row_no") > skip_rows).select(*key_cols, *fields)
