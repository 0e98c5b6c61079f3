"""Remove byte strings that occur more than once in a corpus.

A byte goes if a string of 200 bytes that covers it also starts anywhere else.
To find such strings without comparing all positions, each string of 200 bytes
names one anchor: the smallest hash among the 40-byte strings inside it.  Equal
strings name equal anchors, so only strings with an anchor that occurs again
travel, cut out as short passages, and equal ones meet in one task.  There,
every string of 200 bytes is counted by its hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.llm.bits import BITS, in_bitmap, slot, slot_bitmap
from canvass.llm.tokens import ByteHashes, mix, text_bytes
from canvass.session import configure_session, new_work_dir, persist_table
from canvass.sources.tables import scan_table

LENGTH = 200
ANCHOR = 40
_PLACE_BITS = np.uint64(28)


def _anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of string starts with one anchor: first start, number of starts, anchor hash."""
    starts = len(data) - LENGTH + 1
    if starts <= 0:
        none = np.zeros(0, np.int64)
        return none, none, none.astype(np.uint64)
    hashes = ByteHashes(data)(np.arange(len(data) - ANCHOR + 1), ANCHOR)
    # The place in the low bits makes the leftmost of equal hashes the smallest.
    ranked = (hashes >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
    width = LENGTH - ANCHOR + 1
    padded = np.full(-(-len(ranked) // width) * width, np.iinfo(np.uint64).max)
    padded[:len(ranked)] = ranked
    table = padded.reshape(-1, width)
    upto = np.minimum.accumulate(table, axis=1).ravel()
    since = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(since[:starts], upto[width - 1:width - 1 + starts])
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    places = (least[first] & np.uint64((1 << 28) - 1)).astype(np.int64)
    # The smallest hashes crowd at the low end, where a bitmap would soon be full: spread them again.
    return first, np.diff(np.concatenate([first, [starts]])), mix(hashes[places])


def _texts(texts: pa.Array) -> Iterator[np.ndarray]:
    flat, bounds = text_bytes(texts)
    for lo, hi in zip(bounds[:-1], bounds[1:], strict=True):
        yield flat[lo:hi]


def _anchor_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = np.concatenate([np.zeros(0, np.uint64), *(_anchors(data)[2] for data in _texts(batch.column("text")))])
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64))], names=["anchor"])


def _passages(repeated):
    """The passages around anchors that occur again."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, firsts, keys, parts = [], [], [], []
            for row, data in zip(batch.column("row").to_pylist(), _texts(batch.column("text")), strict=True):
                first, count, key = _anchors(data)
                for k in np.flatnonzero(in_bitmap(repeated.value, key >> np.uint64(64 - BITS))):
                    parts.append(data[first[k]:first[k] + count[k] + LENGTH - 1].tobytes())
                    firsts.append(first[k])
                    keys.append(key[k])
                    rows.append(row)
                if len(parts) > 20_000:
                    yield _passage_batch(rows, firsts, keys, parts)
                    rows, firsts, keys, parts = [], [], [], []
            yield _passage_batch(rows, firsts, keys, parts)

    return run


def _passage_batch(rows, firsts, keys, parts) -> pa.RecordBatch:
    """Passages to send.  Of equal ones only the first travels, marked as repeated; the others are settled here."""
    sizes, seen, again = [len(p) for p in parts], {}, np.zeros(len(parts), bool)
    keys = np.array(keys, np.uint64).view(np.int64)
    for k, part in enumerate(parts):
        if (known := seen.setdefault(part, k)) != k:
            again[known] = again[k] = True
            keys[k], parts[k] = rows[k] ^ k, None  # nothing to meet: spread them
    return pa.RecordBatch.from_arrays(
        [pa.array(rows, pa.int64()), pa.array(firsts, pa.int64()), pa.array(sizes, pa.int64()), pa.array(keys), pa.array(again),
         pa.array(parts, pa.binary())], names=["row", "first", "size", "anchor", "again", "passage"])


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of string starts whose strings occur again.  Equal strings are all in this task."""
    rows, firsts, counts, known, hashes = [], [], [], [], [np.zeros(0, np.uint64)]
    for batch in batches:
        settled = batch.filter(pc.is_null(batch.column("passage")))
        low = settled.column("first").to_numpy()
        yield pa.RecordBatch.from_arrays(
            [settled.column("row"), pa.array(low), pa.array(low + settled.column("size").to_numpy())], names=["row", "low", "high"])
        batch = batch.filter(pc.is_valid(batch.column("passage")))
        if not len(batch):
            continue
        passages = batch.column("passage").cast(pa.large_binary())
        flat, bounds = _binary_bytes(passages)
        size = np.diff(bounds) - LENGTH + 1
        rows.append(batch.column("row").to_numpy())
        firsts.append(batch.column("first").to_numpy())
        counts.append(size)
        known.append(batch.column("again").to_numpy(zero_copy_only=False))
        step = 4096  # passages hashed at a time
        for k in range(0, len(size), step):
            lo, n = bounds[:-1][k:k + step], size[k:k + step]
            within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            hashes.append(ByteHashes(flat[lo[0]:bounds[min(k + step, len(size))]])(np.repeat(lo - lo[0], n) + within, LENGTH))
    if not rows:
        return
    row, first, count, strings = np.concatenate(rows), np.concatenate(firsts), np.concatenate(counts), np.concatenate(hashes)
    order = np.argsort(strings, kind="stable")
    equal = strings[order[1:]] == strings[order[:-1]]
    again = np.repeat(np.concatenate(known), count)
    again[order[1:]] |= equal
    again[order[:-1]] |= equal
    edge = np.zeros(len(strings) + 1, bool)
    begins = np.cumsum(count) - count
    edge[begins] = edge[-1] = True
    opens = np.flatnonzero(again & (edge[:-1] | ~np.concatenate([[False], again[:-1]])))
    closes = np.flatnonzero(again & (edge[1:] | ~np.concatenate([again[1:], [False]])))
    passage = np.searchsorted(begins, opens, "right") - 1
    low = first[passage] + opens - begins[passage]
    yield pa.RecordBatch.from_arrays([pa.array(row[passage]), pa.array(low), pa.array(low + closes - opens + LENGTH)],
                                     names=["row", "low", "high"])


def _binary_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a large binary array, and each value's bounds."""
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[values.offset:values.offset + len(values) + 1]
    return (np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)), bounds


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out: list[tuple[int, int, int, bytes]] = []
        for data, runs in zip(_texts(batch.column("text")), batch.column("runs").to_pylist(), strict=True):
            change = np.zeros(len(data) + 1, np.int64)
            for run in runs or []:
                change[run["low"]] += 1
                change[run["high"]] -= 1
            gone = np.cumsum(change[:-1]) > 0
            spans = int(np.count_nonzero(gone & ~np.concatenate([[False], gone[:-1]]))) if len(gone) else 0
            out.append((len(data), int(gone.sum()), spans, data[~gone].tobytes()))
        sizes, removed, spans, kept = zip(*out, strict=True) if out else ((), (), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()),
             pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string()), pa.array(kept, pa.binary())],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def cut_repeated_bytes(docs: DataFrame) -> DataFrame:
    """Cut every string of 200 bytes that also starts elsewhere, wherever that is.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  One row
    per input row: ``doc_id, n_bytes, n_removed, n_spans`` (runs of removed
    bytes), ``kept_sha256`` and ``kept``, the remaining bytes.  A null text
    counts as empty.  Repeated rows repeat each other's text, so both lose it.
    """
    spark = configure_session(docs.sparkSession)
    work_dir = new_work_dir(spark, "repeated-bytes")
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).withColumn(
        "row", F.xxhash64("doc_id", "text"))
    repeated = texts.select("text").mapInArrow(_anchor_keys, "anchor long").groupBy("anchor").count().where("count > 1")
    bitmap = spark.sparkContext.broadcast(slot_bitmap(repeated.select(slot(F.col("anchor")).alias("slot"))))
    passages = texts.select("row", "text").mapInArrow(
        _passages(bitmap), "row long, first long, size long, anchor long, again boolean, passage binary")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    runs = persist_table(
        passages.repartition(parts, "anchor").mapInArrow(_repeats, "row long, low long, high long"), f"{work_dir}/runs")
    of_row = runs.distinct().groupBy("row").agg(F.collect_list(F.struct("low", "high")).alias("runs"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.join(of_row, "row", "left").select("doc_id", "text", "runs").mapInArrow(
        _cut, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document, as counts and a digest."""
    return cut_repeated_bytes(scan_table(spark, f"{data_dir.rstrip('/')}/documents.parquet")).drop("kept")
