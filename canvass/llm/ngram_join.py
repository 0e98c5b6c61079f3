"""Documents whose word n-gram sets have a Jaccard similarity above a threshold.

Rare-first prefix filtering: if two sets are similar enough, they share an
n-gram among the first few of each, in any order common to all sets.  Putting
rare n-grams first makes chance meetings few.  Sets that meet pass length,
positional and suffix filters, and each remaining pair is verified once on
its whole texts.

Equal sets are one item from the start, and large groups of similar ones are
linked without expanding them into all pairs (see ``linking``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.llm.bits import BITS, in_bitmap, slot, slot_bitmap
from canvass.llm.counting import as_blocks, total_counts
from canvass.llm.linking import Linker
from canvass.llm.tokens import gram_hashes, mix, word_chunks
from canvass.session import configure_session, new_work_dir, persist_table
from canvass.sources.tables import scan_table

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80

# Frequencies are counted in a fixed number of hash buckets: 4 MB for any corpus.
# Sharing a bucket only changes the order of n-grams, never which pairs are found.
COUNT_BITS = 20
# Bins of the suffix filter: sets are compared by how many n-grams fall in each.
PROFILE_BINS = 32


def _sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of every text."""
    for chunk in word_chunks(texts):
        grams, at = gram_hashes(chunk.hashes(), chunk.bounds, words)
        for k in range(len(at) - 1):
            yield np.unique(grams[at[k]:at[k + 1]])


def _set_id(grams: np.ndarray) -> int:
    return int((mix(grams).sum(dtype=np.uint64) ^ mix(np.uint64([len(grams)]))[0]).view(np.int64))


def _describe(words: int):
    """Per document its set's identity, size and profile; per task its n-gram counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNT_BITS, np.uint32)
        for batch in batches:
            ids, sizes, profiles = [], [], []
            for grams in _sets(batch.column("text"), words):
                sizes.append(len(grams))
                ids.append(_set_id(grams) if len(grams) else None)
                np.add.at(counts, grams >> np.uint64(64 - COUNT_BITS), 1)
                bins = np.bincount((grams & np.uint64(PROFILE_BINS - 1)).astype(np.int64), minlength=PROFILE_BINS)
                profiles.append(bins.astype(np.uint32).tobytes() if len(grams) else None)
            n = len(ids)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(profiles, pa.binary()), pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())],
                names=["doc_id", "set_id", "size", "profile", "block", "counts"])
        blocks = as_blocks(counts)
        none = pa.nulls(len(blocks), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [none, none, none, pa.nulls(len(blocks), pa.binary()), *blocks.columns],
            names=["doc_id", "set_id", "size", "profile", "block", "counts"])

    return run


def _prefixes(words: int, percent: int, frequencies, repeated=None):
    """The rarest n-grams of every set: enough that two similar sets must share one.

    With a bitmap of ``repeated`` n-grams, the others stay at home.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = frequencies.value
        seen: set[int] = set()
        for batch in batches:
            out: list[tuple[np.ndarray, int, int]] = []
            for grams in _sets(batch.column("text"), words):
                n = len(grams)
                if not n or (key := _set_id(grams)) in seen:
                    continue
                seen.add(key)
                length = n - -(-percent * n // 100) + 1
                order = np.lexsort((grams, counts[grams >> np.uint64(64 - COUNT_BITS)]))
                first = grams[order[:length]]
                places = np.arange(length, dtype=np.int32)
                if repeated is not None:
                    shared = in_bitmap(repeated.value, first >> np.uint64(64 - BITS))
                    first, places = first[shared], places[shared]
                out.append((first, places, key, n))
            if out:
                lengths = [len(g) for g, _, _, _ in out]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([g for g, _, _, _ in out]).view(np.int64)),
                     pa.array(np.repeat([k for _, _, k, _ in out], lengths)),
                     pa.array(np.repeat([n for _, _, _, n in out], lengths).astype(np.int32)),
                     pa.array(np.concatenate([p for _, p, _, _ in out]))],
                    names=["key", "node", "size", "place"])

    return run


def _texts_of(words: int, bitmap):
    """The texts of rows in the bitmap, each with its set's identity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").filter(pa.array(in_bitmap(bitmap.value, batch.column("_slot").to_numpy())))
            ids = [_set_id(g) if len(g) else None for g in _sets(texts, words)]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), texts], names=["node", "text"])

    return run


def _verify(words: int, percent: int):
    """Keep the pairs whose whole sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = batch.column("a").to_numpy(), batch.column("b").to_numpy()
            keep = np.zeros(len(a), bool)
            known: tuple[int | None, np.ndarray] = (None, np.zeros(0, np.uint64))
            rights = _sets(batch.column("text_b"), words)
            left_texts = batch.column("text_a")
            for k, right in enumerate(rights):
                if known[0] != a[k]:
                    known = (a[k], next(_sets(left_texts.slice(k, 1), words)))
                left = known[1]
                both = len(np.intersect1d(left, right, assume_unique=True))
                keep[k] = 100 * both >= percent * (len(left) + len(right) - both)
            yield pa.RecordBatch.from_arrays([pa.array(a[keep]), pa.array(b[keep])], names=["a", "b"])

    return run


def _suffix_filter(percent: int):
    """Drop pairs whose profiles already rule out enough shared n-grams."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            if len(f):
                left = np.frombuffer(b"".join(f["profile_a"]), np.uint32).reshape(len(f), -1).astype(np.int64)
                right = np.frombuffer(b"".join(f["profile_b"]), np.uint32).reshape(len(f), -1).astype(np.int64)
                most = np.minimum(left, right).sum(axis=1)
                f = f[(100 + percent) * most >= percent * (left.sum(axis=1) + right.sum(axis=1))]
            yield f[["a", "b"]]

    return run


def similar_documents(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Group documents whose n-gram sets have a Jaccard similarity of ``percent``/100 or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  One row
    per input row: ``doc_id, n_shingles, component_id`` (the smallest doc_id
    reachable by links).  A null or blank text has an empty set, links with
    nothing and is its own component.  Repeated rows stay; rows that share an
    id but not a text are judged apart.  A null doc_id takes part, and names a
    component only when no member has an id.
    """
    spark = configure_session(docs.sparkSession)
    work_dir = new_work_dir(spark, "ngram-join")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    described = persist_table(docs.mapInArrow(
        _describe(words), "doc_id long, set_id long, size long, profile binary, block int, counts binary"), f"{work_dir}/described")
    frequencies = spark.sparkContext.broadcast(total_counts(described.where("block IS NOT NULL"), 1 << COUNT_BITS))

    texts, schema = docs.select("text"), "key long, node long, size int, place int"
    repeated = persist_table(
        texts.mapInArrow(_prefixes(words, percent, frequencies), schema)
        .groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high"))
        .where("low < high").select("key"), f"{work_dir}/repeated")
    shared = spark.sparkContext.broadcast(slot_bitmap(repeated.select(slot(F.col("key")).alias("slot"))))
    postings = persist_table(
        texts.mapInArrow(_prefixes(words, percent, frequencies, shared), schema).join(repeated, "key").distinct(),
        f"{work_dir}/postings")

    sets = persist_table(
        described.where("set_id IS NOT NULL").withColumnRenamed("set_id", "node")
        .join(postings.select("node").distinct(), "node", "left_semi")
        .groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.max("profile").alias("profile")), f"{work_dir}/sets")
    bitmap = spark.sparkContext.broadcast(slot_bitmap(sets.select(slot(F.xxhash64("doc_id")).alias("slot"))))
    # A row that is in the bitmap by chance does no harm: no pair names its set.
    met = persist_table(
        docs.select("text", slot(F.xxhash64("doc_id")).alias("_slot")).mapInArrow(_texts_of(words, bitmap), "node long, text string")
        .dropDuplicates(["node"]), f"{work_dir}/texts")

    def verify(pairs: DataFrame) -> DataFrame:
        for side in ("a", "b"):
            pairs = pairs.join(sets.select(F.col("node").alias(side), F.col("profile").alias(f"profile_{side}")), side)
        close = pairs.mapInPandas(_suffix_filter(percent), "a long, b long")
        for side in ("b", "a"):
            close = close.join(met.select(F.col("node").alias(side), F.col("text").alias(f"text_{side}")), side)
        return close.select("a", "b", "text_a", "text_b").mapInArrow(_verify(words, percent), "a long, b long")

    # Length filter, and positional filter: the n-grams from the first shared one on must suffice.
    shared_at_most = F.least(F.expr("x.size - x.place"), F.expr("y.size - y.place"))
    may_link = F.expr(f"100 * least(x.size, y.size) >= {percent} * greatest(x.size, y.size)") & (
        shared_at_most * (100 + percent) >= percent * F.expr("x.size + y.size"))
    roots = Linker(postings, verify, may_link, work_dir).roots().withColumnRenamed("node", "set_id")
    members = described.where("block IS NULL").select("doc_id", "set_id", "size").join(roots, "set_id", "left").withColumn(
        "root", F.coalesce("root", "set_id"))
    names = members.where("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return members.join(names, "root", "left").select(
        "doc_id", F.col("size").alias("n_shingles"),
        F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-copy groups over all documents: five-word shingles, similarity 0.8."""
    return similar_documents(scan_table(spark, f"{data_dir.rstrip('/')}/documents.parquet"))
