"""Collocations: phrases whose words occur together far more often than apart.

Phrases grow from left to right.  The counts of a phrase's beginning bound the
score of everything that continues it, so only beginnings that can still reach
a language's best phrases are continued, best bound first:

1. Count words, then pairs of words that are frequent enough themselves.
2. Set each language's level at the score of its 2,000th best pair, and
   continue the pairs whose bound reaches it.  This also settles which pairs
   above the level are part of a longer phrase that replaces them.
3. Where fewer than 2,000 phrases are left above the level, lower it and
   continue the pairs that now qualify.  Otherwise nothing further down can
   come into the result, ties included.

Each step reads the texts once.  Tasks send counts of distinct phrases, never
the texts, and bitmaps of bounded size hold back phrases that can't qualify.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from canvass.llm.bits import bits_for, in_bitmap, slot, slot_bitmap
from canvass.llm.tokens import WordChunk, mix, text_bytes
from canvass.session import configure_session, new_work_dir, persist_table
from canvass.sources.tables import scan_table

MIN_COUNT = 10
PHRASES = 2000
NO_LANGUAGE = "und"
# A phrase is dropped if a longer one around it occurs at least half as often.
COVER_PERCENT = 50

CHUNK_BYTES = 1 << 20
BLOCK_RUNS = 500_000
SALTS = 64
RANKED = ["lang", "phrase", "a", "l", "r", "score"]

# ASCII capitals become small letters, and whatever ends a piece of text becomes a line feed.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[list(b".,;:!?\n\v\f\r")] = 10


@dataclass
class Words:
    """Consecutive words: a key for each word in its language, and the piece of text that it is in."""

    keys: np.ndarray
    pieces: np.ndarray
    texts: np.ndarray
    chunk: WordChunk
    data: np.ndarray

    def spell(self, at: np.ndarray) -> pa.Array:
        """The words at some places, as strings."""
        starts, sizes = self.chunk.starts[at], self.chunk.ends[at] - self.chunk.starts[at]
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        letters = self.data[np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])]
        return pa.Array.from_buffers(pa.large_string(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])


def _salt(lang: str) -> int:
    return int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little")


def read_words(batch: pa.RecordBatch) -> Iterator[Words]:
    """The words of a batch of texts, in chunks of about a megabyte that never cut a text."""
    data, bounds = text_bytes(batch.column("text"))
    langs = batch.column("lang").dictionary_encode()
    salts = np.array([_salt(x) for x in langs.dictionary.to_pylist()], np.uint64)[langs.indices.to_numpy()]
    first = 0
    while first < len(batch):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + CHUNK_BYTES, "right")) - 1)
        part = _FOLD[data[bounds[first]:bounds[last]]]
        chunk = WordChunk(first, part, bounds[first:last + 1] - bounds[first], lower=False)
        texts = np.repeat(np.arange(first, last), np.diff(chunk.bounds))
        # Both terms only grow, so words share a number only within one piece of one text.
        pieces = np.cumsum(part == 10)[chunk.starts] + texts
        yield Words(mix(chunk.hashes() ^ salts[texts]), pieces, texts, chunk, part)
        first = last


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of distinct words; a row without a word holds the number of all words of its language."""
    names = ["lang", "word", "k", "n"]
    for batch in batches:
        for words in read_words(batch):
            keys, at, counts = np.unique(words.keys, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang").take(pa.array(words.texts[at])).cast(pa.string()), words.spell(at).cast(pa.string()),
                 pa.array(keys.view(np.int64)), pa.array(counts)], names=names)
            totals = batch.column("lang").take(pa.array(words.texts)).value_counts()
            yield pa.RecordBatch.from_arrays(
                [totals.field("values").cast(pa.string()), pa.nulls(len(totals), pa.string()),
                 pa.array(np.zeros(len(totals), np.int64)), totals.field("counts")], names=names)


def _tally(runs: list[np.ndarray]) -> pa.RecordBatch:
    """Distinct runs of keys and their counts."""
    joint = np.zeros(len(runs[0]), np.uint64)
    for keys in runs:
        joint = mix(joint + keys)
    _, at, counts = np.unique(joint, return_index=True, return_counts=True)
    return pa.RecordBatch.from_arrays(
        [*(pa.array(keys[at].view(np.int64)) for keys in runs), pa.array(counts)],
        names=[*(f"k{i}" for i in range(1, len(runs) + 1)), "n"])


def _count_runs(texts: DataFrame, size: int, wanted: Callable[[list[np.ndarray]], np.ndarray], min_count: int) -> DataFrame:
    """Runs of ``size`` words within a piece of text that ``wanted`` lets pass and that occur often enough."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []
        for batch in batches:
            for words in read_words(batch):
                upto = max(0, len(words.keys) - size + 1)
                inside = words.pieces[:upto] == words.pieces[size - 1:]
                runs = [words.keys[k:k + upto][inside] for k in range(size)]
                passed = wanted(runs)
                held.append([keys[passed] for keys in runs])
                if sum(len(h[0]) for h in held) >= BLOCK_RUNS:
                    yield _tally([np.concatenate(keys) for keys in zip(*held, strict=True)])
                    held = []
        if held:
            yield _tally([np.concatenate(keys) for keys in zip(*held, strict=True)])

    keys = [f"k{i}" for i in range(1, size + 1)]
    counted = texts.mapInArrow(count, ", ".join(f"{k} long" for k in keys) + ", n long")
    return counted.groupBy(*keys).agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _pair_slots(first: np.ndarray, second: np.ndarray, bits: int) -> np.ndarray:
    turned = (second << np.uint64(21)) | (second >> np.uint64(43))
    return (first ^ turned) >> np.uint64(64 - bits)


def _pair_bitmap(pairs: DataFrame, bits: int) -> np.ndarray:
    turned = F.shiftleft("k2", 21).bitwiseOR(F.shiftrightunsigned("k2", 43))
    return slot_bitmap(pairs.select(slot(F.col("k1").bitwiseXOR(turned), bits).alias("slot")), bits)


def _score(whole: str, left: str, right: str) -> Column:
    """Millionths of whole * whole / (left * right), rounded down, exact for counts of up to 15 digits."""
    whole, left, right = (f"cast({count} as decimal(15, 0))" for count in (whole, left, right))
    return F.expr(f"(1000000 * ({whole} * {whole})) div ({left} * {right})")


def _nth_best(scored: DataFrame, n: int) -> DataFrame:
    """Per language, the score of its ``n``-th best phrase; 0 if it has fewer.

    Scores of whole millionths have at most 1,000,001 values, which bounds the windows.
    """
    better = Window.partitionBy("lang").orderBy(F.desc("score"))
    upto = scored.groupBy("lang", "score").count().withColumn("upto", F.sum("count").over(better))
    return upto.groupBy("lang").agg(F.coalesce(F.max(F.when(F.col("upto") >= n, F.col("score"))), F.lit(0)).alias("level"))


def _first_ranks(found: DataFrame, limit: int) -> DataFrame:
    """Each language's first ``limit`` phrases by score, count and text."""
    before = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a")).rowsBetween(Window.unboundedPreceding, -1)
    reached = found.groupBy("lang", "score", "a").count().withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0)))
    close = found.join(reached.where(F.col("before") < limit).select("lang", "score", "a"), ["lang", "score", "a"], "left_semi")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    salted = close.withColumn("_salt", F.pmod(F.xxhash64("phrase"), F.lit(SALTS)))
    some = salted.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "_salt").orderBy(*order))).where(F.col("rank") <= limit)
    return some.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(
        F.col("rank") <= limit).drop("_salt")


class _Search:
    """The frontier of one run: what has been counted so far, and down to which level."""

    def __init__(self, texts: DataFrame, min_count: int, work_dir: str):
        self.texts, self.min_count, self.dir = texts, min_count, work_dir
        counts = texts.mapInArrow(_count_words, "lang string, word string, k long, n long").groupBy("lang", "word", "k").agg(
            F.sum("n").alias("n"))
        self.words = persist_table(counts.where(F.col("word").isNull() | (F.col("n") >= min_count)), f"{work_dir}/words")
        self.pairs = persist_table(self._pairs(), f"{work_dir}/pairs")
        self.bits = bits_for(self.pairs.count())
        self.frequent = _pair_bitmap(self.pairs, self.bits)
        self.opened = np.zeros_like(self.frequent)
        self.triples: DataFrame | None = None

    def _pairs(self) -> DataFrame:
        """Frequent pairs, their score, and the bound on whatever continues them.

        If ``x y z`` occurs a times, then ``y z`` does at least as often, so its
        score is at most a / f(x), and a is at most f(x y).
        """
        words = self.words.where("word IS NOT NULL")
        bits = bits_for(words.count())
        frequent = slot_bitmap(words.select(slot(F.col("k"), bits).alias("slot")), bits)

        def wanted(runs: list[np.ndarray]) -> np.ndarray:
            known = [in_bitmap(frequent, keys >> np.uint64(64 - bits)) for keys in runs]
            return known[0] & known[1]

        counted = _count_runs(self.texts, 2, wanted, self.min_count)
        first = words.select("lang", F.col("k").alias("k1"), F.col("word").alias("w1"), F.col("n").alias("n1"))
        second = words.select(F.col("k").alias("k2"), F.col("word").alias("w2"), F.col("n").alias("n2"))
        return counted.join(first, "k1").join(second, "k2").withColumn("score", _score("n", "n1", "n2")).withColumn(
            "bound", _score("n", "n1", "n"))

    def grow(self, levels: DataFrame, turn: int) -> None:
        """Count the phrases around all pairs whose bound reaches their language's level, unless counted before."""
        reached = self.pairs.join(levels, "lang").where("bound >= level")
        opened, before, frequent, bits = _pair_bitmap(reached, self.bits), self.opened, self.frequent, self.bits

        def wanted(runs: list[np.ndarray]) -> np.ndarray:
            left, right = _pair_slots(runs[0], runs[1], bits), _pair_slots(runs[1], runs[2], bits)
            is_open = in_bitmap(opened, left) | in_bitmap(opened, right)
            done = in_bitmap(before, left) | in_bitmap(before, right)
            return is_open & ~done & in_bitmap(frequent, left) & in_bitmap(frequent, right)

        counted = _count_runs(self.texts, 3, wanted, self.min_count)
        left = self.pairs.select("lang", "k1", "k2", "w1", "w2", "n1", F.col("n").alias("n12"))
        right = self.pairs.select(F.col("k1").alias("k2"), F.col("k2").alias("k3"), F.col("w2").alias("w3"),
                                  F.col("n2").alias("n3"), F.col("n").alias("n23"))
        scored = counted.join(left, ["k1", "k2"]).join(right, ["k2", "k3"]).withColumn(
            "after_one", _score("n", "n1", "n23")).withColumn("after_two", _score("n", "n12", "n3"))
        triples = persist_table(scored, f"{self.dir}/triples-{turn}")
        self.triples = triples if self.triples is None else self.triples.unionByName(triples)
        self.opened = opened

    def found(self, levels: DataFrame) -> DataFrame:
        """All phrases from their language's level up that no longer phrase replaces."""
        parts = self.triples.select("k1", "k2", "n").unionByName(self.triples.select(F.col("k2").alias("k1"), F.col("k3").alias("k2"), "n"))
        longer = parts.groupBy("k1", "k2").agg(F.max("n").alias("longer"))
        pairs = self.pairs.join(longer, ["k1", "k2"], "left").where(
            F.coalesce(100 * F.col("longer"), F.lit(0)) < COVER_PERCENT * F.col("n")).select(
            "lang", F.concat_ws(" ", "w1", "w2").alias("phrase"), F.col("n").alias("a"), F.col("n1").alias("l"),
            F.col("n2").alias("r"), "score")
        late = F.col("after_two") < F.col("after_one")
        triples = self.triples.select(
            "lang", F.concat_ws(" ", "w1", "w2", "w3").alias("phrase"), F.col("n").alias("a"),
            F.when(late, F.col("n12")).otherwise(F.col("n1")).alias("l"),
            F.when(late, F.col("n3")).otherwise(F.col("n23")).alias("r"), F.least("after_one", "after_two").alias("score"))
        return pairs.unionByName(triples).join(levels, "lang").where("score >= level").select(*RANKED)


def mine_phrases(docs: DataFrame, min_count: int = MIN_COUNT, limit: int = PHRASES) -> DataFrame:
    """Each language's ``limit`` best phrases of two or three words.

    ``docs`` needs ``lang`` and ``text``; other columns are ignored.  Returns
    ``lang, rank, phrase, a, l, r, n, score``: a phrase with its count, the
    counts of its two parts where it holds together least, all words of the
    language, and millionths of a * a / (l * r).  Phrases that tie in score and
    count follow in byte order.  A null language counts as ``und``.  Null, empty
    and blank texts hold no phrase, repeated rows count each time, and texts of
    any length are read whole.  Without frequent phrases the result is empty.
    """
    spark = configure_session(docs.sparkSession)
    work_dir = new_work_dir(spark, "phrases")
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), F.col("text").cast("string").alias("text"))
    search = _Search(texts, min_count, work_dir)
    turn, levels = 0, _nth_best(search.pairs, limit)
    while True:
        levels = persist_table(levels, f"{work_dir}/levels-{turn}")
        search.grow(levels, turn)
        found = persist_table(search.found(levels), f"{work_dir}/found-{turn}")
        settled = levels.join(found.groupBy("lang").count(), "lang", "left").select(
            "lang", "level", (F.coalesce("count", F.lit(0)) >= limit).alias("full"))
        if settled.where("level > 0 AND NOT full").isEmpty():
            break
        turn += 1
        lower = _nth_best(search.pairs, limit << turn).withColumnRenamed("level", "lower")
        levels = settled.join(lower, "lang").select("lang", F.when(F.col("full"), F.col("level")).otherwise(F.col("lower")).alias("level"))
    totals = search.words.where("word IS NULL").select("lang", F.col("n").alias("n"))
    return _first_ranks(found, limit).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def best_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best phrases of all documents, by language."""
    return mine_phrases(scan_table(spark, f"{data_dir.rstrip('/')}/documents.parquet"))
