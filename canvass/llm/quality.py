"""A quality classifier trained without labels.

Simple heuristics vote on every document: good, bad, or no opinion.
Expectation-maximisation over the counts of vote patterns estimates how
accurate each one is and how likely each pattern means a good document.  These
chances label a bounded sample, on which a linear scorer over hashed features
is trained; it then judges every document by its whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canvass.llm.tokens import WordChunk, text_bytes, word_chunks
from canvass.session import configure_session
from canvass.sources.tables import scan_table

# The scorer is trained on about this many documents, chosen by a hash of their text.
TRAINING_DOCUMENTS = 4_000
KEEP_FROM = 0.5

SLOTS = 4096
_PLAIN = b"abcdefghijklmnopqrstuvwxyz"
_PROSE_MARKS = b".,;:'\"-()?"

# (signal, bad from, good up to): between the two the heuristic has no opinion.
HEURISTICS = (
    ("odd_marks", 0.06, 0.03),
    ("capitals", 0.30, 0.10),
    ("repeats_last_word", 0.20, 0.05),
    ("words_without_letters", 0.20, 0.15),
    ("known_words", 0.70, 0.55),
    ("exclamations", 0.05, 0.02),
    ("words_ending_in_marks", 0.50, 0.35),
)

# Byte classes for features: letters by case, digits, blanks, line ends; every other mark is its own.
_CLASS = np.arange(256, dtype=np.int64)
_CLASS[list(_PLAIN) + list(range(128, 256))] = 1
_CLASS[65:91], _CLASS[48:58], _CLASS[[9, 11, 12, 13]] = 2, 3, 32


def _shares(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Share of true flags in every text; 0 for an empty one."""
    sums = np.concatenate([[0], np.cumsum(flags)])
    return (sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(1, np.diff(bounds))


def _word_flags(chunk: WordChunk) -> tuple[np.ndarray, np.ndarray]:
    """Whether each word equals the one before it, and whether its text had it before."""
    hashes = chunk.hashes()
    texts = np.repeat(np.arange(len(chunk.bounds) - 1), np.diff(chunk.bounds))
    same = np.zeros(len(hashes), bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (texts[1:] == texts[:-1])
    order = np.lexsort((hashes, texts))
    known = np.zeros(len(hashes), bool)
    known[order[1:]] = (hashes[order[1:]] == hashes[order[:-1]]) & (texts[order[1:]] == texts[order[:-1]])
    return same, known


def _look(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per chunk of texts: word counts, signals in the order of ``HEURISTICS``, and features."""
    flat, bounds = text_bytes(texts)
    for chunk in word_chunks(texts):
        at = bounds[chunk.first]
        data, edges, words = flat[at:at + chunk.edges[-1]], chunk.edges, chunk.bounds
        kinds = _CLASS[data]
        marks = (kinds > 3) & (kinds != 32) & (kinds != 10)
        odd = marks & ~np.isin(data, list(_PROSE_MARKS))
        letters = np.concatenate([[0], np.cumsum((kinds == 1) | (kinds == 2))])
        same, known = _word_flags(chunk)
        signals = np.stack([
            _shares(odd, edges), _shares(kinds == 2, edges), _shares(same, words),
            _shares(letters[chunk.ends] == letters[chunk.starts], words), _shares(known, words),
            _shares(data == 33, edges), _shares(marks[chunk.ends - 1], words)], axis=1)
        # Runs of three byte classes, hashed; square roots keep common ones from drowning the rest.
        runs = kinds.copy()
        runs[1:] += kinds[:-1] * 257
        runs[2:] += kinds[:-2] * 66_049
        slots = (runs * 0x9E3779B1 >> 12) % (SLOTS - 2)
        features = np.zeros((len(edges) - 1, SLOTS), np.float32)
        for k in range(len(edges) - 1):
            part = slots[edges[k] + 2:edges[k + 1]]
            if len(part):
                features[k, :SLOTS - 2] = np.sqrt(np.bincount(part, minlength=SLOTS - 2) / len(part))
        features[:, -2:] = signals[:, [2, 4]]
        yield np.diff(words), signals, features


def _votes(signals: np.ndarray) -> np.ndarray:
    """0 no opinion, 1 bad, 2 good."""
    bad, good = np.array([h[1] for h in HEURISTICS]), np.array([h[2] for h in HEURISTICS])
    return np.where(signals >= bad, 1, np.where(signals <= good, 2, 0))


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Chance of "good" for each vote pattern, by expectation-maximisation.

    Each heuristic has its own vote chances for good and for bad documents;
    given the truth, votes are taken as independent.  It starts from the
    belief that one vote of "bad" is a fair sign of a bad document.
    """
    good = np.where((patterns == 1).any(axis=1), 0.2, 0.95)
    for _ in range(rounds):
        logs = []
        for weight in (counts * (1 - good), counts * good):
            total = np.log(weight.sum() + 1)
            for votes in patterns.T:
                chances = np.bincount(votes, weight, 3) + 0.1
                total = total + np.log(chances / chances.sum())[votes]
            logs.append(total)
        new = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))
        if np.abs(new - good).max() < 1e-6:
            break
        good = new
    return good


def _train(x: np.ndarray, good: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Logistic regression on soft labels; both classes weigh the same.  The last column of ``x`` holds ones."""
    share = min(max(float(good.mean()), 0.01), 0.99)
    weight = good / share + (1 - good) / (1 - share)
    w, past = np.zeros(x.shape[1], np.float32), np.full(x.shape[1], 1e-8, np.float32)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = ((weight * (good - p)).astype(np.float32) @ x) / len(x) - 1e-4 * w
        past += slope**2
        w += 0.3 * slope / np.sqrt(past)
    return w


def _vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        votes = [np.zeros(0, np.int64)]
        for sizes, signals, _ in _look(batch.column("text")):
            votes.append((_votes(signals) @ 3 ** np.arange(len(HEURISTICS)))[sizes > 0])
        patterns, counts = np.unique(np.concatenate(votes), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(patterns, pa.int64()), pa.array(counts, pa.int64())], names=["pattern", "n"])


def fit(docs: DataFrame) -> np.ndarray:
    """The scorer's weights, from the votes on all documents and a sample of about ``TRAINING_DOCUMENTS``."""
    texts = docs.select(F.col("text").cast("string").alias("text"))
    rows = texts.mapInArrow(_vote, "pattern long, n long").groupBy("pattern").agg(F.sum("n").alias("n")).orderBy("pattern").toArrow()
    codes, counts = rows.column("pattern").to_numpy(), rows.column("n").to_numpy()
    if not len(codes):
        return np.zeros(SLOTS + 1, np.float32)
    chance = estimate(codes[:, None] // 3 ** np.arange(len(HEURISTICS)) % 3, counts)
    part = F.pmod(F.xxhash64(F.lit("sample"), "text"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, TRAINING_DOCUMENTS / counts.sum()))
    sample = texts.where(part).toArrow().column("text").combine_chunks()
    # Features go straight to where training reads them, as each copy of them would take 64 MB.
    features, good, n = np.ones((len(sample), SLOTS + 1), np.float32), np.zeros(len(sample)), 0
    for sizes, signals, slots in _look(sample):
        code = _votes(signals) @ 3 ** np.arange(len(HEURISTICS))
        held = sizes > 0
        first, n = n, n + int(held.sum())
        features[first:n, :-1] = slots[held]
        good[first:n] = chance[np.searchsorted(codes, code[held])]
    if not n:
        return np.zeros(SLOTS + 1, np.float32)
    return _train(features[:n], good[:n])


def _score(weights):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = weights.value
        for batch in batches:
            scores = [np.zeros(0)]
            for sizes, _, features in _look(batch.column("text")):
                p = 1 / (1 + np.exp(-np.clip(features @ w[:-1] + w[-1], -30, 30)))
                scores.append(np.where(sizes > 0, p, 0.0))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(scores), pa.float64())],
                                             names=[*batch.schema.names, "quality_score"])

    return run


def score_quality(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``quality_score``: 0 (junk) to 1 (good prose).

    ``docs`` needs ``text``; all its columns and rows stay, but an existing
    ``quality_score`` is replaced.  A null or blank text scores 0.
    """
    spark = configure_session(docs.sparkSession)
    docs = docs.drop("quality_score")
    weights = spark.sparkContext.broadcast(fit(docs))
    schema = T.StructType([*docs.schema, T.StructField("quality_score", T.DoubleType())])
    return docs.mapInArrow(_score(weights), schema)


def good_documents(docs: DataFrame) -> DataFrame:
    """The documents that the classifier keeps, with their columns."""
    return score_quality(docs).where(F.col("quality_score") >= KEEP_FROM)


def kept_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids and scores of all documents that pass the classifier."""
    docs = scan_table(spark, f"{data_dir.rstrip('/')}/documents.parquet")
    return good_documents(docs.select("doc_id", "text")).select("doc_id", "quality_score")
