"""Toxicity scores from a linear-chain conditional random field over words.

Document labels alone are given, so word labels are learned from them first:
word beginnings that keep to toxic documents mark their words as toxic.  The
field learns from these tagged sequences how strongly each word beginning and
each neighbour speaks for toxicity.  For every word of every document,
forward-backward gives the chance of being toxic; a document's score follows
from its likeliest toxic word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.llm.tokens import WordChunk, word_chunks
from canvass.session import configure_session
from canvass.sources.tables import scan_table

# The model is fitted on about this many labelled documents, chosen by a hash of their id.
TRAINING_DOCUMENTS = 6_000
THRESHOLD = 0.3

PREFIX_BYTES = (4, 5, 6)
FEATURE_BITS = 18
WINDOW = 12
# Log-likelihood ratio that makes a word beginning a sign of toxicity; chance alone
# gives such a value to about one in ten thousand.
MIN_EVIDENCE = 9.0


class Model(NamedTuple):
    weights: np.ndarray  # by hashed word feature: how much it speaks for "toxic"
    moves: np.ndarray  # 2 x 2 log potentials of neighbouring labels
    document: np.ndarray  # intercept and slope of the document score


def _features(chunk: WordChunk) -> np.ndarray:
    """Slots of every word's features: its beginnings of several lengths, and the word."""
    kinds = [chunk.prefixes(n) for n in PREFIX_BYTES] + [chunk.hashes()]
    return np.stack([(k >> np.uint64(64 - FEATURE_BITS)).astype(np.int32) for k in kinds], axis=1)


def _soft(x: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The log-odds that one label's log-odds ``x`` send to its neighbour."""
    return np.logaddexp(moves[0, 1], moves[1, 1] + x) - np.logaddexp(moves[0, 0], moves[1, 0] + x)


def log_odds(emission: np.ndarray, bounds: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Marginal log-odds of "toxic" for each word: all sequences advance together, one word a step."""
    sizes = np.diff(bounds)
    order = np.argsort(-sizes, kind="stable")
    sizes, starts = sizes[order], bounds[:-1][order]
    forward, backward = emission.copy(), np.zeros_like(emission)
    longest = int(sizes[0]) if len(sizes) else 0
    alive = np.searchsorted(-sizes, -np.arange(1, longest + 1), "right")
    for t in range(1, longest):
        at = starts[:alive[t]] + t
        forward[at] += _soft(forward[at - 1], moves)
        ends = starts[:alive[t]] + sizes[:alive[t]] - 1 - t
        backward[ends] = _soft(backward[ends + 1] + emission[ends + 1], moves.T)
    return forward + backward


def _highest(odds: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Each document's highest log-odds of a toxic word, within -12 to 12; the lowest for no words."""
    full = np.flatnonzero(np.diff(bounds))
    out = np.full((len(bounds) - 1, 1), -12.0)
    if len(full):
        out[full, 0] = np.clip(np.maximum.reduceat(odds, bounds[:-1][full]), -12, 12)
    return out


def _logistic(x: np.ndarray, y: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Ridge logistic regression by Newton steps."""
    x = np.column_stack([np.ones(len(x)), x])
    w, ridge = np.zeros(x.shape[1]), 0.1 * np.eye(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
    return w


def _tag_words(slots: np.ndarray, bounds: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Words of toxic documents with a feature that clearly prefers toxic documents."""
    size, documents = 1 << FEATURE_BITS, np.repeat(np.arange(len(toxic)), np.diff(bounds))
    seen = np.zeros((2, size))
    for feature in slots.T:
        pairs = np.unique(documents.astype(np.int64) << FEATURE_BITS | feature)
        for label in (0, 1):
            seen[label] += np.bincount(pairs[toxic[pairs >> FEATURE_BITS] == label] & (size - 1), minlength=size)
    share = min(max(toxic.mean(), 1e-6), 1 - 1e-6)
    found = (seen[1] + 0.01) / (seen[0] + seen[1] + 0.02)
    evidence = seen[1] * np.log(found / share) + seen[0] * np.log((1 - found) / (1 - share))
    strong = (found > 0.8) & (evidence > MIN_EVIDENCE)
    return strong[slots].any(axis=1) & (toxic[documents] == 1)


def _fit_field(slots: np.ndarray, bounds: np.ndarray, toxic: np.ndarray, use: np.ndarray, rounds: int = 25) -> tuple[np.ndarray, np.ndarray]:
    """Maximise the likelihood of tagged word windows by adaptive gradient steps.

    Every window with a toxic word is used, with four times as many others.
    """
    sizes = np.diff(bounds)
    slots, bounds = slots[np.repeat(use, sizes)], np.concatenate([[0], np.cumsum(sizes[use])])
    tags = _tag_words(slots, bounds, toxic[use])
    starts = np.concatenate([np.arange(lo, hi - WINDOW + 1, WINDOW) for lo, hi in zip(bounds[:-1], bounds[1:], strict=True)]
                            + [np.zeros(0, int)]).astype(int)
    windows = starts[:, None] + np.arange(WINDOW)
    hot = tags[windows].any(axis=1)
    rest = np.flatnonzero(~hot)
    rest = rest[:: max(1, len(rest) // (4 * int(hot.sum()) + 100))]
    windows = windows[np.concatenate([np.flatnonzero(hot), rest])]
    weights, moves = np.zeros(1 << FEATURE_BITS), np.zeros((2, 2))
    if not len(windows):
        return weights, moves
    x, y = slots[windows], tags[windows].astype(float)
    edges = np.arange(len(windows) + 1) * WINDOW
    past, past_moves = np.full(len(weights), 1e-8), np.full((2, 2), 1e-8)
    pairs = np.stack([[((1 - y[:, :-1]) * (1 - y[:, 1:])).sum(), ((1 - y[:, :-1]) * y[:, 1:]).sum()],
                      [(y[:, :-1] * (1 - y[:, 1:])).sum(), (y[:, :-1] * y[:, 1:]).sum()]])
    for _ in range(rounds):
        emission = weights[x].sum(axis=2)
        odds = log_odds(emission.ravel(), edges, moves).reshape(y.shape)
        chance = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        slope = np.bincount(x.ravel(), np.repeat((y - chance).ravel(), x.shape[2]), len(weights)) - 0.01 * weights
        past += slope**2
        weights += 0.3 * slope / np.sqrt(past)
        expected = _pair_chances(emission, moves)
        slope = pairs - expected - 0.01 * moves
        past_moves += slope**2
        moves = moves + 0.1 * slope / np.sqrt(past_moves)
    return weights, moves


def _pair_chances(emission: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Expected counts of neighbouring label pairs over windows of one length."""
    n, size = emission.shape
    forward, backward = emission.copy(), np.zeros_like(emission)
    for t in range(1, size):
        forward[:, t] += _soft(forward[:, t - 1], moves)
        backward[:, -1 - t] = _soft(backward[:, -t] + emission[:, -t], moves.T)
    left, right = forward[:, :-1], (backward + emission)[:, 1:]
    scores = np.stack([np.zeros_like(left) + moves[0, 0], right + moves[0, 1], left + moves[1, 0], left + right + moves[1, 1]])
    scores = np.exp(scores - scores.max(axis=0))
    return (scores / scores.sum(axis=0)).sum(axis=(1, 2)).reshape(2, 2)


def fit(texts: pa.Array, toxic: np.ndarray) -> Model:
    """Learn word labels, the field, and the document score from labelled texts."""
    chunks = list(word_chunks(texts))
    slots = np.concatenate([np.zeros((0, len(PREFIX_BYTES) + 1), np.int32), *(_features(c) for c in chunks)])
    bounds = np.concatenate([[0], np.cumsum(np.concatenate([np.zeros(0, int), *(np.diff(c.bounds) for c in chunks)]))]).astype(int)
    if not len(toxic):
        return Model(np.zeros(1 << FEATURE_BITS, np.float32), np.zeros((2, 2)), np.zeros(2))
    # The document score is fitted on halves that the field has not seen.
    figures = np.zeros((len(toxic), 1))
    half = np.random.Generator(np.random.PCG64(1)).permutation(len(toxic)) % 2 == 0
    for seen in (half, ~half):
        weights, moves = _fit_field(slots, bounds, toxic, seen)
        odds = log_odds(weights[slots].sum(axis=1), bounds, moves)
        figures[~seen] = _highest(odds, bounds)[~seen]
    weights, moves = _fit_field(slots, bounds, toxic, np.ones(len(toxic), bool))
    return Model(weights.astype(np.float32), moves, _logistic(figures, toxic))


def _score(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, moves, document = model.value
        for batch in batches:
            emissions, bounds, places = [np.zeros(0, np.float32)], [np.zeros(1, np.int64)], []
            total = 0
            for chunk in word_chunks(batch.column("text")):
                emissions.append(weights[_features(chunk)].sum(axis=1))
                bounds.append(chunk.bounds[1:] + total)
                total += len(chunk.starts)
                origin = np.repeat(chunk.edges[:-1], np.diff(chunk.bounds))
                places.append(np.stack([chunk.starts - origin, chunk.ends - origin], axis=1).astype(np.int32))
            edges = np.concatenate(bounds)
            odds = log_odds(np.concatenate(emissions), edges, moves)
            figures = _highest(odds, edges)
            scores = 1 / (1 + np.exp(-np.clip(document[0] + figures @ document[1:], -30, 30)))
            hits = np.flatnonzero(odds > 0)
            spans = np.concatenate([np.zeros((0, 2), np.int32), *places])[hits]
            flat = pa.FixedSizeListArray.from_arrays(pa.array(spans.ravel(), pa.int32()), 2).cast(pa.list_(pa.int32()))
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(hits, edges), pa.int32()), flat)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores), lists],
                                             names=["doc_id", "score", "spans"])

    return run


def score_toxicity(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Score every document of ``docs (doc_id, text)`` with a model fitted on ``labelled (doc_id, text, toxic)``.

    One row per input row: ``doc_id, score`` (0 to 1), ``spans`` (start and
    end byte of each word that is likelier toxic than not).  Other columns
    are ignored.  A null or blank text has no spans and the score of a text
    without any toxic word.  Rows with a null label are not learned from; without any labels
    all scores are 0.5.
    """
    spark = configure_session(docs.sparkSession)
    known = labelled.where("toxic IS NOT NULL").select("text", "toxic").toArrow()
    model = spark.sparkContext.broadcast(fit(known.column("text").combine_chunks(), known.column("toxic").to_numpy().astype(int)))
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(_score(model), f"doc_id {id_type}, score double, spans array<array<int>>")


def sampled(labels: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` rows of a table, chosen by a hash of ``doc_id``; all rows of a smaller one."""
    total = max(1, labels.count())
    if total <= rows:
        return labels
    return labels.where(F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1_000_000)) < int(1_000_000 * rows / total))


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all ids, never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents; labels of the held-out quarter are not used."""
    root = data_dir.rstrip("/")
    docs = scan_table(spark, f"{root}/documents.parquet")
    labels = scan_table(spark, f"{root}/labels.parquet").where(~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    known = docs.select("doc_id", "text").join(sampled(labels, TRAINING_DOCUMENTS), "doc_id")
    return score_toxicity(docs, known).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "spans")
