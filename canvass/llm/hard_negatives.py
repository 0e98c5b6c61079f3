"""Hard negatives: vectors of another label that score almost as high as an anchor's own neighbours.

All vectors are packed into an R-tree by Sort-Tile-Recursive: cut at the median
of one coordinate, each part at its median of the next, and so on.  The upper
level are shards, one for each task; a task packs its shard into leaves.  A
minimum bounding box limits every coordinate, and so the inner product of a
query with whatever lies inside.

A query goes only to shards that can hold a result.  There it takes leaves in
the order of their upper limits, skips those outside its score window, and ends
at the first limit strictly below the worst result it would keep.  Boxes only
ever rule out what can't be a result, so results are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil, isqrt, log2

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from canvass.session import configure_session, new_work_dir, persist_table

SCALE = 256
POSITIVES = 5
NEGATIVES = 3
# A negative scores this many percent of the positive, at least and at most.
WINDOW = (50, 95)

# Cuts and first score limits come from so many vectors; every vector is indexed.
SAMPLE_ROWS = 16_384
SHARD_ROWS = 8192
MAX_CUTS = 10
LEAF_ROWS = 256
QUERY_ROWS = 20_000

QUERY = "anchor_id long, positive_id long, positive_score long, label long, vector binary"
FOUND = "anchor_id long, positive_id long, positive_score long, score long, vec_id long"
KEYS = ["anchor_id", "positive_id"]


def _matrix(vectors: pd.Series, size: int) -> np.ndarray:
    """Whole numbers as doubles, one row each; shorter vectors end in zeros."""
    return np.frombuffer(b"".join(v.ljust(4 * size, b"\0") for v in vectors), np.int32).reshape(-1, size).astype(np.float64)


def _scaled(size: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Vectors as whole numbers of 32 bits; drops those that can't be scored exactly."""
    largest = isqrt(2**53 // size)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            whole = [np.floor(np.asarray(v, np.float64) * SCALE) for v in f["embedding"]]
            fine = [bool((np.abs(v) <= largest).all()) for v in whole]
            f = f.assign(vector=[v.astype(np.int32).tobytes() if ok else b"" for v, ok in zip(whole, fine, strict=True)])
            yield f.loc[fine, ["vec_id", "label", "vector"]]

    return run


@dataclass
class Cuts:
    """Where to cut: a coordinate for each level, and a median for each part."""

    axes: np.ndarray
    medians: np.ndarray

    @classmethod
    def fit(cls, vectors: np.ndarray, levels: int) -> Cuts:
        spread = np.argsort(-vectors.var(axis=0), kind="stable") if len(vectors) else np.arange(vectors.shape[1])
        cuts = cls(np.resize(spread, levels), np.zeros(1 << levels))
        part = np.ones(len(vectors), np.int64)
        for axis in cuts.axes:
            for p in np.unique(part):
                cuts.medians[p] = np.median(vectors[part == p, axis])
            part = 2 * part + (vectors[:, axis] > cuts.medians[part])
        return cuts

    def place(self, vectors: np.ndarray) -> np.ndarray:
        part = np.ones(len(vectors), np.int64)
        for axis in self.axes:
            part = 2 * part + (vectors[:, axis] > self.medians[part])
        return part


@dataclass
class Boxes:
    """Minimum bounding boxes, one row each."""

    low: np.ndarray
    high: np.ndarray

    def limits(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and the greatest inner product of each query with anything in each box."""
        up, down = np.maximum(queries, 0), np.minimum(queries, 0)
        return up @ self.low.T + down @ self.high.T, up @ self.high.T + down @ self.low.T


@dataclass
class Search:
    """What queries look for: ``count`` rows of the same label, or of another one within the window."""

    same_label: bool
    count: int
    window: tuple[int, int] = WINDOW

    def score_range(self, positive: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if self.same_label:
            return np.full(len(positive), -np.inf), np.full(len(positive), np.inf)
        return -(-self.window[0] * positive // 100).astype(np.float64), (self.window[1] * positive // 100).astype(np.float64)

    def fits(self, queries: pd.DataFrame, ids: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Which rows may answer which queries, as far as ids and labels tell."""
        same = queries["label"].to_numpy()[:, None] == labels
        return same & (queries["anchor_id"].to_numpy()[:, None] != ids) if self.same_label else ~same


def _first(query: np.ndarray, score: np.ndarray, ids: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of each query's ``count`` best results in order, and their ranks from 0."""
    order = np.lexsort((ids, -score, query))
    q = query[order]
    rank = np.arange(len(q)) - np.searchsorted(q, q)
    return order[rank < count], rank[rank < count]


def _route(search: Search, size: int, sample: pd.DataFrame, shards: pd.DataFrame, blocks: int):
    """Send each query to the shards whose boxes can hold one of its results."""
    boxes = Boxes(np.stack(shards["low"]), np.stack(shards["high"])) if len(shards) else Boxes(np.zeros((0, size)), np.zeros((0, size)))
    numbers = shards["shard"].to_numpy()
    known, ids, labels = _matrix(sample["vector"], size), sample["vec_id"].to_numpy(), sample["label"].to_numpy()

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), 512):
                f = frame.iloc[at:at + 512]
                x = _matrix(f["vector"], size)
                least, most = search.score_range(f["positive_score"].to_numpy())
                # The sample's own results are a first limit: the final ones are no worse.
                scores = x @ known.T
                scores[~search.fits(f, ids, labels) | (scores < least[:, None]) | (scores > most[:, None])] = -np.inf
                if scores.shape[1] >= search.count:
                    least = np.maximum(least, np.partition(scores, -search.count, axis=1)[:, -search.count])
                low, high = boxes.limits(x)
                query, shard = np.nonzero((high >= least[:, None]) & (low <= most[:, None]) & (least <= most)[:, None])
                yield f.iloc[query].assign(shard=numbers[shard], floor=least[query], block=f["anchor_id"].to_numpy()[query] % blocks)

    return run


def _search_shard(search: Search, size: int):
    """Answer queries from one shard."""

    def run(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        none = pd.DataFrame({c.split()[0]: pd.Series(dtype="int64") for c in FOUND.split(", ")})
        if not len(rows) or not len(queries):
            return none
        vectors = _matrix(rows["vector"], size)
        leaf = Cuts.fit(vectors, max(0, ceil(log2(len(rows) / LEAF_ROWS)))).place(vectors)
        order = np.argsort(leaf, kind="stable")
        vectors, ids, labels = vectors[order], rows["vec_id"].to_numpy()[order], rows["label"].to_numpy()[order]
        starts = np.flatnonzero(np.diff(leaf[order], prepend=-1))
        ends = np.append(starts[1:], len(rows))
        boxes = Boxes(np.minimum.reduceat(vectors, starts), np.maximum.reduceat(vectors, starts))

        x = _matrix(queries["vector"], size)
        _, most = search.score_range(queries["positive_score"].to_numpy())
        worst = queries["floor"].to_numpy().copy()
        low, high = boxes.limits(x)
        queue = np.argsort(-high, axis=1, kind="stable")
        best = (np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))
        for turn in range(len(starts)):
            box = queue[:, turn]
            each = np.arange(len(x))
            going = high[each, box] >= worst
            if not going.any():
                break
            going &= low[each, box] <= most
            hits = [best]
            for b in np.unique(box[going]):
                asked = np.flatnonzero(going & (box == b))
                inside = slice(starts[b], ends[b])
                scores = x[asked] @ vectors[inside].T
                good = (scores >= worst[asked, None]) & (scores <= most[asked, None])
                good &= search.fits(queries.iloc[asked], ids[inside], labels[inside])
                q, row = np.nonzero(good)
                hits.append((asked[q], scores[q, row], ids[inside][row]))
            merged = [np.concatenate(part) for part in zip(*hits, strict=True)]
            kept, rank = _first(*merged, search.count)
            best = tuple(part[kept] for part in merged)
            last = rank == search.count - 1
            worst[best[0][last]] = best[1][last]
        found = queries.iloc[best[0]][["anchor_id", "positive_id", "positive_score"]]
        return found.assign(score=best[1].astype(np.int64), vec_id=best[2])

    return run


class Index:
    """All vectors in shards, with the box of each shard.

    There are at most some thousand shards, whatever the number of vectors, so
    their boxes fit into every task.
    """

    def __init__(self, rows: DataFrame, size: int, work_dir: str):
        self.size = size
        self.sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toPandas()
        count = rows.count()
        shard_rows = max(SHARD_ROWS, ceil(count / 2**MAX_CUTS))
        cuts = Cuts.fit(_matrix(self.sample["vector"], size), max(0, ceil(log2(max(1, count) / shard_rows))))

        def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for f in frames:
                yield f.assign(tile=cuts.place(_matrix(f["vector"], size)))

        placed = persist_table(rows.mapInPandas(place, "vec_id long, label long, vector binary, tile long"), f"{work_dir}/placed")
        # Equal vectors can't be cut apart; a tile with too many rows is dealt out by id.
        tiles = placed.groupBy("tile").agg(F.ceil(F.count("*") / (2 * shard_rows)).alias("parts"))
        self.rows = persist_table(placed.join(F.broadcast(tiles), "tile").withColumn(
            "shard", F.col("tile") * 2**32 + F.pmod(F.xxhash64("vec_id"), F.col("parts"))).drop("tile", "parts"), f"{work_dir}/index")

        def extremes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for f in frames:
                x = _matrix(f["vector"], size)
                for shard, at in f.groupby("shard").indices.items():
                    yield pd.DataFrame({"shard": shard, "axis": np.arange(size), "low": x[at].min(axis=0), "high": x[at].max(axis=0)})

        sides = self.rows.mapInPandas(extremes, "shard long, axis int, low double, high double").groupBy("shard", "axis").agg(
            F.min("low").alias("low"), F.max("high").alias("high"))
        self.shards = sides.groupBy("shard").agg(F.sort_array(F.collect_list(F.struct("axis", "low", "high"))).alias("sides")).select(
            "shard", "sides.low", "sides.high").toPandas()

    def find(self, queries: DataFrame, search: Search) -> DataFrame:
        """Each query's best results over all shards, ranked from 1."""
        blocks = max(1, ceil(queries.count() / QUERY_ROWS))
        routed = queries.mapInPandas(_route(search, self.size, self.sample, self.shards, blocks),
                                     f"{QUERY}, shard long, floor double, block long")
        rows = self.rows.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
        found = rows.groupBy("shard", "block").cogroup(routed.groupBy("shard", "block")).applyInPandas(
            _search_shard(search, self.size), FOUND)
        best = Window.partitionBy(*KEYS).orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= search.count)


def mine_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   window: tuple[int, int] = WINDOW) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` within the score window.

    ``vectors`` needs ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` is a
    condition on ``vec_id``.  Scores are inner products of components scaled by
    256 and rounded down; equal scores go by smaller id.  Returns ``anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score``.

    Rows take no part if their id, label, vector or any component is null or not
    finite, or if a component is so large that its products aren't exact (some
    46,000 at 64 components).  Of rows with one id, the first by label and vector
    counts.  Shorter vectors end in zeros.  Empty tables give no rows.
    """
    spark = configure_session(vectors.sparkSession)
    work_dir = new_work_dir(spark, "hard-negatives")
    rows = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL").select(
        F.col("vec_id").cast("long").alias("vec_id"), F.xxhash64("label").alias("label"), "embedding")
    size = max(1, rows.agg(F.max(F.size("embedding"))).first()[0] or 1)
    scaled = rows.mapInPandas(_scaled(size), "vec_id long, label long, vector binary").groupBy("vec_id").agg(
        F.min(F.struct("label", "vector")).alias("v")).select("vec_id", "v.*")
    index = Index(persist_table(scaled, f"{work_dir}/scaled"), size, work_dir)

    anchors = persist_table(index.rows.where(is_anchor).select(F.col("vec_id").alias("anchor_id"), "label", "vector"), f"{work_dir}/anchors")
    own = anchors.select("anchor_id", F.col("anchor_id").alias("positive_id"), F.lit(0).cast("long").alias("positive_score"), "label", "vector")
    near = persist_table(index.find(own, Search(True, positives)).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), f"{work_dir}/positives")
    return index.find(near.join(anchors, "anchor_id"), Search(False, negatives, window)).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
