"""Hard negatives against all inner products."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from canvass.llm import hard_negatives
from canvass.llm.hard_negatives import mine_negatives


def plain_negatives(rows, anchors):
    whole = {i: (label, np.floor(np.asarray(v, np.float64) * 256).astype(int)) for i, v, label in rows}
    size = max(len(v) for _, v in whole.values())
    ids = np.array(sorted(whole))
    x = np.array([np.pad(whole[i][1], (0, size - len(whole[i][1]))) for i in ids])
    labels = np.array([whole[i][0] for i in ids])
    out = []
    for at in np.flatnonzero(np.isin(ids, anchors)):
        scores = x @ x[at]
        ranked = np.lexsort((ids, -scores))
        for p in [r for r in ranked if labels[r] == labels[at] and r != at][:5]:
            fits = [r for r in ranked if labels[r] != labels[at] and 50 * scores[p] <= 100 * scores[r] <= 95 * scores[p]]
            out += [(ids[at], ids[p], k, ids[r], scores[p], scores[r]) for k, r in enumerate(fits[:3], 1)]
    return sorted(out)


def made_up_vectors():
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 16))
    rows = []
    for k in range(1500):
        v = centres[0 if k % 3 == 0 else k % 12] + rng.normal(size=16) * rng.choice([0, 0.1, 0.8])
        rows.append((k, (v / 4).astype(np.float32).tolist(), int(rng.integers(0, 3))))
    return [*rows, (2000, [0.5, -0.25], 1), (2001, [], 2), (2002, [0.0] * 16, 0), (2003, [-0.3] * 16, 0)]


@pytest.mark.parametrize("small", [False, True])
def test_equals_all_inner_products(spark, monkeypatch, small):
    if small:  # many shards, leaves and blocks of queries
        for name, value in {"SHARD_ROWS": 90, "LEAF_ROWS": 8, "QUERY_ROWS": 25, "SAMPLE_ROWS": 200}.items():
            monkeypatch.setattr(hard_negatives, name, value)
    rows = made_up_vectors()
    odd = [(3000, None, 1), (3010, [float("nan")] * 16, 1), (3020, [None] * 16, 1), (3030, [float("inf")] + [0.1] * 15, 1),
           (3040, rows[0][1], None), (None, rows[0][1], 1), rows[10], rows[10], rows[3]]
    df = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, embedding array<float>, label int, score int")
    got = sorted(map(tuple, mine_negatives(df, F.col("vec_id") % 10 == 0).collect()))
    assert got == plain_negatives(rows, [i for i, _, _ in rows if i % 10 == 0])


def test_empty_table_and_one_label(spark):
    one = spark.createDataFrame([(k, [1.0, k / 9], "a") for k in range(5)], "vec_id long, embedding array<double>, label string")
    assert mine_negatives(one, F.lit(True)).collect() == []
    assert mine_negatives(one.limit(0), F.lit(True)).collect() == []


def test_boxes_are_skipped(spark):
    rng = np.random.default_rng(4)
    vectors = np.floor(np.concatenate([rng.normal(50 * k, 1, size=(200, 4)) for k in range(1, 9)]))
    part = hard_negatives.Cuts.fit(vectors, 3).place(vectors)
    boxes = hard_negatives.Boxes(*(np.array([f(vectors[part == p], axis=0) for p in np.unique(part)]) for f in (np.min, np.max)))
    low, high = boxes.limits(vectors[-5:])
    scores = vectors[-5:] @ vectors.T
    for k, p in enumerate(np.unique(part)):
        inside = scores[:, part == p]
        assert (low[:, k] <= inside.min(axis=1)).all() and (inside.max(axis=1) <= high[:, k]).all()
    fifth = np.sort(scores, axis=1)[:, -5]
    assert (high >= fifth[:, None]).sum() <= 10  # of 40 boxes
