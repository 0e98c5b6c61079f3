"""Embedding links against the cosines of all pairs."""

import numpy as np

from canvass.llm import embedding_links
from canvass.llm.embedding_links import link_embeddings


def test_recall_and_exact_groups(spark, monkeypatch):
    monkeypatch.setattr(embedding_links, "BLOCK_ROWS", 150)  # so that small labels are cut and paired too
    rng = np.random.default_rng(7)
    rows = []
    for label in (0, 1):
        x = rng.normal(size=(700, 32))
        for k in range(350, 700):  # near copies on both sides of the threshold, a third of them of one vector
            x[k] = x[0 if k % 3 else rng.integers(1, 350)] + rng.normal(size=32) * rng.choice([0, 0.05, 0.1, 0.14])
        rows += [(len(rows) + k, v.tolist(), label) for k, v in enumerate(x.astype(np.float32))]
    odd = [(9000, None, 1), (9001, [], 1), (9002, [0.0] * 32, 1), (9003, [float("nan")] * 32, 1), (9004, [None] * 32, 1),
           (9005, rows[0][1], None), (9006, [1.0, 2.0], 1), (9007, [float("inf")] + [1.0] * 31, 1)]
    df = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, embedding array<float>, label int, node int")
    got = {r["vec_id"]: r for r in link_embeddings(df).collect()}
    assert len(got) == len(rows) + len(odd)
    x, label = np.array([r[1] for r in rows]), np.array([r[2] for r in rows])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = (x @ x.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    found = np.array([got[k]["n_links"] for k in range(len(rows))])
    assert (found <= near.sum(axis=1)).all() and found.sum() >= 0.97 * near.sum()
    group = np.arange(len(rows))
    while (new := np.minimum(group, np.where(near, group, len(rows)).min(axis=1))).tolist() != group.tolist():
        group = new
    assert np.mean([got[k]["component_id"] == g for k, g in enumerate(group)]) >= 0.97
    assert all(got[i]["n_links"] == 0 and got[i]["component_id"] == i and got[i]["kept"] for i, _, _ in odd)
    assert link_embeddings(df.limit(0)).collect() == []
