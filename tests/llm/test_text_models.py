"""Trained text models: held-out accuracy on made-up corpora, and odd rows."""

import math
import random
import tracemalloc

import numpy as np
import pytest
from canvass.llm.quality import SLOTS, estimate, fit, good_documents, score_quality
from canvass.llm.toxicity import log_odds, score_toxicity

ODD = [(-1, None), (-2, ""), (-3, " \n\t"), (-4, "a"), (-5, "word " * 30_000)]


def prose(rng, words=80):
    return " ".join("".join(rng.choices(["ta", "ri", "mo", "sel", "un", "ka", "do"], k=rng.randint(1, 4))) for _ in range(words))


def test_marginals_equal_sums_over_all_labellings():
    rng = np.random.default_rng(1)
    emission, moves = rng.normal(size=6), rng.normal(size=(2, 2))
    weight = np.zeros((6, 2))
    for code in range(64):
        tags = [code >> k & 1 for k in range(6)]
        total = np.exp(sum(emission[k] * t for k, t in enumerate(tags)) + sum(moves[a, b] for a, b in zip(tags, tags[1:], strict=False)))
        for k, t in enumerate(tags):
            weight[k, t] += total
    both = np.concatenate([emission[:2], emission])
    got = log_odds(both, np.array([0, 2, 2, 8]), moves)
    assert got[2:] == pytest.approx(np.log(weight[:, 1] / weight[:, 0]))


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(3)
    rows = []
    for k in range(1200):
        words, toxic = prose(rng).split(), k % 6 == 0
        for _ in range(3 * toxic):  # made-up insults: one beginning, varied endings
            words.insert(rng.randrange(len(words)), "grobl" + rng.choice(["ix", "on", "arde", "u"]))
        rows.append((k, " ".join(words), int(toxic)))
    docs = spark.createDataFrame([*((i, t, y, "x") for i, t, y in rows), *((i, t, 0, "x") for i, t in ODD)],
                                 "doc_id long, text string, toxic int, score string")
    got = {r["doc_id"]: r for r in score_toxicity(docs.select("doc_id", "text", "score"), docs.where("doc_id BETWEEN 0 AND 799")).collect()}
    assert len(got) == len(rows) + len(ODD)
    right = [(got[i]["score"] >= 0.3) == bool(y) for i, _, y in rows[800:]]
    assert sum(right) >= 0.97 * len(right)
    for i, text, toxic in rows[800:]:
        if toxic:
            assert any(text.encode()[a:b].startswith(b"grobl") for a, b in got[i]["spans"])
    assert all(0 <= got[i]["score"] < 0.3 and not got[i]["spans"] for i, _ in ODD)


def test_quality_drops_junk_and_keeps_prose(spark):
    rng = random.Random(4)
    junk = [lambda t: t.upper().replace(" ", "!! "), lambda t: t.replace(" ", "%%% "), lambda t: t.replace(" ", " | "),
            lambda t: " ".join(w for w in t.split()[:4] for _ in range(25))]
    rows = [(k, prose(rng).capitalize() + ".") for k in range(900)]
    rows += [(1000 + k, junk[k % 4](prose(rng))) for k in range(120)]
    docs = spark.createDataFrame([(*r, 1.0) for r in rows + ODD[:3]], "doc_id long, text string, quality_score double")
    kept = {r["doc_id"] for r in good_documents(docs).collect()}
    assert len(kept & set(range(900))) >= 890 and len(kept - set(range(900))) <= 3
    assert score_quality(docs).where("doc_id < 0").select("quality_score").distinct().collect() == [(0.0,)]
    assert good_documents(docs.limit(0)).collect() == []


def test_estimate_finds_the_accurate_voter():
    rng = np.random.default_rng(2)
    truth = rng.random(20_000) < 0.8
    votes = np.stack([np.where(rng.random(20_000) < right, truth, ~truth) + 1 for right in (0.95, 0.9, 0.6)], axis=1)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    good = dict(zip(map(tuple, patterns), estimate(patterns, counts), strict=True))
    assert good[(2, 2, 1)] > 0.9 and good[(1, 1, 2)] < 0.1


def test_quality_training_holds_its_features_once(spark):
    rng = random.Random(6)
    docs = spark.createDataFrame([(prose(rng, 20 + k % 9),) for k in range(3000)], "text string")
    tracemalloc.start()
    try:
        fit(docs)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert most < 1.7 * 3000 * (SLOTS + 1) * 4
