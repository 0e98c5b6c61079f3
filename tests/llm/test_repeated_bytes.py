"""Repeated byte strings against a dictionary of all strings of 200 bytes."""

import hashlib
import random
from collections import Counter

import numpy as np

from canvass.llm.repeated_bytes import _anchors, cut_repeated_bytes


def brute_force(texts):
    texts = [(t or "").encode() for t in texts]
    seen = Counter(t[k:k + 200] for t in texts for k in range(len(t) - 199))
    out = []
    for t in texts:
        gone = [False] * len(t)
        for k in range(len(t) - 199):
            if seen[t[k:k + 200]] > 1:
                gone[k:k + 200] = [True] * 200
        kept = bytes(b for b, g in zip(t, gone, strict=True) if not g)
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((len(t), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return out


def test_equals_brute_force(spark):
    rng = random.Random(9)
    text = lambda n: "".join(rng.choices("abcde é\n", k=n))
    passages = [text(n) for n in (199, 200, 201, 400, 1500)]
    texts = [None, "", "short", "a" * 199, "b" * 200, "c" * 201, "d" * 5000, "ef" * 300]
    for k in range(150):
        parts = [text(rng.randint(0, 400)), rng.choice(passages), text(rng.randint(0, 50)), rng.choice(passages)[rng.randint(0, 100):]]
        texts.append("".join(parts[:rng.randint(1, 4)]))
    texts += texts[20:30]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, row int").repartition(4)
    got = sorted(cut_repeated_bytes(docs).drop("kept").collect())
    assert [tuple(r)[1:] for r in got] == brute_force(texts)
    assert cut_repeated_bytes(docs.limit(0)).collect() == []


def test_anchors_use_the_whole_range_of_keys():
    data = np.random.Generator(np.random.PCG64(2)).integers(97, 123, 100_000, dtype=np.uint8)
    _, _, keys = _anchors(data)
    shares = np.bincount((keys >> np.uint64(61)).astype(int), minlength=8) / len(keys)
    assert len(keys) > 1000 and shares.min() > 0.08 and shares.max() < 0.17
