"""Source mixing: targets by hand-run resharing, thresholds near their targets."""

import re

import pytest

from canvass.llm.source_mix import mix_sources


def reshared(sizes, weights=(3, 1, 2), share=1.5):
    """Give shares by weight; cap, and share out the excess again until no one is above."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    budget, free, target = share * sum(sizes.values()), set(names), {}
    while free:
        total = sum(weight[s] for s in free)
        full = {s for s in free if budget * weight[s] / total > 2 * sizes[s]}
        if not full:
            target |= {s: budget * weight[s] / total for s in free}
            break
        for s in full:
            target[s] = 2.0 * sizes[s]
            budget -= target[s]
        free -= full
    return target


def test_targets_and_taken_words(spark):
    sources = ["b", "a", "é", "", None, "Z"]
    rows = [(k, sources[k % 6] if k % 3 else "a", " ".join(["w"] * (k * 7919 % 90))) for k in range(3000)]
    rows += [(5000, "a", None), (5001, "zero", " \n"), (7, "a", "one more"), (None, "b", "x y")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, source string, text string, size int")
    got = mix_sources(docs).collect()
    again = mix_sources(docs.repartition(7)).collect()
    assert sorted(map(str, got)) == sorted(map(str, again)) and len(got) == len(rows)
    sizes = {}
    for _, s, t in rows:
        sizes[s] = sizes.get(s, 0) + len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    want = reshared(sizes)
    by_size = {v: s for s, v in sizes.items()}
    assert len(by_size) == len(sizes)
    taken = dict.fromkeys(sizes, 0)
    for r in got:
        source = by_size[r["source_size"]]
        assert r["target"] == pytest.approx(want[source])
        assert r["taken"] in (0, r["size"], 2 * r["size"])
        taken[source] += r["taken"]
    assert all(abs(taken[s] - want[s]) <= 90 for s in sizes)


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, source string, text string")).collect() == []
