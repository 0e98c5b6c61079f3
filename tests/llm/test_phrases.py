"""Phrases against a plain count of all of them."""

import re
from collections import Counter

import numpy as np
import pytest

from canvass.llm import phrases
from canvass.llm.phrases import mine_phrases

CAPITALS = {c: c + 32 for c in range(65, 91)}


def plain_phrases(rows, min_count, limit):
    counts, totals = {}, Counter()
    for lang, text in rows:
        f = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(CAPITALS)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in (1, 2, 3):
                f.update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        common = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        covered = {p for t, a in common.items() if len(t) == 3 for p in (t[:2], t[1:]) if 100 * a >= 50 * f[p]}
        scored = []
        for p, a in common.items():
            if p in covered:
                continue
            score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, totals[lang], -s)
                for rank, (s, a, p, left, right) in enumerate(sorted(scored)[:limit], 1)]
    return sorted(out)


def made_up_rows():
    rng = np.random.default_rng(11)
    words = np.array([f"w{k}" for k in range(40)] + ["Été", "ß", "日本", "Big", "big"])
    chance = 1 / np.arange(1, len(words) + 1)
    rows = [(None, None), ("en", ""), ("en", " \t\n. "), ("de", None)]
    for k in range(400):
        text = rng.choice(words, rng.integers(1, 60), p=chance / chance.sum()).tolist()
        for at in range(0, len(text), 9):
            text[at] += rng.choice([".", ",", "\n", "", "!"])
        if k % 3 == 0:
            text += ["new", "york", "city"] if k % 2 else ["new", "york", "pizza", "bar."]
        rows.append((["en", "de", None, "und"][k % 4], " ".join(text)))
    return [*rows, *rows[-40:], ("fr", "salut " * 30_000)]


@pytest.mark.parametrize(("min_count", "limit"), [(10, 2000), (3, 25), (2, 120)])
def test_equals_a_plain_count(spark, min_count, limit, monkeypatch):
    monkeypatch.setattr(phrases, "CHUNK_BYTES", 3000)
    monkeypatch.setattr(phrases, "BLOCK_RUNS", 500)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, text string, phrase string, n int").repartition(5)
    got = sorted(map(tuple, mine_phrases(docs, min_count, limit).collect()))
    assert got == plain_phrases(rows, min_count, limit)


def test_level_falls_until_enough_phrases_are_left(spark):
    # Made up so that the best pairs all belong to longer phrases and leave one phrase for two pairs.
    rows = [("en", f"a{k} b{k} c{k}.") for k in range(30) for _ in range(12)] + [("en", f"x{k} y{k}. x{k}.") for k in range(40) for _ in range(10)]
    got = sorted(map(tuple, mine_phrases(spark.createDataFrame(rows, "lang string, text string"), 10, 50).collect()))
    assert got == plain_phrases(rows, 10, 50) and len(got) == 50


def test_nothing_frequent_and_empty_table(spark):
    one = spark.createDataFrame([("en", "just one phrase")], "lang string, text string")
    assert mine_phrases(one).collect() == []
    assert mine_phrases(one.limit(0)).collect() == []
