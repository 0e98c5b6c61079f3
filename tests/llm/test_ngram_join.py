"""Near-copy groups against a brute-force comparison of all pairs."""

import random
import re

import pytest

from canvass.llm.ngram_join import similar_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min(rows[k][0] for k in range(len(rows)) if group[k] == g) for g in group}
    return sorted((rows[k][0], len(sets[k]), least[group[k]]) for k in range(len(rows)))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies with a few changed words, chains of copies, and odd values."""
    rng = random.Random(5)
    vocabulary = [f"w{k}" for k in range(300)]
    texts = [None, "", " \t\n", "one", "ONE", "one two three", "one  two\nthree", "Äb c", "äb c"]
    for _ in range(12):
        base = rng.choices(vocabulary, k=rng.choice([6, 40, 150]))
        texts.append(" ".join(base))
        for _ in range(rng.choice([1, 4, 25])):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 3, 5])):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append("  ".join(copy))
    texts += [" ".join(rng.choices(vocabulary, k=30_000))] * 2
    return list(enumerate(texts)) + [(20, texts[20])]


def test_equals_brute_force(spark, rows):
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, gram string").repartition(5)
    assert sorted(map(tuple, similar_documents(docs).collect())) == brute_force(rows)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert similar_documents(docs).collect() == []
