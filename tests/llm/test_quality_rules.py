"""Counts against a plain reading of their definitions; the cascade's order and its verdicts."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa

from canvass.llm.quality_rules import RULES, Cascade, Rule, count_texts, judge_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    runs = Counter(zip(words, words[1:], words[2:], strict=False))
    inside = {i + k for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for k in range(3)}
    seen, repeats = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            repeats += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeats, len(inside)


def made_up_texts():
    rng = np.random.default_rng(3)
    words = ["the", "house", "stood", "été", "naïve", "on", "a", "hill", "green", "river", "&&", "ß", "walking", "日本"]
    texts = [None, "", " \n\t ", "one", "a b", "a b c", "a b c a b c", "x y\nx y\n\nx y \n\n", "   "]
    for size in (49, 50, 60, 300, 40_000):
        texts.append(" ".join(rng.choice(words, size)))
        texts.append("".join(rng.choice(["walk ", "on\n", "é\v", "river. ", "&"], size)))
    return texts + texts[-3:]


def test_counts_equal_their_definitions(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(None if k == 4 else k, t, 1) for k, t in enumerate(texts)], "doc_id int, text string, kept int")
    rows = judge_texts(docs.coalesce(1)).collect()
    assert [tuple(r)[1:6] for r in rows] == [plain_counts(t) for t in texts]
    for row in rows:
        assert row["base_failed"] == (row["n_words"] < 50 or 100 * row["n_repeat_words"] > 50 * row["n_words"])
        assert not (row["base_failed"] and row["kept"])
    assert judge_texts(docs.limit(0)).collect() == []


def prose(rng, size):
    return " ".join("".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), rng.integers(2, 9))) for _ in range(size))


def test_plain_prose_stays_and_junk_goes(spark):
    rng = np.random.default_rng(5)
    good = [prose(rng, 80) for _ in range(20)]
    junk = [good[0].upper(), good[1].replace(" ", "&& "), good[2].replace(" ", "! "), good[3].replace(" ", " | "),
            "\n".join([prose(rng, 6)] * 3 + [prose(rng, 2)] * 40)]
    docs = spark.createDataFrame(list(enumerate(good + junk)), "doc_id int, text string")
    assert {r["doc_id"] for r in judge_texts(docs).where("kept").collect()} == set(range(20))


def test_order_follows_rejections_by_cost_and_leaves_the_verdict():
    texts = ["a" * n for n in range(1, 101)]
    (block,) = count_texts(pa.array(texts))
    now, asked = [0.0], {"dear": 0, "cheap": 0, "rare": 0}

    def rule(name, seconds, rejects):
        def run(t):
            now[0] += seconds
            asked[name] += len(t)
            return rejects(t.counts["word_chars"])
        return Rule(name, run)

    rules = [rule("dear", 9.0, lambda n: n > 40), rule("rare", 1.0, lambda n: n % 50 == 0), rule("cheap", 1.0, lambda n: n > 50)]
    cascade = Cascade(rules, sample_texts=100, clock=lambda: now[0])
    first = cascade.keeps(block)
    assert [r.name for r in cascade.rules] == ["cheap", "dear", "rare"] or [r.name for r in cascade.rules] == ["cheap", "rare", "dear"]
    asked.update(dear=0, cheap=0, rare=0)
    assert (cascade.keeps(block) == first).all() and first.sum() == 40
    assert asked["cheap"] == 100 and asked["dear"] <= 50


def test_every_order_gives_the_same_verdict():
    blocks = list(count_texts(pa.array(made_up_texts())))
    for block in blocks:
        kept = [Cascade(order, sample_texts=1) for order in (RULES, RULES[::-1])]
        answers = [c.keeps(block) for c in kept for _ in range(2)]
        assert all((a == answers[0]).all() for a in answers)
