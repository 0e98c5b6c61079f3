"""Quality rules applied as a short-circuit cascade.

Some counts are taken of every text.  Further rules then decide which texts
stay, and a text meets the next rule only while no rule has rejected it.  Each
task runs all rules on its first texts, which are its sample: it times them and
notes what they reject.  From then on the rule that rejects most texts for its
cost comes first, then the one that rejects most of what the first leaves, and
so on.  A text stays if no rule rejects it, so the order changes the cost and
never the verdict.
"""

from __future__ import annotations

import time
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from canvass.llm.tokens import gram_hashes, mix, text_bytes, word_chunks
from canvass.session import configure_session
from canvass.sources.tables import scan_table

# How many texts a task measures with every rule before it orders them.
SAMPLE_TEXTS = 500

MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SCHEMA = ", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, kept boolean"

_SPACES = b" \t\n\v\f\r"


def _byte_set(members: bytes) -> np.ndarray:
    table = np.zeros(256, np.uint8)
    table[list(members)] = 1
    return table


SYMBOL = _byte_set(b"#*$%&|<>")
SHOUT = _byte_set(b"!?")
CAPITAL = _byte_set(bytes(range(65, 91)))
LETTER = _byte_set(bytes([*range(65, 91), *range(97, 123), *range(128, 256)]))
# Bytes that begin a character outside white space.
VISIBLE = _byte_set(bytes(b for b in range(256) if b not in _SPACES and b & 0xC0 != 0x80))
VISIBLE_BYTE = _byte_set(bytes(b for b in range(256) if b not in _SPACES))


@dataclass
class Texts:
    """Some texts as bytes, with their bounds and the counts already taken of them."""

    data: np.ndarray
    bounds: np.ndarray
    counts: dict[str, np.ndarray]

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def total(self, table: np.ndarray) -> np.ndarray:
        """How many bytes of each text are in a set of bytes."""
        sums = np.concatenate([[0], np.cumsum(table[self.data], dtype=np.int64)])
        return np.diff(sums[self.bounds])

    def __iter__(self) -> Iterator[bytes]:
        data = self.data.tobytes()
        return (data[a:b] for a, b in zip(self.bounds[:-1].tolist(), self.bounds[1:].tolist(), strict=True))

    def where(self, keep: np.ndarray) -> Texts:
        sizes = np.diff(self.bounds)
        return Texts(self.data[np.repeat(keep, sizes)], np.concatenate([[0], np.cumsum(sizes[keep])]),
                     {name: c[keep] for name, c in self.counts.items()})


@dataclass(frozen=True)
class Rule:
    """``rejects`` gives one truth value for each of the texts."""

    name: str
    rejects: Callable[[Texts], np.ndarray]


def _odd_word_length(t: Texts) -> np.ndarray:
    chars, words = t.counts["word_chars"], t.counts["n_words"]
    return (chars < 2 * words) | (chars > 14 * words)


def _packs_small(t: Texts) -> np.ndarray:
    """Texts that pack to less than a tenth of their size say little."""
    return np.array([10 * len(zlib.compress(text, 1)) < len(text) for text in t], bool)


RULES = (
    Rule("symbols", lambda t: 10 * t.counts["n_symbols"] > t.counts["n_words"] * 3),
    Rule("word length", _odd_word_length),
    Rule("repeated lines", lambda t: 2 * t.counts["n_dup_lines"] > t.total(_byte_set(b"\n")) + 1),
    Rule("capitals", lambda t: 2 * t.total(CAPITAL) > t.total(LETTER)),
    Rule("exclamations", lambda t: 2 * t.total(SHOUT) > t.counts["n_words"]),
    Rule("few letters", lambda t: 10 * t.total(LETTER) < 6 * t.total(VISIBLE_BYTE)),
    Rule("repetitive", _packs_small),
)


class Cascade:
    """Rules in the order of what they reject for their cost, as a sample of texts shows it."""

    def __init__(self, rules: Sequence[Rule], sample_texts: int = SAMPLE_TEXTS, clock: Callable[[], float] = time.perf_counter):
        self.rules, self.clock, self.wanted = list(rules), clock, sample_texts
        self._seconds = np.zeros(len(self.rules))
        self._rejected: list[np.ndarray] = []
        self._seen = 0

    def _learn(self, texts: Texts) -> np.ndarray:
        found = np.zeros((len(self.rules), len(texts)), bool)
        for k, rule in enumerate(self.rules):
            begin = self.clock()
            found[k] = rule.rejects(texts)
            self._seconds[k] += self.clock() - begin
        self._rejected.append(found)
        self._seen += len(texts)
        if self._seen >= self.wanted:
            self._order()
        return ~found.any(axis=0)

    def _order(self) -> None:
        rejected, cost = np.concatenate(self._rejected, axis=1), np.maximum(self._seconds, 1e-9)
        left, order = list(range(len(self.rules))), []
        while left:
            # The cheaper one comes first among rules that reject nothing more.
            best = max(left, key=lambda k: (rejected[k].sum() / cost[k], -cost[k]))
            order.append(best)
            left.remove(best)
            rejected = rejected[:, ~rejected[best]]
        self.rules = [self.rules[k] for k in order]
        self._rejected = []

    def keeps(self, texts: Texts) -> np.ndarray:
        """Which texts no rule rejects."""
        if self._seen < self.wanted:
            return self._learn(texts)
        alive = np.ones(len(texts), bool)
        for rule in self.rules:
            if not len(texts):
                break
            passed = ~rule.rejects(texts)
            alive[alive] = passed
            texts = texts.where(passed)
        return alive


def _repeated_lines(text: bytes) -> int:
    lines = text.split(b"\n")
    if len(set(lines)) == len(lines):
        return 0
    lines = [line for line in lines if line.strip(_SPACES)]
    return len(lines) - len(set(lines))


def _repeated_words(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per text: words inside runs of three words that the text holds twice or more."""
    grams, edges = gram_hashes(hashes, bounds, 3)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(edges))
    keys = mix(grams + text.astype(np.uint64))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(keys), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    first = (np.arange(len(keys)) - edges[text] + bounds[text])[again]
    inside = np.zeros(len(hashes) + 1, np.int64)
    for k in range(3):
        inside[first + k] = 1
    return np.diff(np.concatenate([[0], np.cumsum(inside)])[bounds])


def count_texts(texts: pa.Array) -> Iterator[Texts]:
    """Cut texts into blocks of about a megabyte, and take the counts of each block."""
    data, bounds = text_bytes(texts)
    for chunk in word_chunks(texts, lower=False):
        upto = chunk.first + len(chunk.edges) - 1
        block = Texts(data[bounds[chunk.first]:bounds[upto]], chunk.edges, {})
        block.counts = {
            "n_words": np.diff(chunk.bounds),
            "word_chars": block.total(VISIBLE),
            "n_symbols": block.total(SYMBOL),
            "n_dup_lines": np.array([_repeated_lines(t) for t in block], np.int64),
            "n_repeat_words": _repeated_words(chunk.hashes(), chunk.bounds),
        }
        yield block


def judge_texts(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Counts and verdict for each row of ``docs``, which needs ``doc_id`` and ``text``; other columns are ignored.

    ``base_failed``: under 50 words, or over half of the words inside repeated
    runs of three.  ``kept``: neither that nor rejected by a rule.  Words are
    runs of anything but white space.  A null, empty or blank text has counts of
    0 and fails.  Repeated rows and null ids are judged like any other, and a
    text is always judged whole, however long.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cascade = Cascade(rules)
        for batch in batches:
            ids, first = batch.column("doc_id"), 0
            for block in count_texts(batch.column("text")):
                words = block.counts["n_words"]
                failed = (words < MIN_WORDS) | (block.counts["n_repeat_words"] > MAX_REPEATED_SHARE * words)
                kept = ~failed
                kept[kept] = cascade.keeps(block.where(kept))
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(first, len(block)), *(pa.array(block.counts[c], pa.int64()) for c in COUNTS),
                     pa.array(failed), pa.array(kept)],
                    names=["doc_id", *COUNTS, "base_failed", "kept"])
                first += len(block)

    return docs.selectExpr("doc_id", "cast(text as string) as text").mapInArrow(judge, f"doc_id {id_type}, {SCHEMA}")


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by the quality rules."""
    configure_session(spark)
    return judge_texts(scan_table(spark, f"{data_dir.rstrip('/')}/documents.parquet"))
