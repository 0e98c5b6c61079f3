"""Word and n-gram hashes of whole texts, computed over byte arrays.

A word is a run of bytes other than space and \\t \\n \\v \\f \\r.  Each word's
64-bit hash comes from one running sum over the text's bytes, so a batch costs
a few array passes and no Python work per word.  Hashes depend on the bytes
alone: every task and every rerun gives the same ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 18
CHUNK_TEXTS = 512
MAX_GRAM = 8

# Splits a text into words without punctuation: everything in ASCII but letters and digits.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_rng = np.random.Generator(np.random.PCG64(20_210_601))
_BYTE = _rng.integers(0, 2**64, 256, dtype=np.uint64)
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[65:91] = _BYTE[97:123]
_PLACE = _rng.integers(0, 2**63, MAX_GRAM + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 1
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers: dict[str, np.ndarray] = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(kind: str, n: int) -> np.ndarray:
    """The first ``n`` powers of the base, or of its inverse modulo 2**64."""
    if len(_powers[kind]) < n:
        step = _BASE if kind == "up" else pow(_BASE, -1, 2**64)
        steps = np.full(max(n, 2 * CHUNK_BYTES), step, np.uint64)
        steps[0] = 1
        _powers[kind] = np.cumprod(steps, dtype=np.uint64)
    return _powers[kind][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a string array, and each text's bounds; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    flat = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return flat, bounds


class WordChunk:
    """The words of some consecutive texts: bounds per text, byte positions, and hashes on demand."""

    def __init__(self, first: int, part: np.ndarray, edges: np.ndarray, lower: bool):
        self.first, self.edges = first, edges
        word = ~_SPACE[part]
        begins, stops = word.copy(), word.copy()
        begins[1:] &= ~word[:-1]
        stops[:-1] &= ~word[1:]
        inner = edges[(edges > 0) & (edges < len(part))]
        begins[inner] = word[inner]
        stops[inner - 1] = word[inner - 1]
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        self.bounds = np.searchsorted(self.starts, edges)
        self._sums = np.zeros(len(part) + 1, np.uint64)
        table = _BYTE_LOWER if lower else _BYTE
        np.cumsum(table[part] * _power("up", len(part)), dtype=np.uint64, out=self._sums[1:])
        self._scale = _power("down", max(1, len(part)))[self.starts]

    def hashes(self) -> np.ndarray:
        return mix((self._sums[self.ends] - self._sums[self.starts]) * self._scale)

    def prefixes(self, size: int) -> np.ndarray:
        """Hashes of each word's first ``size`` bytes; a shorter word counts whole."""
        ends = np.minimum(self.starts + size, self.ends)
        return mix((self._sums[ends] - self._sums[self.starts]) * self._scale + np.uint64(size))


def word_chunks(texts: pa.Array, lower: bool = True) -> Iterator[WordChunk]:
    """Cut a string array into chunks of bounded size and number of texts, never inside a text."""
    flat, bounds = text_bytes(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + CHUNK_BYTES, "right")) - 1)
        last = min(last, first + CHUNK_TEXTS)
        yield WordChunk(first, flat[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first], lower)
        first = last


class ByteHashes:
    """Hashes of byte strings inside one buffer, each in constant time."""

    def __init__(self, data: np.ndarray):
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE[data] * _power("up", max(1, len(data)))[:len(data)], dtype=np.uint64, out=self._sums[1:])
        self._scale = _power("down", len(data) + 1)

    def __call__(self, starts: np.ndarray, size: int) -> np.ndarray:
        return mix((self._sums[starts + size] - self._sums[starts]) * self._scale[starts])


def word_counts(texts: pa.Array) -> np.ndarray:
    """The number of words of every text."""
    return np.concatenate([np.zeros(0, np.int64), *(np.diff(c.bounds) for c in word_chunks(texts))])


def gram_hashes(hashes: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words, and their bounds per text.

    A text of fewer words, but at least one, gives its whole word sequence as one run.
    """
    sizes = np.diff(bounds)
    total = len(hashes)
    padded = np.concatenate([hashes, np.zeros(n, np.uint64)])
    grams = np.full(total, n, np.uint64) * _PLACE[n]
    for k in range(n):
        grams += padded[k:k + total] * _PLACE[k]
    keep = np.arange(total) + n <= np.repeat(bounds[1:], sizes)
    for text in np.flatnonzero((sizes > 0) & (sizes < n)):
        lo, size = bounds[text], sizes[text]
        keep[lo] = True
        grams[lo:lo + 1] = _PLACE[n:n + 1] * np.uint64(size) + (hashes[lo:lo + size] * _PLACE[:size]).sum(dtype=np.uint64)
    counts = np.where(sizes >= n, sizes - n + 1, np.minimum(sizes, 1))
    return mix(grams[keep]), np.concatenate([[0], np.cumsum(counts)])
