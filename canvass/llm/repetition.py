"""Which keys occur more than once, found without shuffling the keys.

Most keys of a corpus (word pairs, byte strings, n-grams) occur once and matter
to no count or join.  Every task sends two bytes for each key: its place within
one of 4,096 parts.  Parts are put together one by one into a bitmap, by which
later steps leave out keys that occur once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from canvass.llm.bits import in_bitmap

PART_BITS = 12
SLOT_BITS = PART_BITS + 16
# Keys that a task gathers before it sends them.
GATHERED_KEYS = 1 << 20
# A bitmap of few keys is folded until it has at most so many slots for each.
ROOM = 256


def _by_part(keys: list[np.ndarray]) -> pa.RecordBatch:
    slots = np.sort((np.concatenate(keys) >> np.uint64(64 - SLOT_BITS)).astype(np.uint32))
    bounds = np.searchsorted(slots, np.arange((1 << PART_BITS) + 1, dtype=np.uint64) << np.uint64(16))
    places = pa.Array.from_buffers(pa.binary(), 1 << PART_BITS, [
        None, pa.py_buffer((2 * bounds).astype(np.int32)), pa.py_buffer(slots.astype(np.uint16))])
    return pa.RecordBatch.from_arrays([pa.array(range(1 << PART_BITS), pa.int32()), places], names=["part", "places"])


def _repeated_places(part: int, again: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([part], pa.int32()), pa.array([np.packbits(again, bitorder="little").tobytes()], pa.binary())], names=["part", "places"])


def _put_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One part after the other, from rows sorted by part, so that memory stays small however many parts a task gets."""
    held = None
    once, again = np.zeros(1 << 16, bool), np.zeros(1 << 16, bool)
    for batch in batches:
        for part, value in zip(batch.column("part").to_pylist(), batch.column("places"), strict=True):
            if part != held:
                if held is not None:
                    yield _repeated_places(held, again)
                held = part
                once[:], again[:] = False, False
            places = np.frombuffer(value.as_buffer(), np.uint16)
            again[places[1:][places[1:] == places[:-1]]] = True
            again[places[once[places]]] = True
            once[places] = True
    if held is not None:
        yield _repeated_places(held, again)


def _folded(bitmap: np.ndarray) -> np.ndarray:
    """The same keys in half as many slots, again and again while there is ample room."""
    while len(bitmap) > 1 << 10 and ROOM * int(np.bitwise_count(bitmap).sum()) < 64 * len(bitmap):
        bitmap = bitmap[:len(bitmap) // 2] | bitmap[len(bitmap) // 2:]
    return bitmap


def repeated_keys(rows: DataFrame, keys_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]]) -> np.ndarray:
    """A bitmap (32 MB at most) of all 64-bit keys that ``keys_of`` gives more than once.

    A key that is not in it occurs once at most; one that is may still do so,
    by chance, and more often the more keys there are.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            for keys in keys_of(batch):
                held.append(keys)
                if sum(map(len, held)) >= GATHERED_KEYS:
                    yield _by_part(held)
                    held = []
        if held:
            yield _by_part(held)

    schema = "part int, places binary"
    parts = rows.mapInArrow(send, schema).repartition("part").sortWithinPartitions("part").mapInArrow(_put_together, schema).toArrow()
    bitmap = np.zeros((1 << PART_BITS, 1 << 10), np.uint64)
    for part, places in zip(parts.column("part").to_pylist(), parts.column("places"), strict=True):
        bitmap[part] = np.frombuffer(places.as_buffer(), np.uint64)
    return _folded(bitmap.ravel())


def is_repeated(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Per key, whether it may occur more than once."""
    return in_bitmap(bitmap, keys >> np.uint64(64 - SLOT_BITS) & np.uint64(64 * len(bitmap) - 1))
