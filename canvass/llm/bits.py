"""A bounded bitmap of keys: a cheap first test before a shuffled join."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 26
MAX_BITS = 28


def bits_for(keys: int) -> int:
    """A bitmap size that leaves 15 of 16 bits unset, up to 32 MB."""
    return min(MAX_BITS, max(16, (16 * keys).bit_length()))


def slot(key_hash: Column, bits: int = BITS) -> Column:
    """The bit that stands for a key, from the key's 64-bit hash."""
    return F.shiftrightunsigned(key_hash, 64 - bits)


def slot_bitmap(slots: DataFrame, bits: int = BITS) -> np.ndarray:
    """One bit for each value of the column ``slot`` (8 MB in all by default, whatever the number of keys).

    An absent bit proves that the key is absent; a set bit may be a chance hit.
    """
    words = slots.groupBy(F.shiftright("slot", 6).alias("w")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits")).toArrow()
    bitmap = np.zeros(1 << (bits - 6), np.uint64)
    bitmap[words.column("w").to_numpy()] = words.column("bits").to_numpy().view(np.uint64)
    return bitmap


def in_bitmap(bitmap: np.ndarray, slots: np.ndarray) -> np.ndarray:
    slots = slots.astype(np.int64)
    return (bitmap[slots >> 6] >> (slots & 63).astype(np.uint64)) & np.uint64(1) == 1
