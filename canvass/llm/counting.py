"""Corpus-wide counts in a fixed number of slots.

Tasks count into arrays and send them in blocks; blocks of one number are
added as they stream by.  Memory and the result are bounded for any corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLOCKS = 64
SCHEMA = "block int, counts binary"


def as_blocks(counts: np.ndarray) -> pa.RecordBatch:
    """One task's counts (uint32, length a multiple of 64)."""
    return pa.RecordBatch.from_arrays(
        [pa.array(range(BLOCKS), pa.int32()), pa.array([p.tobytes() for p in counts.reshape(BLOCKS, -1)], pa.binary())],
        names=["block", "counts"])


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, counts in zip(batch.column("block").to_pylist(), batch.column("counts"), strict=True):
            part = np.frombuffer(counts.as_buffer(), np.uint32).astype(np.uint64)
            sums[block] = sums[block] + part if block in sums else part
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(sums), pa.int32()), pa.array([v.tobytes() for v in sums.values()], pa.binary())],
        names=["block", "counts"])


def total_counts(blocks: DataFrame, size: int) -> np.ndarray:
    """The sum of all tasks' counts; zeros when no task sent any."""
    rows = blocks.select("block", "counts").repartition(BLOCKS, "block").mapInArrow(_add, SCHEMA).collect()
    if not rows:
        return np.zeros(size, np.uint64)
    return np.concatenate([np.frombuffer(r["counts"], np.uint64) for r in sorted(rows, key=lambda r: r["block"])])
