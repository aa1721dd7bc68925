"""Hashed byte n-gram vectors of texts, and deterministic samples of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from spokehouse.llm import text_arrays as ta

#: Rows whose vectors are in memory at a time.
ROWS = 256


def gram_counts(data: np.ndarray, bounds: np.ndarray, size: int, sizes: tuple[int, ...] = (2, 3)) -> np.ndarray:
    """How often each hashed n-gram of bytes occurs in each row, as ``rows x size``."""
    n = len(bounds) - 1
    counts = np.zeros((n, size), np.float32)
    for row in range(n):
        code = data[bounds[row] : bounds[row + 1]].astype(np.uint32)
        for gram in sizes:
            if len(code) >= gram:
                value = np.full(len(code) - gram + 1, gram, np.uint32)
                for k in range(gram):
                    value = (value << np.uint32(8)) + code[k : len(code) - gram + 1 + k]
                value = value * np.uint32(2654435761)
                counts[row] += np.bincount((value ^ value >> np.uint32(15)) % np.uint32(size), minlength=size)
    return counts


def unit(rows: np.ndarray) -> np.ndarray:
    """Each row at length 1; rows of zeros stay."""
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def by_rows(column: pa.Array, use: Callable[[pa.Array], np.ndarray]) -> np.ndarray:
    """``use`` on bounded parts of a text column, one after the other."""
    parts = [use(run.column(0).slice(at, ROWS)) for run in ta.runs(iter([pa.RecordBatch.from_arrays([column], ["t"])]), 0) for at in range(0, len(run), ROWS)]
    return np.concatenate(parts) if parts else np.zeros(0)


def batches_of(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for run in ta.runs(iter([batch]), 0):
        yield from (run.slice(at, ROWS) for at in range(0, len(run), ROWS))


def sampled(key: Column, rate: Column) -> Column:
    """Whether a row belongs to a repeatable sample of about ``rate`` of all rows."""
    return F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1_000_003)) < rate * 1_000_003
