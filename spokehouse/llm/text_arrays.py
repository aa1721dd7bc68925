"""Vectorised reading of Arrow text columns: words and byte n-grams as 64-bit hashes.

All functions work on whole texts. Batches are cut into runs of rows with a bounded
number of bytes, so memory follows the longest text, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

RUN_BYTES = 4 << 20
BLANK_BYTES = b" \t\n\x0b\x0c\r"
PUNCTUATION_BYTES = b".,;:!?\"'()"

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BLOCK = 1 << 18
_BYTE_VALUES = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_UP, _DOWN = _powers(_BASE, 2 * _BLOCK), _powers(_INVERSE, 2 * _BLOCK)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes, and where each row starts and the last one ends; NULL is empty."""
    column = column.fill_null("").cast(pa.large_string())
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def runs(batches: Iterator[pa.RecordBatch], text: int, limit: int = RUN_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``limit`` bytes of text, or of one row."""
    for batch in batches:
        if len(batch) == 0:
            continue
        _, bounds = utf8(batch.column(text))
        at = 0
        while at < len(batch):
            end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end


def separators(*groups: bytes) -> np.ndarray:
    """A table of which byte values belong to words."""
    inside = np.ones(256, bool)
    inside[list(b"".join(groups))] = False
    return inside


def word_spans(data: np.ndarray, bounds: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts and ends in the data; no word reaches into the next row."""
    part = inside[data]
    new_row = np.zeros(len(data) + 1, bool)
    new_row[bounds] = True
    starts = part.copy()
    starts[1:] &= ~part[:-1] | new_row[1:-1]
    ends = part
    ends[:-1] &= ~ends[1:] | new_row[1:-1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def words(data: np.ndarray, bounds: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word, and the positions in them at which the rows start and the last one ends."""
    first, last = word_spans(data, bounds, inside)
    return span_hashes(data, first, last), np.searchsorted(first, bounds)


def span_hashes(data: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A hash for the bytes of each span, from spans that follow one another."""
    hashes = np.empty(len(first), np.uint64)
    at = 0
    while at < len(first):
        low = first[at]
        end = max(at + 1, int(np.searchsorted(last, low + _BLOCK, "right")))
        size = last[end - 1] - low
        up, down = (_UP, _DOWN) if size < len(_UP) else (_powers(_BASE, size + 1), _powers(_INVERSE, size + 1))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data[low : last[end - 1]]] * up[:size], out=sums[1:])
        hashes[at:end] = (sums[last[at:end] - low] - sums[first[at:end] - low]) * down[first[at:end] - low]
        at = end
    return mixed(hashes)


def shingles(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words, repeated ones numbered, sorted within their row, and the rows' bounds.

    A row with fewer words has one shingle of all of them; a row without words has none.
    """
    n = np.diff(bounds)
    count = np.where(n > 0, np.maximum(1, n - size + 1), 0)
    ends = np.concatenate([[0], np.cumsum(count)])
    at = np.arange(ends[-1]) + np.repeat(bounds[:-1] - ends[:-1], count)
    row_end = np.repeat(bounds[1:], count)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    out = np.zeros(len(at), np.uint64)
    for j in range(size):
        out = out * np.uint64(_BASE) + np.where(at + j < row_end, padded[at + j], np.uint64(0))
    out = mixed(out)
    for low, high in zip(ends[:-1], ends[1:], strict=True):
        out[low:high].sort()
    new = np.ones(len(out), bool)
    new[1:] = out[1:] != out[:-1]
    new[ends[:-1][count > 0]] = True
    run = np.maximum.accumulate(np.where(new, np.arange(len(out)), 0))
    return mixed(out + (np.arange(len(out)) - run).astype(np.uint64) * np.uint64(_INVERSE)), ends
