"""Values that depend on single words, worked out once for each distinct word."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from spokehouse.llm import text_arrays as ta

#: Bytes of values and hashes that a Python worker remembers.
REMEMBERED = 96 << 20
_INSIDE = ta.separators(ta.BLANK_BYTES)


class WordTable:
    """A list of numbers for each word between blanks, looked up by the word's 64-bit hash.

    ``learn`` gets new words and returns all their numbers in one array, and how many each
    word has. What is remembered is bounded in bytes, so words of any length do no harm.
    """

    def __init__(self, learn: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], remembered: int = REMEMBERED):
        self.learn, self.remembered = learn, remembered
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.first, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.values: np.ndarray | None = None

    def _add(self, hashes: np.ndarray, words: list[str]) -> None:
        values, size = self.learn(words)
        before = 0 if self.values is None else len(self.values)
        self.values = values if self.values is None else np.concatenate([self.values, values])
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.first = np.insert(self.first, at, before + np.cumsum(size) - size)
        self.size = np.insert(self.size, at, size)

    def look_up(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all words in the column's texts, and where those of each row start and the last one's end."""
        data, bounds = ta.utf8(column)
        start, end = ta.word_spans(data, bounds, _INSIDE)
        hashes, at, which = np.unique(ta.span_hashes(data, start, end), return_index=True, return_inverse=True)
        if self.values is not None and self.values.nbytes + 3 * self.hashes.nbytes > self.remembered:
            self._forget()
        new = ~np.isin(hashes, self.hashes, assume_unique=True)
        if new.any() or self.values is None:
            self._add(hashes[new], [data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(start[at[new]], end[at[new]], strict=True)])
        place = np.searchsorted(self.hashes, hashes)[which]
        size = self.size[place]
        ends = np.concatenate([[0], np.cumsum(size)])
        values = self.values[np.arange(ends[-1]) + np.repeat(self.first[place] - ends[:-1], size)]
        return values, ends[np.searchsorted(start, bounds)]
