"""Packing tokenised documents into sequences of a fixed capacity by linear grouping.

Documents longer than the capacity are cut into full pieces and a rest. The packing is
planned on the driver from one histogram, the number of pieces of each length, whose size
the capacity bounds:

1. Long pieces, in order of length, form groups of equal cardinality, and every length
   counts as its group's largest.
2. With these few sizes, the fullest configuration that holds the longest piece left is
   looked for and repeated while there are pieces for it, until all are placed.
3. The real lengths take the places of the rounded ones, which leaves some more room.
4. Short pieces, longest first, go where they fit best, or into new sequences.

A piece's place depends on its length and its number among the pieces of that length, so
the plan is a short table of runs, and Spark only numbers the pieces and looks them up.

NULL texts are empty documents: they hold the end token alone. Repeated rows are packed
as often as they occur. An empty table gives an empty result.
"""

from __future__ import annotations

import json
import re
import zlib
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.llm import text_arrays as ta
from spokehouse.llm.tables import kept, named
from spokehouse.llm.word_table import WordTable

CAPACITY, END_TOKEN = 4096, 1
#: Pieces over this share of the capacity are long.
LONG_SHARE = 1 / 8
GROUPS = 256
#: Parts into which the pieces of one length are dealt to be numbered.
CELLS = 256

PIECE = "doc_id {}, piece int, start long, length long, ids_crc32 long"
_encoders: dict = {}


class WordEncoder:
    """Token ids of texts, word by word, for tokenizers that drop white space and never join words across it.

    Most words are letters and then punctuation, which the tokenizer takes apart and puts in
    lower case. Such stems are encoded once, many at a time, and told apart by the tokens
    that end a word. Other words are encoded one by one.
    """

    plain = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
    stem = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+|[!-&(-/:-@\[-`{-~]+")

    def __init__(self, definition: str):
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        suffix = json.loads(definition)["model"].get("end_of_word_suffix")
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self.stems, self.words = WordTable(self._stem_ids), WordTable(self._ids)

    def _stem_ids(self, stems: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded: dict[str, bytes] = {}
        joined = [s for s in stems if self.stem.fullmatch(s)] if self.ends.any() else []
        for at in range(0, len(joined), 20_000):
            some = joined[at : at + 20_000]
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, "<u4")
            raw, start = ids.tobytes(), 0
            for stem, end in zip(some, (4 * (np.flatnonzero(self.ends[ids]) + 1)).tolist(), strict=True):
                encoded[stem] = raw[start:end]
                start = end
        others = [s for s in stems if s not in encoded]
        for word, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False), strict=True):
            encoded[word] = np.array(found.ids, "<u4").tobytes()
        parts = [encoded[s] for s in stems]
        return np.frombuffer(b"".join(parts), "<u4"), np.array([len(p) // 4 for p in parts], np.int64)

    def _ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        match = map(self.plain.fullmatch, words) if self.ends.any() else [None] * len(words)
        split = [(m[1].lower(), m[2]) if m else (w, "") for w, m in zip(words, match, strict=True)]
        ids, bounds = self.stems.look_up(pa.array([part for pair in split for part in pair], pa.string()))
        return ids, np.diff(bounds[::2])

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each with the end token, and where each text's ids start and the last one's end."""
        ids, bounds = self.words.look_up(column)
        ends = bounds[1:] + np.arange(len(column))
        closed = np.full(len(ids) + len(column), END_TOKEN, "<u4")
        closed[np.delete(np.arange(len(closed)), ends)] = ids
        return closed, np.concatenate([[0], ends + 1])


def token_pieces(docs: DataFrame, tokenizer: str, with_ids: bool, id_col: str, text_col: str, capacity: int = CAPACITY) -> DataFrame:
    """The pieces of each document: ``doc_id, piece, start, length, ids_crc32`` and, if asked for, their ``ids``."""
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in _encoders or _encoders["file"] != tokenizer:
            _encoders.update(encoder=WordEncoder(definition.value), file=tokenizer)
        for batch in ta.runs(batches, 1):
            ids, bounds = _encoders["encoder"].encode(batch.column(1))
            pieces = -(-np.diff(bounds) // capacity)
            row = np.repeat(np.arange(len(batch)), pieces)
            number = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            first = bounds[row] + capacity * number
            last = np.minimum(first + capacity, bounds[row + 1])
            raw = memoryview(ids).cast("B")
            sums = [zlib.crc32(raw[a:b]) for a, b in zip((4 * first).tolist(), (4 * last).tolist(), strict=True)]
            columns = [batch.column(0).take(pa.array(row)), pa.array(number, pa.int32()), pa.array(capacity * number), pa.array(last - first), pa.array(sums, pa.int64())]
            if with_ids:  # the pieces follow one another without gaps
                columns.append(pa.ListArray.from_arrays(pa.array(np.append(first, len(ids)).astype(np.int32)), pa.array(ids.view("<i4"))))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: len(columns)])

    schema = PIECE.format(docs.select(named(id_col)).schema[0].dataType.simpleString()) + ", ids array<int>" * with_ids
    return docs.select(named(id_col).alias("doc_id"), named(text_col).alias("text")).mapInArrow(cut, schema)


def _fullest(sizes: list[int], counts: list[int], first: int, capacity: int) -> dict[int, int]:
    """The group's ``first`` and others, at most as many as there are, that fill the capacity best."""
    room = capacity - sizes[first]
    fits = (1 << (room + 1)) - 1
    sums, steps = 1, []
    for g in range(len(sizes)):
        left = counts[g] - (g == first)
        for _ in range(min(left, room // sizes[g])):
            wider = (sums | sums << sizes[g]) & fits
            if wider == sums:
                break
            steps.append((g, sums))
            sums = wider
    total, chosen = sums.bit_length() - 1, defaultdict(int, {first: 1})
    for g, before in reversed(steps):
        if not before >> total & 1:
            total -= sizes[g]
            chosen[g] += 1
    return chosen


class Plan:
    """Runs of pieces that go to consecutive sequences at one offset.

    Pieces are ranked by length. The piece of rank ``first + i`` of a run goes to sequence
    ``sequence + i``.
    """

    def __init__(self, lengths: dict[int, int], capacity: int = CAPACITY):
        self.capacity, self.sequences = capacity, 0
        self.runs: list[tuple[int, int, int]] = []  # first rank, sequence, offset
        self.free: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left: first sequence, how many
        self.rooms = 0  # which of them exist, as bits
        self.lengths = sorted(lengths)
        self.before = [0, *np.cumsum([lengths[n] for n in self.lengths]).tolist()]
        shorter = bisect_right(self.lengths, int(capacity * LONG_SHARE))
        self._place_long(self.before[shorter], self.before[-1])
        for at in reversed(range(shorter)):
            self._place_short(self.lengths[at], self.before[at], self.before[at + 1] - self.before[at])
        self.runs.sort()

    def _length(self, rank: int) -> int:
        return self.lengths[bisect_right(self.before, rank) - 1]

    def _open(self, room: int, sequence: int, n: int) -> None:
        self.free[room].append((sequence, n))
        self.rooms |= 1 << room

    def _place_long(self, low: int, high: int) -> None:
        per_group = max(1, -(-(high - low) // GROUPS))
        ends = [*range(high, low, -per_group), low][::-1]
        sizes = [self._length(end - 1) for end in ends[1:]]
        counts = [b - a for a, b in zip(ends, ends[1:], strict=False)]
        while any(counts):
            longest = max(g for g, n in enumerate(counts) if n)
            chosen = _fullest(sizes, counts, longest, self.capacity)
            copies = min(counts[g] // k for g, k in chosen.items())
            taken = []
            for g, k in chosen.items():
                for _ in range(k):
                    counts[g] -= copies
                    taken.append(ends[g] + counts[g])
            self._substitute(taken, copies)

    def _substitute(self, taken: list[int], copies: int) -> None:
        """Give ``copies`` sequences the real pieces from these ranks on, in stretches of equal lengths."""
        at = 0
        while at < copies:
            which = [bisect_right(self.before, rank + at) for rank in taken]
            n = min(copies - at, *(self.before[w] - rank - at for w, rank in zip(which, taken, strict=True)))
            offset = 0
            for w, rank in zip(which, taken, strict=True):
                self.runs.append((rank + at, self.sequences, offset))
                offset += self.lengths[w - 1]
            self._open(self.capacity - offset, self.sequences, n)
            self.sequences += n
            at += n

    def _place_short(self, length: int, rank: int, left: int) -> None:
        while left:
            fitting = self.rooms >> length
            if not fitting:
                n = -(-left // (self.capacity // length))
                self._open(self.capacity, self.sequences, n)
                self.sequences += n
                continue
            room = length + (fitting & -fitting).bit_length() - 1
            sequence, n = self.free[room].pop()
            if not self.free[room]:
                self.rooms ^= 1 << room
            used = min(n, left)
            if used < n:
                self._open(room, sequence + used, n - used)
            each = min(room // length, left // used)
            for i in range(each):
                self.runs.append((rank, sequence, self.capacity - room + i * length))
                rank += used
            left -= each * used
            self._open(room - each * length, sequence, used)


def packed(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to written pieces with a ``length``."""
    cell = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(CELLS)).alias("cell")
    counts = kept(pieces.groupBy("length", cell).agg(F.count("*").alias("n")), "piece_counts")
    plan = Plan({r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}, capacity)
    before, names = dict(zip(plan.lengths, plan.before, strict=False)), pieces.columns
    first = F.sum("n").over(Window.partitionBy("length").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1))
    cells = counts.select("length", "cell", F.coalesce(first, F.lit(0)).alias("before"))
    order = Window.partitionBy("length", "cell").orderBy("doc_id", "piece", "ids_crc32")
    ranked = pieces.withColumn("cell", cell).withColumn("at", F.row_number().over(order) - 1).join(cells, ["length", "cell"])
    runs = pieces.sparkSession.sparkContext.broadcast((np.array(plan.runs, np.int64).reshape(-1, 3), before))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, shorter = runs.value
        lengths, ranks = np.array(list(shorter)), np.array(list(shorter.values()))
        for batch in batches:
            length, at = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            rank = ranks[np.searchsorted(lengths, length)] + at
            run = table[np.searchsorted(table[:, 0], rank, "right") - 1]
            columns = [*(batch.column(n) for n in names), pa.array(run[:, 1] + rank - run[:, 0]), pa.array(run[:, 2].copy())]
            yield pa.RecordBatch.from_arrays(columns, [*names, "sequence_id", "offset"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.select(*names, (F.col("before") + F.col("at")).alias("rank")).mapInArrow(place, f"{fields}, sequence_id long, offset long")


def packed_documents(docs: DataFrame, tokenizer: str, with_ids: bool = False, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """The place of every piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``, with ``ids`` if asked for.

    ``tokenizer`` is the path of a word-level tokenizer's definition on the driver.
    """
    return packed(kept(token_pieces(docs, tokenizer, with_ids, id_col, text_col, capacity), "pieces"), capacity)
