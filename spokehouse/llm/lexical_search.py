"""Ranked lexical search: the documents that match each item best, over the whole corpus.

A document's score for an item sums, over the item's terms, the term's weight (rarer terms
weigh more) times a share that grows with its occurrences and shrinks with the document's
length. All of it is integer arithmetic, so results don't depend on how the work is split.

Documents are turned into postings of the items' terms once, which also gives the corpus
counts. Then each task ranks its own documents, a block at a time, and keeps the best of
each item; those few are compared across tasks. Within a block the two classic orders of
work are combined for each item:

1. Short posting lists are summed term by term into accumulators.
2. The accumulators then count as one more list with a known maximum. Documents are taken
   from the lists that could lift them among the best so far; the others, mostly those of
   common words, are only looked up for documents that still have a chance.

Terms are runs of letters and digits, where all characters beyond ASCII count as letters;
only A to Z are put in lower case. Terms are told apart by 64-bit hashes. NULL and empty
texts have no terms and are never found, and an item without terms finds nothing. Repeated
rows of documents or items count as many times as they occur. Ids of documents are integers;
a NULL id comes last among equal scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.llm import text_arrays as ta
from spokehouse.llm.tables import kept, named

BEST = 10
#: Items that are searched for at a time, which bounds what tasks hold of them.
ITEMS = 2000
#: Documents of a block, and the share of them from which a posting list is long.
BLOCK, LONG_SHARE = 8192, 1 / 16
_INSIDE = ta.separators(bytes(b for b in range(128) if not chr(b).isalnum()))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_NO_ID = np.iinfo(np.int64).max


def _terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = ta.utf8(column)
    return ta.words(_LOWER[data], bounds, _INSIDE)


def _lists(values: np.ndarray, row: np.ndarray, rows: int) -> pa.Array:
    bounds = np.searchsorted(row, np.arange(rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(values))


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in ta.runs(batches, 1):
        words, bounds = _terms(batch.column(1))
        sets = [np.unique(words[a:b]).view(np.int64) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], ["item", "terms"])


def postings(docs: DataFrame, vocabulary: np.ndarray, id_col: str, text_col: str) -> DataFrame:
    """``doc_id, n, terms, times``: each document's number of terms, and which of the sorted ``vocabulary`` occur how often."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.runs(batches, 1):
            words, bounds = _terms(batch.column(1))
            at = np.minimum(np.searchsorted(known.value, words), len(known.value) - 1)
            found = known.value[at] == words
            row = np.repeat(np.arange(len(batch)), np.diff(bounds))[found]
            pair, times = np.unique(row * len(known.value) + at[found], return_counts=True)
            row, term = np.divmod(pair, len(known.value))
            columns = [batch.column(0), pa.array(np.diff(bounds)), _lists(term.astype(np.int32), row, len(batch)), _lists(times.astype(np.int32), row, len(batch))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "terms", "times"])

    rows = docs.select(named(id_col).cast("long").alias("doc_id"), named(text_col).alias("text"))
    return rows.mapInArrow(count, "doc_id long, n long, terms array<int>, times array<int>")


class Block:
    """The posting lists of some documents, each posting with what it adds to a score."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray, documents: int, length: int):
        self.ids = batch.column(0).fill_null(_NO_ID).to_numpy()
        terms, times = batch.column(2), batch.column(3).flatten().to_numpy().astype(np.int64)
        doc = np.repeat(np.arange(len(batch)), np.diff(terms.offsets.to_numpy()))
        long_text = 10 + 90 * batch.column(1).to_numpy() * documents // max(length, 1)
        term = terms.flatten().to_numpy()
        order = np.argsort(term, kind="stable")
        term, self.doc, times = term[order], doc[order], times[order]
        self.adds = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * long_text[self.doc]))
        self.start = np.searchsorted(term, np.arange(len(weights) + 1))
        self.full: dict[int, np.ndarray] = {}

    def looked_up(self, term: int) -> np.ndarray:
        """A long list with a place for every document."""
        if term not in self.full:
            row = np.zeros(len(self.ids), np.int64)
            row[self.doc[self.start[term] : self.start[term + 1]]] = self.adds[self.start[term] : self.start[term + 1]]
            self.full[term] = row
        return self.full[term]

    def candidates(self, terms: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents with their scores: all with a score of at least ``least``, above 0."""
        size = self.start[terms + 1] - self.start[terms]
        short, long = terms[size <= LONG_SHARE * len(self.ids)], terms[size > LONG_SHARE * len(self.ids)]
        score = np.zeros(len(self.ids), np.int64)
        for t in short:
            score[self.doc[self.start[t] : self.start[t + 1]]] += self.adds[self.start[t] : self.start[t + 1]]
        lists = sorted(((int(self.looked_up(t).max()), int(t)) for t in long), reverse=True)
        rest = sum(top for top, _ in lists)
        alive = np.flatnonzero(score + rest >= least) if rest >= least else np.flatnonzero(score)
        for top, t in lists:
            alive = alive[score[alive] + rest >= least]
            score[alive] += self.looked_up(t)[alive]
            rest -= top
        alive = alive[score[alive] >= max(least, 1)]
        return alive, score[alive]


def _best_of(scores: np.ndarray, ids: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(scores) > 4 * n:
        high = scores >= np.partition(scores, -n)[-n]
        scores, ids = scores[high], ids[high]
    order = np.lexsort((ids, -scores))[:n]
    return scores[order], ids[order]


def _search(index: DataFrame, keys: np.ndarray, items: list[np.ndarray], weights: np.ndarray, documents: int, length: int, best: int) -> DataFrame:
    """``at, doc_id, score``: the best documents of each task for each item, which ``keys`` tell apart."""
    shared = index.sparkSession.sparkContext.broadcast((items, weights))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, weight = shared.value
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in terms]
        for batch in batches:
            for low in range(0, len(batch), BLOCK):
                block = Block(batch.slice(low, BLOCK), weight, documents, length)
                for i, (scores, ids) in enumerate(found):
                    least = int(scores[-1]) if len(scores) == best else 0
                    docs, more = block.candidates(terms[i], least)
                    if len(docs):
                        found[i] = _best_of(np.concatenate([scores, more]), np.concatenate([ids, block.ids[docs]]), best)
        scores, ids = (np.concatenate([f[side] for f in found]) for side in (0, 1))
        at = np.repeat(keys, [len(s) for s, _ in found])
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(ids, mask=ids == _NO_ID), pa.array(scores)], ["at", "doc_id", "score"])

    return index.mapInArrow(rank, "at long, doc_id long, score long")


def _ranked(docs: DataFrame, items: DataFrame, best: int, id_col: str, text_col: str) -> DataFrame:
    """The best documents for a bounded number of items (``at, item, terms``)."""
    rows = items.select("at", "terms").toArrow()
    hashes = rows.column("terms").combine_chunks()
    vocabulary, term = np.unique(hashes.flatten().to_numpy().view(np.uint64), return_inverse=True)
    index = kept(postings(docs, vocabulary, id_col, text_col), "postings")
    total = index.agg(F.count_if(F.col("n") > 0).alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("length")).first()
    holding = np.zeros(len(vocabulary), np.int64)
    counts = index.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n")).toArrow()
    holding[counts.column("term").to_numpy()] = counts.column("n").to_numpy()
    weights = np.array([math.floor(1000 * math.log((2 * total.documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    terms = np.split(term, np.cumsum(np.diff(hashes.offsets.to_numpy()))[:-1])
    found = _search(index, rows.column("at").to_numpy(), terms, weights, total.documents, total.length, best)
    place = Window.partitionBy("at").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    top = found.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= best)
    return top.join(F.broadcast(items.select("at", "item")), "at").select(F.col("item").alias("item_id"), "rank", "doc_id", "score")


def ranked_documents(docs: DataFrame, items: DataFrame, best: int = BEST, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``best`` documents of each item with a score above 0, equal scores by id."""
    texts = items.select(named(item_col).alias("item"), named(item_text_col).alias("text"))
    split = texts.mapInArrow(_item_terms, f"item {texts.schema[0].dataType.simpleString()}, terms array<long>")
    wanted = kept(split.where("size(terms) > 0").withColumn("at", F.monotonically_increasing_id()), "search_items")
    parts = math.ceil(wanted.count() / ITEMS)
    if parts == 0:
        return wanted.select(F.col("item").alias("item_id"), F.lit(1).alias("rank"), F.col("at").alias("doc_id"), F.col("at").alias("score"))
    blocks = [wanted.where(F.pmod(F.xxhash64("at"), F.lit(parts)) == part) for part in range(parts)]
    return reduce(DataFrame.unionByName, [_ranked(docs, block, best, id_col, text_col) for block in blocks if parts == 1 or not block.isEmpty()])
