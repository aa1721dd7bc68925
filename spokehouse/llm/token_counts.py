"""Token counts under a unigram vocabulary, computed along a trie of distinct words.

A word's tokens are the pieces of its likeliest segmentation. The forward score of a
position, the best log-probability of all segmentations up to it, depends only on the
characters before it, so words with a common prefix share its scores. The distinct new
words of a batch are visited in sorted order, which walks their trie depth first: each
word keeps the scores of the prefix it shares with the one before and computes the rest.
The count at a word's end is remembered for its later occurrences.

Vocabulary pieces have no probabilities of their own here; they follow Zipf's law by rank.
A character that no piece covers counts as its UTF-8 bytes. NULL and blank texts have 0
tokens.
"""

from __future__ import annotations

import math
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.llm import text_arrays as ta
from spokehouse.llm.tables import named
from spokehouse.llm.word_table import WordTable

#: Stands for the blank before a word.
WORD_START = "▁"
UNKNOWN_BYTE = -25.0
_counters: dict = {}


def piece_scores(model: bytes) -> dict[str, float]:
    """Log-probability of each piece of a sentencepiece vocabulary."""
    from sentencepiece import SentencePieceProcessor

    vocabulary = SentencePieceProcessor(model_proto=model)
    special = lambda i: vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i)
    pieces = [vocabulary.id_to_piece(i) for i in range(vocabulary.get_piece_size()) if not special(i)]
    return {p: -math.log((rank + 10) * math.log(len(pieces))) for rank, p in enumerate(pieces)}


class TrieCounter:
    """Token counts of words, remembered between calls."""

    def __init__(self, scores: dict[str, float]):
        self.scores, self.longest = scores, max(map(len, scores), default=1)
        self.words = WordTable(self._tokens)

    def _tokens(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The number of tokens of each word."""
        scores, longest = self.scores, self.longest
        path, forward, tokens = "", [0.0], [0]
        counts = np.zeros(len(words), np.int64)
        for at in sorted(range(len(words)), key=words.__getitem__):
            text = WORD_START + words[at]
            shared = 0
            for a, b in zip(path, text, strict=False):
                if a != b:
                    break
                shared += 1
            del forward[shared + 1 :], tokens[shared + 1 :]
            for end in range(shared + 1, len(text) + 1):
                size = len(text[end - 1].encode("utf-8", "replace"))
                best, count = forward[end - 1] + UNKNOWN_BYTE * size, tokens[end - 1] + size
                for start in range(max(0, end - longest), end):
                    score = scores.get(text[start:end])
                    if score is not None and forward[start] + score > best:
                        best, count = forward[start] + score, tokens[start] + 1
                forward.append(best)
                tokens.append(count)
            path = text
            counts[at] = tokens[-1]
        return counts, np.ones(len(words), np.int64)

    def count(self, column: pa.Array) -> np.ndarray:
        """The number of tokens of each text."""
        tokens, bounds = self.words.look_up(column)
        before = np.concatenate([[0], np.cumsum(tokens)])
        return before[bounds[1:]] - before[bounds[:-1]]


def token_count(spark: SparkSession, text: Column, vocabulary: str) -> Column:
    """The number of tokens of each text; ``vocabulary`` is the path of a sentencepiece model on the driver."""
    model = spark.sparkContext.broadcast(Path(vocabulary).read_bytes())

    @F.arrow_udf("long")
    def count(column: pa.Array) -> pa.Array:
        if _counters.get("file") != vocabulary:
            _counters.update(counter=TrieCounter(piece_scores(model.value)), file=vocabulary)
        parts = ta.runs(iter([pa.RecordBatch.from_arrays([column], ["text"])]), 0)
        return pa.array(np.concatenate([np.zeros(0, np.int64), *[_counters["counter"].count(part.column(0)) for part in parts]]))

    return count(text)


def counted_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_tokens`` for each document."""
    return docs.select(named(id_col).alias("doc_id"), token_count(docs.sparkSession, named(text_col), vocabulary).alias("n_tokens"))
