"""Packing as an exact round trip, and token counts against a segmentation per word."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from spokehouse.llm import packing, token_counts


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def test_pieces_join_to_the_tokenizers_ids(odd_docs, no_docs, folder):
    path = os.path.join(folder, "word_bpe_49k.json")
    rows = packing.packed_documents(odd_docs, path, with_ids=True).collect()
    tokenizer = Tokenizer.from_file(path)
    want = sorted(tokenizer.encode(d.text or "", add_special_tokens=False).ids + [1] for d in odd_docs.collect())
    sequences = defaultdict(list)
    for r in rows:
        assert len(r.ids) == r.length <= 4096
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 4096
    whole = [r.ids for r in rows if r.start == 0 and r.length < 4096]
    assert sorted(whole) == [ids for ids in want if len(ids) < 4096]
    assert sum(r.length for r in rows) == sum(map(len, want))
    assert len(sequences) <= 1 + -(-sum(map(len, want)) // 4096)
    assert packing.packed_documents(no_docs, path).count() == 0


def test_cut_documents_keep_their_ids_and_checksums(spark, odd_docs, folder):
    path = os.path.join(folder, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    docs = odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    rows = packing.packed_documents(docs, path, capacity=100).collect()
    got = {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows}
    want = {}
    for d in docs.collect():
        ids = [*tokenizer.encode(d.text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), 100)):
            part = ids[start : start + 100]
            want[d.doc_id, piece] = (start, len(part), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in part)))
    assert len(rows) == len(got) and got == want


def test_odd_words_are_encoded_as_in_whole_texts(folder):
    path = os.path.join(folder, "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        encoder = packing.WordEncoder(file.read())
    tokenizer = Tokenizer.from_file(path)
    texts = ["Don't STOP... 42nd É́a ΣΑΣ ß!? a b x_y <|endoftext|> 日本語 İ 'll ***", "", None, "é ́ ﬁ"]
    want = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for t in texts]
    for remembered in (1 << 20, 1 << 20, 0):  # learned, from memory, and forgotten
        encoder.words.remembered = remembered
        ids, bounds = encoder.encode(pa.array(texts))
        assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)] == want


def test_shared_prefixes_change_no_count():
    scores = {"▁": -3.0, "▁a": -2.0, "ab": -2.5, "b": -3.0, "abc": -2.2, "c": -4.0, "▁ab": -4.1}

    def alone(word):
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            size = len(word[end - 1].encode())
            options = [(best[end - 1][0] + token_counts.UNKNOWN_BYTE * size, best[end - 1][1] + size)]
            options += [(best[s][0] + scores[word[s:end]], best[s][1] + 1) for s in range(end) if word[s:end] in scores]
            best.append(max(options, key=lambda o: o[0]))
        return best[-1][1]

    counter = token_counts.TrieCounter(scores)
    words = ["a", "ab", "abc", "abcb", "abd", "b", "é", "cab"]
    assert counter.count(pa.array([" ".join(words), None, ""])).tolist() == [sum(alone("▁" + w) for w in words), 0, 0]


def test_every_document_is_counted(odd_docs, no_docs, folder):
    path = os.path.join(folder, "piece_bpe_32k.model")
    rows = token_counts.counted_documents(odd_docs, path).collect()
    assert len(rows) == odd_docs.count()
    assert {r.n_tokens for r in rows if r.doc_id in (4, 5, 6)} == {0}
    assert token_counts.counted_documents(no_docs, path).count() == 0
