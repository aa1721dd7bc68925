"""Duplicates against brute force, on odd rows and with nothing to do."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np

from spokehouse.llm import exact_duplicates, near_duplicates
from tests.llm.conftest import prose


def normal(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_groups_equal_brute_force(odd_docs):
    got = exact_duplicates.duplicate_groups(odd_docs).collect()
    docs = odd_docs.collect()
    sizes = Counter(normal(d.text) for d in docs)
    owner = {t: min((d.doc_id for d in docs if normal(d.text) == t and d.doc_id is not None), default=None) for t in sizes}
    want = Counter((d.doc_id, owner[normal(d.text)], sizes[normal(d.text)], hashlib.sha256(normal(d.text).encode()).hexdigest()) for d in docs)
    assert Counter((g.doc_id, g.keep_id, g.group_size, g.text_sha256) for g in got) == want
    assert Counter(g.text_sha256 for g in got if g.kept) == Counter({g.text_sha256 for g in got})
    assert all(g.doc_id == g.keep_id for g in got if g.kept)


def test_one_row_of_each_text_stays(odd_docs, no_docs):
    left = exact_duplicates.drop_duplicates(odd_docs)
    assert left.columns == odd_docs.columns
    assert Counter(normal(d.text) for d in left.collect()) == Counter({normal(d.text) for d in odd_docs.collect()})
    assert exact_duplicates.drop_duplicates(no_docs).count() == 0
    assert exact_duplicates.duplicate_groups(no_docs).count() == 0


def test_signatures_agree_as_often_as_the_sets_are_similar():
    rng = np.random.default_rng(5)
    a = rng.integers(0, 1 << 63, 400).astype(np.uint64)
    b = np.concatenate([a[:350], rng.integers(0, 1 << 63, 50).astype(np.uint64)])
    both = near_duplicates.dart_signatures(np.concatenate([a, b]), np.array([0, 400, 800]), coordinates=4096)
    assert abs((both[0] == both[1]).mean() - 350 / 450) < 0.03


def test_near_duplicates_share_a_class(spark, odd_docs, no_docs):
    found = near_duplicates.near_duplicate_classes(odd_docs).collect()
    assert len(found) == odd_docs.count()
    by_id = {d.doc_id: d.class_id for d in found}
    assert by_id[0] == by_id[1] == by_id[2] == by_id[3] == 0
    assert len({by_id[i] for i in range(8, 51)}) == 43
    left = near_duplicates.drop_near_duplicates(odd_docs)
    assert left.columns == odd_docs.columns
    assert left.count() == sum(d.kept for d in found)
    assert near_duplicates.drop_near_duplicates(no_docs).count() == 0


def test_no_link_is_lost_in_a_large_family(spark):
    """Texts that share a long passage fill the same buckets; their own near copies must still meet."""
    shared = prose(1, 70)
    texts = [f"{shared} {prose(100 + i, 40)}" for i in range(150)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(1000 + i, t + " more") for i, t in enumerate(texts)]
    classes = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(classes[i] == classes[1000 + i] for i in range(150))
    assert len(set(classes.values())) == 150


def shingle_set(text):
    words = text.split()
    seen = Counter()
    found = set()
    for at in range(len(words) - 4):
        shingle = tuple(words[at : at + 5])
        found.add((shingle, seen[shingle]))
        seen[shingle] += 1
    return found


def similarity(a, b):
    return len(a & b) / len(a | b)


def test_all_copies_of_an_original_are_found(spark):
    """Hundreds of edited copies are similar to their original, but hardly any two to each other."""
    pick = random.Random(7)
    originals = [prose(50 + k, 300).split() for k in range(2)]
    texts = [" ".join(words) for words in originals]
    for i in range(600):
        words = list(originals[i % 2])
        for at in pick.sample(range(5, 295), 5 + i % 2):
            words[at] = f"edit{i}x{at}"
        texts.append(" ".join(words))
    sets = [shingle_set(t) for t in texts]
    want = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if want[a] != want[b] and similarity(sets[a], sets[b]) >= 0.8:
                low, high = sorted((want[a], want[b]))
                want = [low if w == high else w for w in want]
    assert Counter(want)[0] > 250
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert [got[i] for i in range(len(texts))] == want


def test_blocks_join_all_classes_with_similar_texts(spark, monkeypatch):
    """One bucket of many texts, in more than one block, without any link known before."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 16)
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 30, 100)
    sets = [np.concatenate([base[rng.permutation(100)[: rng.integers(86, 96)]], rng.integers(0, 1 << 30, 5)]) for _ in range(90)]
    elements = spark.createDataFrame([(i, s.tolist()) for i, s in enumerate(sets)], "text_id long, elements array<int>")
    members = elements.selectExpr("1L bucket", "text_id")
    roots = spark.createDataFrame([(i, 0) for i in range(40)], "node long, root long")
    got = {frozenset(r) for r in near_duplicates.links_left(members, roots, elements).collect()}
    as_sets = [set(s.tolist()) for s in sets]
    want = {frozenset((a, b)) for a in range(90) for b in range(max(a + 1, 40), 90) if similarity(as_sets[a], as_sets[b]) >= 0.8}
    assert 0 < len(want) < 3000
    assert got <= want

    def classes(links):
        label = [0] * 40 + list(range(40, 90))
        for a, b in links:
            low, high = sorted((label[a], label[b]))
            label = [low if x == high else x for x in label]
        return label

    assert classes(got) == classes(want)


def test_pages_of_one_template_are_put_aside(spark):
    """Made-up shingle sets: pages with a third of their own text, and two of them that nearly repeat another one."""
    own = lambda i: [1000 * (i + 1) + k for k in range(50)]
    sets = [[*range(100), *own(i)] for i in range(300)]
    sets += [[*range(100), *own(i)[:-5], -i - 1] for i in (7, 8)]
    elements = spark.createDataFrame(list(enumerate(sets)), "text_id long, elements array<int>")
    assert sorted(r.text_id for r in near_duplicates.able_to_link(elements.select("text_id"), elements).collect()) == [7, 8, 300, 301]
