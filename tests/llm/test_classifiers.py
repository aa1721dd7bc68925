"""Rules against brute force; learned models by their accuracy on held-out documents."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spokehouse.llm import languages, quality_model, quality_rules, toxicity


def fold(n):
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(n))


@pytest.fixture(scope="module")
def corpus(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.1/documents.parquet"), spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")


@pytest.fixture(scope="module")
def no_labels(spark):
    return spark.createDataFrame([], "doc_id long, quality int, toxic int")


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_rule_counts_equal_brute_force(spark, data_root, odd_docs, no_docs):
    for docs in (odd_docs, spark.read.parquet(f"{data_root}/odd/documents.parquet")):
        got = Counter(tuple(r)[:6] for r in quality_rules.judged_documents(docs).collect())
        assert got == Counter((d.doc_id, *counts(d.text)) for d in docs.collect())
    assert quality_rules.judged_documents(no_docs).count() == 0


def test_no_rule_has_a_veto():
    """Made-up votes of five rules: the last one rejects at random, the others agree with each other."""
    good, bad = (1, 1, 1, 1), (-1, -1, 1, -1)
    chance = quality_rules.estimate([((*good, 1), 500), ((*good, -1), 400), ((*bad, 1), 60), ((*bad, -1), 40)])
    assert chance[*good, -1] > 0.5 > chance[*bad, 1]
    trusted = quality_rules.estimate([((*good, 1), 900), ((*good, -1), 10), ((*bad, -1), 90)])
    assert trusted[*good, -1] < 0.5
    assert quality_rules.estimate([]) == {}


def test_rules_agree_with_labels(corpus):
    docs, labels = corpus
    judged = quality_rules.judged_documents(docs).where("not base_failed").join(labels, "doc_id")
    assert judged.where("kept = (quality = 1)").count() > 0.98 * judged.count()


def test_quality_on_held_out_documents(corpus, odd_docs, no_docs, no_labels):
    docs, labels = corpus
    graded = quality_model.graded(docs, quality_model.grades(labels.where(fold(3) != 1)))
    seen = graded.select("row.doc_id", quality_model.selected().alias("good")).join(labels.where(fold(3) == 1), "doc_id")
    assert seen.where("good = (quality = 1)").count() > 0.97 * seen.count()
    assert quality_model.drop_poor(odd_docs, no_labels).count() == odd_docs.count()
    assert quality_model.drop_poor(odd_docs, labels).columns == odd_docs.columns
    assert quality_model.drop_poor(no_docs, labels).count() == 0


def test_language_on_held_out_documents(corpus, odd_docs, no_docs):
    docs, _ = corpus
    found = languages.identified(docs, fold(4) != 2).where("not learned_from").join(docs, "doc_id")
    assert found.where("lang_pred = lang").count() > 0.97 * found.count()
    rows = languages.identified(odd_docs, F.lit(True)).collect()
    assert {r.lang_pred for r in rows if r.doc_id in (4, 5, 6, 9)} == {"und"}
    assert all(0 <= r.score <= 1 for r in rows)
    assert languages.identified(no_docs, F.lit(True)).count() == 0


def test_languages_are_sampled_without_ids(spark, monkeypatch):
    """Of many texts without an id some are learned from; languages beyond the limit aren't learned."""
    monkeypatch.setattr(languages, "SAMPLE_PER_LANGUAGE", 20)
    monkeypatch.setattr(languages, "MAX_LANGUAGES", 2)
    # texts of invented letters for three made-up languages
    rows = [(None, " ".join(random.Random(i).choices(words, k=30)), lang) for lang, words, n in (("aa", ["kala", "maka"], 200), ("bb", ["zuro", "ruzo"], 100), ("cc", ["wexi"], 5)) for i in range(n)]
    found = languages.identified(spark.createDataFrame(rows, "doc_id long, text string, lang string"), F.lit(True))
    assert {r.lang_pred for r in found.collect()} == {"aa", "bb"}


def test_toxicity_on_held_out_documents(corpus, odd_docs, no_docs, no_labels):
    docs, labels = corpus
    found = toxicity.scored(docs, labels, fold(3) != 1, fold(5) < 4).where("not learned_from").join(labels, "doc_id")
    toxic, clean = found.where("toxic = 1"), found.where("toxic = 0")
    # about a quarter of the documents labelled toxic hold no offensive word that a model could learn
    assert toxic.where("predicted = 1").count() > 0.7 * toxic.count()
    assert clean.where("predicted = 1").count() < 0.005 * clean.count()
    assert {r.score for r in toxicity.scored(odd_docs, no_labels, F.lit(True), F.lit(True)).collect()} == {0.0}
    assert toxicity.scored(odd_docs, labels, fold(3) != 1, fold(5) < 4).count() == odd_docs.count()
    assert toxicity.scored(no_docs, labels, F.lit(True), F.lit(True)).count() == 0


def test_toxicity_from_five_labels(spark):
    """Too few labels for the curve still give scores from 0 to 1, higher for toxic texts."""
    # invented words; "grumblefoo" stands for an offensive one
    texts = ["grumblefoo " * 30 + "you", "fine day", "good day " * 30, "grumblefoo", None] * 8
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(0, 1), (1, 0), (2, 0), (3, 1), (6, 0)], "doc_id long, toxic int")
    rows = {r.doc_id: r for r in toxicity.scored(docs, labels, F.lit(True), F.lit(True)).collect()}
    assert all(0 <= r.score <= 1 for r in rows.values())
    assert rows[35].score >= rows[37].score


def test_words_keep_counts_of_their_own(spark):
    """Only the one word that sets toxic texts apart gets a weight, however many other words there are."""
    # invented words; "grumblefoo" stands for an offensive one
    common = [f"w{i}" for i in range(20)]
    rows = [(" ".join([*common, *(["grumblefoo"] if i % 2 else [])]), i % 2) for i in range(400)]
    rows += [(" ".join(f"rare{i}x{k}" for k in range(20_000)), -1) for i in range(100)]
    (telling, weights), (phrases, _), _ = toxicity.learned(spark.createDataFrame(rows, "text string, kind int"))
    assert len(telling) == 1 and weights[0] > 0 and len(phrases) == 0
    others, _ = toxicity._words(pa.array([text for text, _ in rows[400:]] + [" ".join(common)]))
    assert not toxicity.weights_of(others, telling, weights).any()
    offensive, _ = toxicity._words(pa.array(["grumblefoo"]))
    assert toxicity.weights_of(offensive, telling, weights).tolist() == weights.tolist()


def test_toxic_phrase_of_harmless_words(spark):
    """Two words that are as common in ordinary texts, but never in a row there, are toxic together only."""
    # invented words; "velvet lantern" stands for an offensive phrase
    def text(i, toxic):
        words = random.Random(i).choices([f"w{k}" for k in range(40)], k=30)
        return " ".join([*words[:10], *(["velvet", "lantern"] if toxic else ["lantern", *words[10:15], "velvet"]), *words[15:]])

    docs = spark.createDataFrame([(i, text(i, i % 4 == 0)) for i in range(1200)], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic")).where("doc_id < 1000")
    (words, _), (phrases, weights), (firsts, after) = toxicity.learned(docs.join(labels, "doc_id").select("text", F.col("toxic").alias("kind")))
    assert len(words) == 0 and len(phrases) >= 1 and weights.max() > 2 and len(firsts) >= 1 and (after <= 0).all()
    scores = {r.doc_id: r for r in toxicity.scored(docs, labels, F.lit(True), fold(5) < 4).collect()}
    assert all(scores[i].predicted == (i % 4 == 0) for i in range(1000, 1200))
