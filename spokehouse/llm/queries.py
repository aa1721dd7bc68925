"""Corpus jobs over a folder of source tables, each a function of ``(spark, source_dir)``."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.llm import exact_duplicates, languages, lexical_search, mixing, near_duplicates, packing, quality_model, quality_rules, sharding, token_counts, toxicity, url_rules

#: Host, start of the path, and verdict.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
SHARDS = [f"shard-{i:03d}" for i in range(64)]


def _documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def _labels(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/labels.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """A document's fold, by the checksum of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def mix_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each document is taken so that sources meet their word targets."""
    return mixing.mixed_documents(_documents(spark, source_dir))


def shard_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shard and table slot of each document: ``doc_id, slot, shard``."""
    docs = _documents(spark, source_dir)
    return sharding.assign_shards(docs, SHARDS, sharding.document_key(docs)).select("row.doc_id", "slot", "shard")


def exact_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents have equal texts, and which of them stay."""
    return exact_duplicates.duplicate_groups(_documents(spark, source_dir))


def judge_quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the quality rules count in each document, and their joint verdict."""
    return quality_rules.judged_documents(_documents(spark, source_dir))


def near_duplicates_by_class(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate class of each document: ``doc_id, class_id, class_size, text_copies, kept``."""
    return near_duplicates.near_duplicate_classes(_documents(spark, source_dir)).drop("k1", "k2")


def grade_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """``doc_id, expected_grade, p_good, p_best, kept``: the graded quality of each document."""
    graded = quality_model.graded(_documents(spark, source_dir), quality_model.grades(_labels(spark, source_dir)))
    return graded.select("row.doc_id", "expected_grade", F.get("tails", F.lit(0)).alias("p_good"), F.get("tails", F.lit(1)).alias("p_best"), quality_model.selected().alias("kept"))


def count_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """``doc_id, n_tokens`` under the 32,000-piece vocabulary."""
    return token_counts.counted_documents(_documents(spark, source_dir), tokenizer_file("piece_bpe_32k.model"))


def identify_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """``doc_id, held_out, lang_pred, score, is_far``; one fold of four is held out from learning."""
    held_out = _fold(4) == 2
    return languages.identified(_documents(spark, source_dir), ~held_out).select("doc_id", (~F.col("learned_from")).alias("held_out"), "lang_pred", "score", "is_far")


def pack_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """The place of each document's pieces in sequences of 4096 tokens."""
    return packing.packed_documents(_documents(spark, source_dir), tokenizer_file("word_bpe_49k.json"))


def score_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """``doc_id, held_out, score, predicted``; one fold of three is held out from learning."""
    held_out = _fold(3) == 1
    scored = toxicity.scored(_documents(spark, source_dir), _labels(spark, source_dir), ~held_out, _fold(5) < 4)
    return scored.select("doc_id", (~F.col("learned_from")).alias("held_out"), "score", "predicted")


def judge_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """``page_id, host, path, rule, verdict``: which of ``URL_RULES`` decides about each page."""
    rules = spark.range(1).select(F.inline(F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(("host", "path", "verdict"), rule, strict=True)]) for rule in URL_RULES])))
    return url_rules.judged_urls(spark.read.parquet(f"{source_dir}/pages.parquet"), rules)


def search_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ten documents that match each benchmark item best."""
    return lexical_search.ranked_documents(_documents(spark, source_dir), spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def reference_sql(name: str) -> str:
    """SQL for DuckDB that states what a query returns, for those that have one."""
    return (Path(__file__).parent / "sql" / f"{name}.sql").read_text(encoding="utf-8")
