"""From raw documents to packed training sequences, in stages that are each written.

Every stage takes ``(spark, docs, source_dir)`` and works on all that the one before kept.
All but the last return the columns of the documents. Once a stage is written, what only
led to it is deleted, so that one copy of the corpus remains.

A NULL text counts as an empty one; of equal texts and repeated rows deduplication keeps one.
Without labels no document is rejected, and an empty table gives no sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokehouse.llm import exact_duplicates, mixing, near_duplicates, packing, quality_model
from spokehouse.llm.queries import tokenizer_file
from spokehouse.llm.tables import kept, noted_tables, remove_tables


def select_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    return quality_model.drop_poor(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_duplicates.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each near-duplicate class."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents as often as their source's word target takes them."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The token ids of each piece and its place in a sequence."""
    return packing.packed_documents(docs, tokenizer_file("word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("quality classifier", select_quality),
    ("exact deduplication", drop_exact_copies),
    ("near-duplicate removal", drop_near_copies),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    with noted_tables() as paths:
        for name, stage in STAGES[:-1]:
            docs = kept(stage(spark, docs, source_dir), name.replace(" ", "_"))
            remove_tables(spark, paths[:-1])
            del paths[:-1]
    return STAGES[-1][1](spark, docs, source_dir)
