"""Exact deduplication with a two-pass Bloom filter.

The first pass counts how many rows hit each cell of a blocked Bloom filter and keeps
the cells hit at least twice. The second pass tests every row against those cells: a
row whose cells are not all marked has a text of its own and passes straight through,
without a shuffle. Only the others are grouped by their text's SHA-256.

Texts are equal when they are identical after every run of blanks becomes one space;
NULL counts as empty. Of equal texts the row with the smallest id stays (rows without
an id come last; of rows that share id and text, any single one stays).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.tables import BLANKS, kept, named, unpacked, whole_row

#: Bits of a filter block, which is what ``bitmap_construct_agg`` fills.
BLOCK_BITS = 32_768
BITS_PER_ROW = 16
#: Bounds the broadcast filter to 128 MB. Beyond about 67 million rows per 128 MB the
#: filter marks more rows than need be, which costs shuffle but never a result.
MAX_BLOCKS = 32_768


def normal_text(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), f"[{BLANKS}]+", " ")


def _probes(key: Column, blocks: int) -> tuple[Column, Column, Column]:
    """The block of a 64-bit key, and its two cells inside the block."""
    cell = lambda shift: F.shiftrightunsigned(key, shift).bitwiseAND(F.lit(BLOCK_BITS - 1))
    return F.pmod(key, F.lit(blocks)).cast("int"), cell(49), cell(34)


def repeat_filter(keys: DataFrame, key: str, rows: int) -> tuple[DataFrame, int]:
    """The blocks (``block``, ``bits``) of cells that at least two rows hit, and how many blocks there can be."""
    blocks = min(MAX_BLOCKS, max(1, math.ceil(rows * BITS_PER_ROW / BLOCK_BITS)))
    block, first, second = _probes(F.col(key), blocks)
    cells = (
        keys.select(block.alias("block"), F.explode(F.array(first, second)).alias("cell"))
        .groupBy("block", "cell")
        .agg(F.count("*").alias("hits"))
        .where("hits > 1")
    )
    return cells.groupBy("block").agg(F.bitmap_construct_agg("cell").alias("bits")), blocks


def flag_repeats(df: DataFrame, key: str, marked: DataFrame, blocks: int, flag: str) -> DataFrame:
    """Add ``flag``: whether another row may have the same key. Never false for a repeated key."""
    block, first, second = _probes(F.col(key), blocks)

    def hit(cell: Column) -> Column:
        byte = F.conv(F.hex(F.substring("bits", F.shiftright(cell, 3).cast("int") + 1, F.lit(1))), 16, 10)
        return F.call_function("shiftright", byte.cast("int"), (cell % 8).cast("int")).bitwiseAND(F.lit(1)) == 1

    tested = df.withColumn("block", block).join(F.broadcast(marked), "block", "left")
    return tested.withColumn(flag, F.coalesce(hit(first) & hit(second), F.lit(False))).drop("block", "bits")


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``."""
    hashed = kept(
        docs.select(
            named(id_col).alias("doc_id"),
            F.sha2(normal_text(named(text_col)), 256).alias("text_sha256"),
            F.monotonically_increasing_id().alias("at"),
        ).withColumn("key", F.xxhash64("text_sha256")),
        "text_hashes",
    )
    marked, blocks = repeat_filter(hashed, "key", hashed.count())
    flagged = kept(flag_repeats(hashed, "key", marked, blocks, "maybe").drop("key"), "flagged_hashes")
    alone = flagged.where(~F.col("maybe")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256"
    )
    suspects = flagged.where("maybe")
    # written first, so that the join below has plain inputs and a hot text can be split
    groups = kept(
        suspects.groupBy("text_sha256").agg(
            F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "at")).alias("first"), F.count("*").alias("group_size")
        ),
        "text_groups",
    )
    grouped = suspects.join(groups, "text_sha256").select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size", (F.col("at") == F.col("first.at")).alias("kept"), "text_sha256"
    )
    return alone.unionByName(grouped)


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with their own columns. Rows with a text of their own are not shuffled."""
    keys = kept(docs.select(F.xxhash64(normal_text(named(text_col))).alias("key")), "text_keys")
    marked, blocks = repeat_filter(keys, "key", keys.count())
    marked = kept(marked, "repeat_filter")
    rows = docs.select(whole_row(docs).alias("row"), F.xxhash64(normal_text(named(text_col))).alias("key"))
    flagged = flag_repeats(rows, "key", marked, blocks, "maybe")
    identity = F.col("row")[id_col]
    first = (
        flagged.where("maybe")
        .withColumn("text_sha256", F.sha2(normal_text(F.col("row")[text_col]), 256))
        .groupBy("text_sha256")
        .agg(F.min_by("row", F.struct(identity.isNull(), identity)).alias("row"))
    )
    return unpacked(flagged.where("not maybe").select("row").unionByName(first.select("row")), "row", docs.columns)
