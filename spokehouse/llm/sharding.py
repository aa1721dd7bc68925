"""Stable assignment of rows to shards by a permutation-filled lookup table.

Every shard has its own preference order over the slots of a table whose size is a
prime: start at an offset and advance by a skip, both hashed from the shard's name,
which visits each slot once. The shards take turns claiming their next free slot until
the table is full. So slot counts differ by at most one, and adding or removing a shard
moves few slots. A row's slot is its hashed key modulo the table size, and the table
(fixed size, independent of the data) is broadcast.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.llm.tables import named, whole_row

#: A prime; at 100 shards their shares of the slots differ by less than 0.2 %.
TABLE_SIZE = 65_537


def lookup_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """For each slot, the position of its shard in ``shards``. ``size`` has to be a prime above their number."""
    if not 0 < len(shards) < size or len(set(shards)) < len(shards):
        raise ValueError("shards must be distinct, at least one, and fewer than the table has slots")
    digests = [hashlib.sha256(s.encode()).digest() for s in shards]
    slots = [int.from_bytes(d[:8], "big") % size for d in digests]
    skips = [int.from_bytes(d[8:16], "big") % (size - 1) + 1 for d in digests]
    table, free = [-1] * size, size
    while free:
        for shard in range(min(len(shards), free)):
            while table[slots[shard]] >= 0:
                slots[shard] = (slots[shard] + skips[shard]) % size
            table[slots[shard]] = shard
        free -= min(len(shards), free)
    return table


def slot_shards(spark: SparkSession, shards: Sequence[str], size: int = TABLE_SIZE) -> DataFrame:
    """The lookup table as rows ``slot, shard``."""
    filled = ",".join(map(str, lookup_table(shards, size)))
    names = F.array(*[F.lit(s) for s in shards])
    return spark.range(1).select(F.posexplode(F.split(F.lit(filled), ",")).alias("slot", "at")).select("slot", names[F.col("at").cast("int")].alias("shard"))


def assign_shards(docs: DataFrame, shards: Sequence[str], key: Column, size: int = TABLE_SIZE) -> DataFrame:
    """``row`` (all columns of ``docs`` as a struct), ``slot`` and ``shard``.

    Rows with equal keys share a shard. An empty table gives an empty table.
    """
    rows = docs.select(whole_row(docs).alias("row"), F.pmod(F.xxhash64(key), F.lit(size)).cast("int").alias("slot"))
    return rows.join(F.broadcast(slot_shards(docs.sparkSession, shards, size)), "slot")


def document_key(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Column:
    """The id; for rows without one their text, so that they don't all meet in one shard."""
    return F.when(named(id_col).isNotNull(), F.xxhash64(named(id_col))).otherwise(F.xxhash64(named(text_col)))


def write_shards(docs: DataFrame, shards: Sequence[str], key: Column, path: str, parts: int = 4) -> None:
    """Write ``docs`` as Parquet under ``path/shard=NAME/``, each shard from up to ``parts`` tasks."""
    placed = assign_shards(docs, shards, key)
    spread = placed.repartition(len(shards) * parts, "shard", F.pmod("slot", F.lit(parts)))
    columns = [c for c in docs.columns if c.lower() != "shard"]
    spread.select(*[F.col("row")[c].alias(c) for c in columns], "shard").write.partitionBy("shard").parquet(path)
