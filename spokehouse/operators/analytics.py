"""Generic analysis operators: per-key pre-aggregation, shares, rankings and running values.

The fact table is always aggregated by its surrogate key before it meets a
dimension. Surrogate keys are unique in their dimension, so the join then sees
one row per key instead of one per order line, and the aggregation itself is
partial (map-side), so a hot key is reduced before any shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.expressions import percent


def dated(fact: DataFrame, date_col: str = "order_date") -> DataFrame:
    """Only rows with a known order date."""
    return fact.filter(F.col(date_col).isNotNull())


def by_key_then_join(
    fact: DataFrame,
    key: str,
    aggs: Sequence[Column],
    dim: DataFrame,
    dim_columns: Sequence[str],
) -> DataFrame:
    """Aggregate the fact per surrogate key, then left-join the dimension's attributes.

    The NULL key (unmatched lines) forms one group whose attributes are NULL.
    """
    per_key = fact.groupBy(key).agg(*aggs)
    attrs = dim.select(F.col(key).alias("_dim_key"), *dim_columns)
    return per_key.join(attrs, per_key[key] == attrs["_dim_key"], "left").drop("_dim_key")


def with_distinct_counts(df: DataFrame, key: str, aggs: Mapping[str, Column], distinct: Mapping[str, str]) -> DataFrame:
    """Aggregate per key (NULL one group), with the number of different values of some columns.

    ``aggs`` and ``distinct`` map result names to aggregates and to counted columns. Pairs of
    key and value are dealt out over all tasks before repeats are removed. A task so holds
    its share of the pairs only, whatever the size of the files or of a single key.
    """
    parts = [df.groupBy(key).agg(*[agg.alias(name) for name, agg in aggs.items()])]
    for name, column in distinct.items():
        pairs = df.select(key, column).filter(F.col(column).isNotNull()).repartition(key, column).distinct()
        parts.append(pairs.groupBy(key).agg(F.count(F.lit(1)).alias(name)))
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    # every part has one row per key at most, so the maximum is its value
    counts = [F.coalesce(F.max(name), F.lit(0)).cast("long").alias(name) for name in distinct]
    return together.groupBy(key).agg(*[F.max(name).alias(name) for name in aggs], *counts)


def with_share(df: DataFrame, value: str, out: str, scale: int = 4, precision: int = 20) -> DataFrame:
    """Add ``value``'s percentage of the column total (rounded, then times 100).

    The total is a one-row aggregate of the already grouped rows, joined back
    by broadcast, so no single-partition window is needed.
    """
    total = df.agg(F.sum(value).alias("_total"))
    return df.crossJoin(F.broadcast(total)).withColumn(out, percent(value, "_total", scale, precision)).drop("_total")


def top_n(df: DataFrame, order: Sequence[Column], n: int, rank_col: str | None = None) -> DataFrame:
    """The first ``n`` rows in ``order`` (a top-k report), optionally numbered 1 to n.

    ``orderBy().limit()`` plans as a per-partition top-k merge; numbering is
    then done on those n rows only.
    """
    head = df.orderBy(*order).limit(n)
    if rank_col is None:
        return head
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("long"))
