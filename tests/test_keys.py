"""Surrogate keys: exactly 1 to N in the requested order, whatever the input partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from spokehouse.operators.keys import surrogate_key


def test_keys_are_dense_and_ordered(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("v"), (F.col("id") % 3).alias("g"))
    for parts in (1, 7, 32):
        keyed = surrogate_key(df.repartition(parts), [F.col("v")], "k").collect()
        keys = sorted(r.k for r in keyed)
        assert keys == list(range(1, 5001))
        assert all(r.k == r.v + 1 for r in keyed)


def test_ties_get_distinct_consecutive_keys(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (1,)], "v int")
    keyed = surrogate_key(df.repartition(3), [F.col("v").asc_nulls_first()], "k").collect()
    by_key = sorted((r.k, r.v) for r in keyed)
    assert [k for k, _ in by_key] == [1, 2, 3, 4, 5]
    assert [v for _, v in by_key] == [None, 1, 1, 1, 2]


def test_empty_input(spark):
    df = spark.createDataFrame([], "v int")
    assert surrogate_key(df, [F.col("v")], "k").count() == 0
