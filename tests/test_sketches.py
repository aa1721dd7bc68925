"""Approximate operators against exact brute-force answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from spokehouse import queries
from spokehouse.operators.sketches import heavy_hitters
from spokehouse.plans import trends


def test_heavy_hitters_on_skewed_made_up_data(spark):
    # Made-up keys: one key holds a third of the rows, a few hold 1-3%, the rest are rare.
    n = 60_000
    df = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot"))
        .when(F.col("id") % 50 == 1, F.lit("warm1"))
        .when(F.col("id") % 70 == 2, F.lit("warm2"))
        .when(F.col("id") % 997 == 5, F.lit(None))
        .otherwise(F.concat(F.lit("k"), (F.col("id") % 5000).cast("string")))
        .alias("p")
    ).repartition(16)
    exact = {r.p: r["count"] for r in df.groupBy("p").count().collect()}
    got = heavy_hitters(df, "p").collect()
    assert got[0].product == "hot"
    names = {r.product for r in got}
    for key, c in exact.items():
        if key is not None and c >= 0.01 * n:
            assert key in names
        if key is not None and c < 0.005 * n:
            assert key not in names
    for r in got:
        assert abs(r.est_lines - exact[r.product]) <= 0.001 * n
    assert len(got) <= 100


def test_heavy_hitter_products_on_sales(spark, sf_small):
    got = queries.heavy_hitter_products(spark, sf_small).collect()
    sales = spark.read.parquet(f"{sf_small}/crm_sales_details.parquet")
    n = sales.count()
    exact = {r.sls_prd_key: r["count"] for r in sales.groupBy("sls_prd_key").count().collect()}
    top = max((k for k in exact if k is not None), key=lambda k: exact[k])
    assert got[0].product == top
    for r in got:
        assert abs(r.est_lines - exact[r.product]) <= 0.001 * n
        assert exact[r.product] >= 0.005 * n


def test_approx_buyers_within_bound(spark, sf_small):
    est = {r.month_start: r.est_customers for r in queries.approx_buyers_by_month(spark, sf_small).collect()}
    fact = queries.fact_sales(spark, sf_small).filter(F.col("order_date").isNotNull())
    exact = {
        r.m: r.c
        for r in fact.groupBy(F.trunc("order_date", "month").alias("m")).agg(F.count_distinct("customer_key").alias("c")).collect()
    }
    assert set(est) == set(exact)
    for m, c in exact.items():
        assert abs(est[m] - c) <= 0.05 * c + 1


def test_order_value_quantiles_within_rank_bound(spark, sf_small):
    silver_sales = queries.silver_sales(spark, sf_small)
    got = {r.order_year: r for r in trends.order_value_quantiles(silver_sales).collect()}
    orders = (
        silver_sales.filter(F.col("sls_order_dt").isNotNull())
        .groupBy("sls_ord_num")
        .agg(F.sum("sls_sales").alias("v"), F.min("sls_order_dt").alias("d"))
        .filter(F.col("v").isNotNull())
        .toPandas()
    )
    orders["y"] = orders["d"].map(lambda d: d.year)
    for year, g in orders.groupby("y"):
        values = sorted(g["v"].tolist())
        n = len(values)
        row = got[year]
        assert row.orders == n
        for q, v in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75), (0.95, row.p95)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (year, q, v)
            assert not math.isnan(v)
