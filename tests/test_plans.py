"""Physical plans: no Python in the hot paths, pruned scans, no one-partition windows over big tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from spokehouse import queries, schemas
from spokehouse.plans import customers, reports, trends
from spokehouse.operators.keys import key_lookup
from spokehouse.plans.gold import fact_sales
from spokehouse.sources.deliveries import parse_lines, typed_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF", "FlatMapGroupsInPandas")


def test_core_queries_stay_in_the_jvm(spark, sf_small):
    for name in ("report_customers", "report_products", "category_contribution", "product_performance", "sales_cube", "dq_repair_audit"):
        plan = _plan(getattr(queries, name)(spark, sf_small))
        assert not any(node in plan for node in PYTHON_NODES), name


def test_fact_scan_reads_only_needed_columns(spark, sf_small):
    plan = queries.sales_by_year(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    read = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read, plan
    assert all("customer_key" not in line and "price" not in line for line in read)
    assert any("IsNotNull(order_date)" in line for line in plan.splitlines() if "PushedFilters" in line)


def test_reports_do_not_window_the_fact_in_one_partition(spark, sf_small):
    for name in ("report_customers", "report_products", "product_performance", "cohort_retention"):
        plan = _plan(getattr(queries, name)(spark, sf_small))
        assert "SinglePartition" not in plan, name


def test_a_product_with_most_sales_is_split_over_tasks(spark, tmp_path):
    """The lookup of dimension keys leaves hot keys to adaptive execution."""
    lines = spark.range(60_000).select(
        F.concat(F.lit("SO"), "id").alias("sls_ord_num"),
        F.when(F.col("id") % 3 > 0, "P-0").otherwise(F.concat(F.lit("P-"), F.col("id") % 500)).alias("sls_prd_key"),
        (F.col("id") % 900).alias("sls_cust_id"),
        *[F.lit(None).cast("date").alias(c) for c in ("sls_order_dt", "sls_ship_dt", "sls_due_dt")],
        *[F.col("id").alias(c) for c in ("sls_sales", "sls_quantity", "sls_price")],
    )
    lines.repartition(16).write.parquet(str(tmp_path / "sales"))
    products = spark.range(500).select(F.concat(F.lit("P-"), "id").alias("product_number"), F.col("id").alias("product_key"))
    customers = spark.range(800).select(F.col("id").alias("customer_id"), F.col("id").alias("customer_key"))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        fact = fact_sales(spark.read.parquet(str(tmp_path / "sales")), products, customers)
        rows = fact.collect()
        assert "SortMergeJoin(skew=true)" in _plan(fact)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v) if v is not None else spark.conf.unset(k)
    assert len(rows) == 60_000
    assert sum(r.product_key == 0 for r in rows) == 40_000 + 40
    assert sum(r.customer_key is None for r in rows) == sum(i % 900 >= 800 for i in range(60_000))


DAY = dt.date(2026, 1, 5)
FACT = "order_number string, product_key long, customer_key long, order_date date, sales_amount int, quantity int"
#: Order, product and customer of some lines, each with repeats and unknown values.
LINES = [("a", 1, 7), ("a", 1, 7), ("a", 2, 8), ("b", 1, None), ("b", None, 7), (None, 2, 7), (None, 3, None), ("c", None, None)]


def _different(lines, key: int, value: int) -> dict:
    return {k: len({line[value] for line in lines if line[key] == k} - {None}) for k in {line[key] for line in lines}}


def test_order_headers_gather_no_values_before_the_shuffle(spark):
    found = trends.order_headers(spark.createDataFrame([(*line, DAY, 5, 1) for line in LINES], FACT))
    assert "Expand" not in _plan(found)
    rows = found.collect()
    assert {r.order_number: r.distinct_products for r in rows} == _different(LINES, 0, 1)
    assert {r.order_number: r.distinct_customers for r in rows} == _different(LINES, 0, 2)
    assert sum(r.lines for r in rows) == len(LINES) and sum(r.total_sales for r in rows) == 5 * len(LINES)


def test_reports_gather_no_values_before_the_shuffle(spark):
    fact = spark.createDataFrame([(*line, DAY, 5, 1) for line in LINES], FACT)
    people = spark.createDataFrame([], "customer_key long, customer_number string, first_name string, last_name string, birth_date date")
    goods = spark.createDataFrame([], "product_key long, product_name string, category string, subcategory string, cost int")
    by_customer, by_product = reports.report_customers(fact, people, DAY), reports.report_products(fact, goods, DAY)
    assert "Expand" not in _plan(by_customer) and "Expand" not in _plan(by_product)
    assert {r.customer_key: r.total_orders for r in by_customer.collect()} == _different(LINES, 2, 0)
    assert {r.customer_key: r.total_products for r in by_customer.collect()} == _different(LINES, 2, 1)
    assert {r.product_key: r.total_orders for r in by_product.collect()} == _different(LINES, 1, 0)
    assert {r.product_key: r.total_customers for r in by_product.collect()} == _different(LINES, 1, 2)


def test_customer_values_gather_no_orders_before_the_shuffle(spark):
    days = {"old": -500, "a": -300, "b": -20, "next": 10, "far": 400}
    rows = [(order, 1, DAY + dt.timedelta(back), 5) for order, back in days.items() for _ in range(2)] + [(None, 1, DAY - dt.timedelta(1), 5)]
    found = customers._customers_at(spark.createDataFrame(rows, "sls_ord_num string, sls_cust_id long, sls_order_dt date, sls_sales int"), DAY, 365)
    assert "Expand" not in _plan(found)
    row = found.first()
    assert (row.orders_before, row.orders_last, row.orders_recent, row.actual_orders) == (3, 2, 1, 1)
    assert (row.value_last, row.value_recent, row.actual_value) == (25, 15, 10)


def test_sales_are_not_sorted_for_a_large_lookup(spark):
    """Neither are they when the dimension has too many keys to be broadcast."""
    sales = spark.range(1000).select((F.col("id") * 200).alias("sls_cust_id"))
    customers = spark.range(100_000).select(F.col("id").alias("customer_id"), F.col("id").alias("customer_key"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "256k")
    try:
        found = sales.join(key_lookup(customers), F.col("sls_cust_id") == F.col("customer_id"), "left")
        rows = found.collect()
        plan = _plan(found)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
    assert len(rows) == 1000 and sum(r.customer_key is None for r in rows) == 500


def test_catalogue_counts_each_column_by_itself(spark, sf_odd):
    # counted together, every task would hold the different values of all columns at once
    assert "Expand" not in _plan(queries.gold_data_catalog(spark, sf_odd))


def test_a_delivered_line_is_split_once(spark, sf_odd):
    lines = spark.read.parquet(f"{sf_odd}/extract_lines.parquet")
    plan = typed_rows(parse_lines(lines), schemas.SALES)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1  # not once in each condition on a field
