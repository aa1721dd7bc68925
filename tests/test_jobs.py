"""Suites, loads, incremental jobs and models whose results no reference SQL states as a whole."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from spokehouse import queries, schemas
from spokehouse.operators.snapshots import SnapshotTable
from spokehouse.oracle import reference_sql
from spokehouse.plans import checks, deliveries, gold, silver
from spokehouse.plans.warehouse import DEFAULT_AS_OF, FEED_NAMES, Warehouse
from spokehouse.sources.deliveries import parse_lines, typed_rows

FACT = "order_number string, product_key long, customer_key long, order_date date, sales_amount int"


def test_gold_sample_takes_fact_rows(spark, sf_odd):
    fact = queries.fact_sales(spark, sf_odd)
    sample = queries.gold_sample(spark, sf_odd)
    assert sample.count() == 25 and sample.exceptAll(fact).isEmpty()
    assert checks.gold_sample(fact.limit(3)).count() == 3


def test_load_audit_adds_up(spark, sf_odd):
    rows = queries.load_audit(spark, sf_odd).collect()
    steps, total = rows[:-1], rows[-1]
    source = lambda feed: getattr(queries, f"silver_{feed}")(spark, sf_odd).count()
    written = {r.table_name: r.rows_written for r in steps}
    assert written["silver_crm_cust_info"] == source("customers") and written["silver_crm_sales_details"] == source("sales")
    assert len(written) == 6 and [r.started_at for r in steps] == sorted(r.started_at for r in steps)
    assert (total.table_name, total.rows_written) == ("TOTAL", sum(written.values()))
    assert total.ended_at == max(r.ended_at for r in steps)


def test_late_sales_lines_brute_force(spark, sf_odd):
    found = {r.business_day: (r.lines, r.late_lines, r.max_lag_days) for r in queries.late_sales_lines(spark, sf_odd).collect()}
    lines = spark.read.parquet(f"{sf_odd}/extract_lines.parquet")
    rows = typed_rows(parse_lines(lines), schemas.SALES, keep=("file_name",)).toPandas()
    rows["day"] = pd.to_datetime(rows["file_name"].str.split("/").str[2], format="%Y%m%d")
    ordered = pd.to_datetime(rows["sls_order_dt"].astype("Int64").astype(str), format="%Y%m%d", errors="coerce")
    rows["lag"] = (rows["day"] - ordered).dt.days
    dated = rows.dropna(subset=["lag"]).groupby("day")["lag"]
    assert found == {day.date(): (len(lag), int((lag > 7).sum()), int(lag.max())) for day, lag in dated}


def test_fact_takes_each_delivered_line_once(spark, sf_odd, tmp_path):
    lines = spark.read.parquet(f"{sf_odd}/extract_lines.parquet")
    base, products, customers = (getattr(queries, t)(spark, sf_odd) for t in ("fact_sales", "dim_products", "dim_customers"))
    early = F.col("received_at") < dt.datetime(2026, 8, 1)
    for delivered in (lines.filter(early), lines, lines):  # the last run finds nothing new
        found = deliveries.incremental_fact_refresh(spark, delivered, base, products, customers, str(tmp_path / "fact"))
    new = gold.fact_sales(silver.silver_sales(typed_rows(parse_lines(lines), schemas.SALES)), products, customers)
    expected = base.unionByName(new)
    columns = [c for c in expected.columns if c != "customer_key"]  # open among a customer's repeated rows
    assert Counter(found.select(columns).collect()) == Counter(expected.select(columns).collect())
    assert found.filter("batch = 0").drop("batch").exceptAll(base).isEmpty()


def test_product_merge_can_be_retried(spark, tmp_path, monkeypatch):
    # Made-up versions: the delivered row moves id 2 from key A to key B, so A's first version is open again.
    day = lambda y: dt.date(y, 1, 1)
    given = [(1, "CA-TE-A", "a", 1, "R", day(2020), None), (2, "CA-TE-A", "a", 1, "R", day(2021), None)]
    base = spark.createDataFrame(given, schemas.PRODUCTS.schema)
    name, received = "crm/prd_info/20260701/a.csv", dt.datetime(2026, 7, 2)
    body = ["prd_id", "2,CA-TE-B,b,1,R,2021-01-01,"]
    lines = spark.createDataFrame([("crm_prd_info", name, received, i + 1, t) for i, t in enumerate(body)], schemas.DELIVERED_LINES)
    merge = lambda: deliveries.product_version_merge(spark, lines, base, str(tmp_path / "products"))
    commit = SnapshotTable.commit

    def fail_once(table, df, files=None):
        if files is not None:
            monkeypatch.setattr(SnapshotTable, "commit", commit)
            raise OSError("made-up failure before the commit")
        return commit(table, df, files)

    monkeypatch.setattr(SnapshotTable, "commit", fail_once)
    with pytest.raises(OSError):
        merge()
    for _ in range(2):
        assert {(r.prd_id, r.prd_key, r.prd_end_dt) for r in merge().collect()} == {(1, "A", None), (2, "B", None)}


def test_failed_refresh_leaves_published_tables(spark, sf_odd, tmp_path, monkeypatch):
    warehouse = Warehouse(spark, sf_odd, str(tmp_path / "warehouse"), DEFAULT_AS_OF)
    written = {r.table_name: r.row_count for r in warehouse.refresh().collect()}
    assert all(written[f"bronze_{f}"] == warehouse.source(f).count() for f in FEED_NAMES)
    products = spark.table("gold_dim_products")
    assert products.count() == written["gold_dim_products"] == queries.dim_products(spark, sf_odd).count()

    def fail(*args):
        raise OSError("made-up failure while the fact is built")

    monkeypatch.setattr(gold, "fact_sales", fail)
    with pytest.raises(OSError):
        warehouse.refresh()
    assert products.count() == written["gold_dim_products"]  # a reader of the earlier load goes on
    assert spark.table("gold_fact_sales").count() == written["gold_fact_sales"]


def test_changed_source_files_are_noticed(spark, sf_odd, tmp_path):
    folder = tmp_path / "source"
    folder.mkdir()
    for feed in FEED_NAMES:
        spark.read.parquet(f"{sf_odd}/{feed}.parquet").coalesce(1).write.parquet(f"{folder}/{feed}.parquet")
    before = queries.silver_locations(spark, str(folder))
    assert queries.silver_locations(spark, str(folder)).inputFiles() == before.inputFiles()  # built once
    rows = before.count()
    spark.createDataFrame([("CU-1", "DE")], schemas.LOCATIONS.schema).write.mode("append").parquet(f"{folder}/erp_loc_a101.parquet")
    assert queries.silver_locations(spark, str(folder)).count() == rows + 1


def test_amount_overflow(spark):
    rows = [("fits", "P", 10, 1, 10), ("sales", "P", 10, 2_000_000, 2_000_000), ("none", "P", None, None, None)]
    bronze = spark.createDataFrame(rows, "sls_ord_num string, sls_prd_key string, sls_sales int, sls_quantity int, sls_price int")
    assert [(r.sls_ord_num, r.repaired_sales) for r in checks.dq_amount_overflow(bronze).collect()] == [("sales", 4 * 10**12)]
