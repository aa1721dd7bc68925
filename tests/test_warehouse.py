"""Whole-warehouse jobs: reruns, published names, CSV folders, merged deliveries, repurchase scores."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from spokehouse import queries, schemas
from spokehouse.plans import deliveries, gold, silver
from spokehouse.plans.warehouse import DEFAULT_AS_OF, DeliveredWarehouse
from spokehouse.sources.deliveries import parse_lines, typed_rows


def test_second_refresh_replaces_every_table(spark, sf_odd):
    rows = queries.warehouse_rerun_stability(spark, sf_odd).collect()
    assert len(rows) == 17
    assert all(r.first_run_rows == r.second_run_rows for r in rows)
    stored = {r.table_name: r.first_run_rows for r in rows}
    assert stored["gold_fact_sales"] == queries.fact_sales(spark, sf_odd).count() > 0


def test_published_tables_are_found_by_another_session(spark, sf_odd):
    first, again = (sorted(queries.gold_data_catalog(spark, sf_odd).collect()) for _ in range(2))
    assert first == again
    report = queries.report_customers(spark, sf_odd)
    later = spark.newSession().table("gold_report_customers")
    assert later.dtypes == report.dtypes and later.count() == report.count()
    described = {r.column_name: r for r in first if r.object_name == "gold_dim_customers"}
    customers = queries.dim_customers(spark, sf_odd)
    assert described["country"].distinct_count == customers.select("country").dropna().distinct().count()
    assert described["birth_date"].filled_count == customers.dropna(subset=["birth_date"]).count()


def test_csv_folder(spark, tmp_path):
    # Made-up extract files: a byte-order mark, carriage returns, an empty line, a cut-off line.
    body = [f"CU{i:08d},Country {i}\r" for i in range(300)]
    files = {
        "erp/loc_a101/20260701/a.csv": ["﻿CID,CNTRY\r", *body, "", "CU1", "CU2,\\N"],
        "erp/loc_a101/20260702/only header.csv": ["CID,CNTRY"],
        "crm/prd_info/20260701/a.csv": ["prd_id", "7,AC-HE-X1,Helmet,,R,2026-01-01,"],
    }
    for name, lines in files.items():
        path = tmp_path / "in" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")  # several tasks per file
    try:
        found = deliveries.csv_folder_load(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert {r.feed for r in found} == {"erp_loc_a101", "crm_prd_info"}
    counts = {r.file_name.rsplit("/", 2)[1:][0] + r.feed: tuple(r)[2:] for r in found}
    assert counts == {
        "20260701erp_loc_a101": (303, 301, 2, 1),
        "20260702erp_loc_a101": (0, 0, 0, 0),
        "20260701crm_prd_info": (1, 1, 0, 1),
    }


def test_reconciliation_adds_up_to_the_fact(spark, sf_odd):
    found = queries.delivery_reconciliation(spark, sf_odd)
    totals = found.agg(*[F.sum(c).alias(c) for c in ("rows_loaded", "fact_rows", "fact_sales")]).first()
    lines = spark.read.parquet(f"{sf_odd}/extract_lines.parquet")
    delivered = silver.silver_sales(typed_rows(parse_lines(lines), schemas.SALES))
    fact = gold.fact_sales(delivered, queries.dim_products(spark, sf_odd), queries.dim_customers(spark, sf_odd))
    expected = fact.agg(F.count(F.lit(1)), F.sum("sales_amount")).first()
    assert totals.rows_loaded == delivered.count()
    assert (totals.fact_rows, totals.fact_sales) == tuple(expected)


def test_deliveries_reach_the_fact(spark, sf_odd):
    warehouse = DeliveredWarehouse(spark, sf_odd, as_of=DEFAULT_AS_OF)
    warehouse.refresh()
    lines = spark.read.parquet(f"{sf_odd}/extract_lines.parquet")
    delivered = typed_rows(parse_lines(lines), schemas.SALES).count()
    assert warehouse.silver("crm_sales_details").count() == delivered + warehouse.source("crm_sales_details").count()
    countries = typed_rows(parse_lines(lines), schemas.LOCATIONS)
    merged = warehouse.silver("erp_loc_a101")
    renewed = merged.join(silver.clean_location_values(countries).select("cid").distinct(), "cid", "left_semi")
    assert renewed.count() == renewed.select("cid").distinct().count() > 0
    assert warehouse.sales_summary().agg(F.sum("lines")).first()[0] == warehouse.fact_sales.count()
