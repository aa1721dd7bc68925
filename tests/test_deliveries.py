"""Delivered-file parsing, monitoring and merges."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F

from spokehouse import schemas
from spokehouse.plans import deliveries, silver
from spokehouse.sources.deliveries import parse_lines, rejected_lines, typed_rows

T0 = dt.datetime(2026, 7, 2, 8, 0, 0)
HEADER = "cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date"


def _lines(spark, rows):
    return spark.createDataFrame(rows, schemas.DELIVERED_LINES)


def _customer_file(name, received, body, bom=False):
    head = ("﻿" if bom else "") + HEADER + "\r"
    rows = [("crm_cust_info", name, received, 1, head)]
    rows += [("crm_cust_info", name, received, i + 2, line) for i, line in enumerate(body)]
    return rows


def test_parse_rules(spark):
    # Made-up delivered customer lines covering each rule.
    body = [
        "10,CU00000010, Ann ,Lee,M,F,2026-07-01\r",  # loaded, padding kept
        "11,CU00000011,\\N,,,\\N,\r",  # NULL string, empty string, empty date -> NULL
        ",CU00000012,Bo,Ek,S,M,2026-07-01\r",  # empty integer -> 0
        "13,CU00000013,Cy,\"Quo,te\",M,F,2026-07-01\r",  # a quoted comma is still a separator
        "\r",  # empty line
        "14,CU00000014,Di,Fo,M,F\r",  # cut off
        "1O,CU00000015,Ed,Gu,M,F,2026-07-01\r",  # letter O in an integer
        "16,CU00000016,Fa,Ha,M,F,2026-02-30\r",  # no such day
        "17,CU00000017,Gi,Io,M,F,2026-7-01",  # date not zero-padded, no CR on the last line
        "99999999999999999999,CU00000018,Ha,Ju,M,F,2026-07-01",  # out of range for bigint
    ]
    rows = _customer_file("crm/cust_info/20260701/n00_01.csv", T0, body, bom=True)
    rows += _customer_file("crm/cust_info/20260701/n00_01.csv", T0 + dt.timedelta(days=3), body)  # redelivery
    parsed = parse_lines(_lines(spark, rows))
    status = {r.line_no: r.status for r in parsed.collect()}
    assert status == {2: "loaded", 3: "loaded", 4: "loaded", 5: "field_count", 6: "empty", 7: "field_count", 8: "type", 9: "type", 10: "type", 11: "type"}
    loaded = {r.cst_key: r for r in typed_rows(parsed, schemas.CUSTOMERS).collect()}
    assert loaded["CU00000010"].cst_firstname == " Ann "
    assert loaded["CU00000011"].cst_firstname is None and loaded["CU00000011"].cst_lastname == ""
    assert loaded["CU00000011"].cst_create_date is None
    assert loaded["CU00000012"].cst_id == 0
    stray = parse_lines(_lines(spark, _customer_file("crm/cust_info/20260702/n00_01.csv", T0, ['19,CU00000019,Ky,"Lo,M,F,2026-07-01'])))
    assert [r.cst_lastname for r in typed_rows(stray, schemas.CUSTOMERS).collect()] == ['"Lo']
    rejected = rejected_lines(parsed).collect()
    assert {r.received_at for r in rejected} == {T0}
    assert all(not r.line.endswith("\r") for r in rejected)


def test_bronze_load_counts_add_up(spark, sf_small, tmp_path):
    lines = spark.read.parquet(f"{sf_small}/extract_lines.parquet")
    counts = deliveries.bronze_load(spark, lines, str(tmp_path / "load")).collect()
    assert {r.feed for r in counts} == set(schemas.FEEDS)
    for r in counts:
        assert r.rows_loaded + r.rows_rejected == r.data_lines
    by_feed = {r.feed: r for r in counts}
    bronze_rows = spark.read.parquet(str(tmp_path / "load" / "bronze_crm_sales_details")).count()
    assert bronze_rows == by_feed["crm_sales_details"].rows_loaded
    quarantined = spark.read.parquet(str(tmp_path / "load" / "quarantine")).count()
    assert quarantined == sum(r.rows_rejected for r in counts)
    files = lines.select("feed", "file_name").distinct().groupBy("feed").count().collect()
    assert {r.feed: r["count"] for r in files} == {r.feed: r.files for r in counts}


def test_delivery_lateness_brute_force(spark, sf_small):
    lines = spark.read.parquet(f"{sf_small}/extract_lines.parquet")
    got = {(r.feed, r.business_day): r for r in deliveries.delivery_lateness(lines).collect()}
    pdf = lines.toPandas()
    pdf["day"] = pd.to_datetime(pdf["file_name"].str.extract(r"/(\d{8})/")[0], format="%Y%m%d")
    for (feed, day), g in pdf.groupby(["feed", "day"]):
        row = got[(feed, day.date())]
        receipts = g.groupby("file_name")["received_at"].agg(["min", "nunique"])
        assert row.files == g["file_name"].nunique()
        assert row.receipts == int(receipts["nunique"].sum())
        assert row.redelivered_files == int((receipts["nunique"] > 1).sum())
        first = g.merge(receipts["min"].rename("first"), left_on="file_name", right_index=True)
        assert row.data_lines == int(((first["received_at"] == first["first"]) & (first["line_no"] > 1)).sum())
        delay = (receipts["min"] - (day + pd.Timedelta(days=1))).dt.total_seconds() // 3600
        assert row.max_delay_hours == int(delay.max())


def _delivered(spark, lines, feed, keep=()):
    return typed_rows(parse_lines(lines), feed, keep=keep)


def test_customer_upsert_equals_full_recompute(spark, sf_small, tmp_path):
    base_bronze = spark.read.parquet(f"{sf_small}/crm_cust_info.parquet")
    lines = spark.read.parquet(f"{sf_small}/extract_lines.parquet")
    base = silver.silver_customers(base_bronze)
    merged = deliveries.customer_upsert(spark, lines, base, str(tmp_path / "cust"))
    expected = silver.silver_customers(base_bronze.unionByName(_delivered(spark, lines, schemas.CUSTOMERS)))
    cols = silver.CUSTOMER_COLUMNS
    assert sorted(merged.select(cols).collect()) == sorted(expected.select(cols).collect())
    again = deliveries.customer_upsert(spark, lines, base, str(tmp_path / "cust"))
    assert again.count() == merged.count()


def test_product_version_merge_equals_full_recompute(spark, sf_small, tmp_path):
    bronze = spark.read.parquet(f"{sf_small}/crm_prd_info.parquet")
    lines = spark.read.parquet(f"{sf_small}/extract_lines.parquet")
    merged = deliveries.product_version_merge(spark, lines, bronze, str(tmp_path / "prd"))
    delivered = _delivered(spark, lines, schemas.PRODUCTS, keep=("received_at", "line_no"))
    last = Window.partitionBy("prd_id").orderBy(F.col("received_at").desc(), F.col("line_no").desc())
    latest = delivered.withColumn("_n", F.row_number().over(last)).filter("_n = 1").drop("_n", "received_at", "line_no")
    union = bronze.join(latest.select("prd_id"), "prd_id", "left_anti").unionByName(latest)
    expected = silver.silver_products(union)
    cols = silver.PRODUCT_COLUMNS
    assert sorted(merged.select(cols).collect()) == sorted(expected.select(cols).collect())


def test_demographics_upsert_brute_force(spark, sf_small, tmp_path):
    as_of = dt.date(2027, 1, 1)
    bronze = spark.read.parquet(f"{sf_small}/erp_cust_az12.parquet")
    lines = spark.read.parquet(f"{sf_small}/extract_lines.parquet")
    base = silver.silver_demographics(bronze, as_of)
    merged = deliveries.demographics_upsert(spark, lines, base, str(tmp_path / "demo"), as_of)
    delivered = silver.clean_demographic_values(
        _delivered(spark, lines, schemas.DEMOGRAPHICS, keep=("received_at", "line_no")), as_of, keep=("received_at", "line_no")
    ).toPandas()
    latest = delivered.sort_values(["received_at", "line_no"]).groupby("cid").tail(1)
    kept = base.toPandas()
    kept = kept[~kept["cid"].isin(latest["cid"])]
    expected = sorted(
        [tuple(r) for r in kept[["cid", "bdate", "gen"]].itertuples(index=False)]
        + [tuple(r) for r in latest[["cid", "bdate", "gen"]].itertuples(index=False)],
        key=repr,
    )
    got = sorted([tuple(r) for r in merged.select("cid", "bdate", "gen").collect()], key=repr)
    norm = lambda rows: [tuple(None if (v is pd.NaT or (isinstance(v, float) and v != v)) else v for v in r) for r in rows]
    assert norm(got) == norm(expected)


def test_category_merge_closes_unknown_category(spark, sf_small):
    lines = spark.read.parquet(f"{sf_small}/extract_lines.parquet")
    given = spark.read.parquet(f"{sf_small}/erp_px_cat_g1v2.parquet")
    merged = deliveries.category_list_merge(lines, given)
    assert merged.count() == merged.select("id").distinct().count()
    assert given.join(merged, "id", "left_anti").count() == 0
    products = spark.read.parquet(f"{sf_small}/crm_prd_info.parquet")
    from spokehouse.plans.checks import dq_unknown_category

    assert dq_unknown_category(products, merged).filter(F.col("prd_cat") == "PA_BX").count() == 0


def test_customer_history_intervals_do_not_overlap(spark, sf_odd):
    hist = deliveries.customer_history(spark.read.parquet(f"{sf_odd}/crm_cust_info.parquet"))
    a = hist.alias("a")
    b = hist.alias("b")
    overlaps = a.join(
        b,
        (F.col("a.cst_id") == F.col("b.cst_id"))
        & (F.col("a.valid_from") < F.col("b.valid_from"))
        & (F.col("a.valid_to").isNull() | (F.col("a.valid_to") >= F.col("b.valid_from"))),
    )
    assert overlaps.count() == 0
    assert hist.filter(F.col("is_current") != F.col("valid_to").isNull()).count() == 0


def test_lines_are_parsed_without_a_sort_by_feed(spark, tmp_path):
    """Lines of all feeds share the parsed files, and each feed's table still gets only its own; the lines are made up."""
    at = dt.datetime(2026, 7, 2)
    texts = {"crm_sales_details": "SO1,P-1,1,20260701,20260702,20260703,10,1,10", "erp_loc_a101": "A-1,Chile"}
    rows = [(feed, f"{feed}.csv", at, n, text if n > 1 else "header") for feed, text in texts.items() for n in range(1, 5)]
    lines = spark.createDataFrame(rows, "feed string, file_name string, received_at timestamp_ntz, line_no int, line string").coalesce(1)
    load = deliveries.DeliveryLoad(spark, lines, str(tmp_path))
    load.run()
    assert not list((tmp_path / "_parsed").glob("feed=*"))
    assert {feed: load.bronze(feed).count() for feed in texts} == dict.fromkeys(texts, 3)
    assert load.quarantine().count() == 0
