"""Cleansing rules on small hand-made rows, odd values included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from spokehouse.functions import codes
from spokehouse.functions.expressions import as_scaled_integer, complete_months, int_to_date, ratio, scaled_quotient
from spokehouse.operators.cleanse import keep_latest, normalize_country, prefixed_id, standardize_code
from spokehouse.operators.keys import prefer_source
from spokehouse.plans import silver

D = dt.date

SALES_SCHEMA = (
    "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt int, sls_ship_dt int,"
    " sls_due_dt int, sls_sales int, sls_quantity int, sls_price int"
)

# (sales, quantity, price) -> repaired (sales, quantity, price)
REPAIRS = [
    ((20, 2, 10), (20, 2, 10)),
    ((None, 2, 10), (20, 2, 10)),
    ((0, 2, 10), (20, 2, 10)),
    ((-20, 2, 10), (20, 2, 10)),
    ((25, 2, 10), (20, 2, 10)),
    ((20, 2, None), (20, 2, 10)),
    ((20, 2, 0), (20, 2, 10)),
    ((20, 2, -10), (20, 2, 10)),
    ((10, 3, None), (10, 3, 3)),
    ((5, 2, 0), (5, 2, 3)),
    ((-10, 2, 0), (10, 2, -5)),
    ((20, 0, 10), (0, None, 10)),
    ((20, 0, None), (20, None, None)),
    ((20, None, 10), (20, None, 10)),
    ((None, 2, None), (None, 2, None)),
    ((0, 2, 0), (0, 2, 0)),
    ((20, -2, 10), (-20, -2, 10)),
]


def test_sales_repair_table(spark):
    rows = [(f"SO{i}", "P", 1, 20200101, 20200105, 20200110, *given) for i, (given, _) in enumerate(REPAIRS)]
    out = silver.clean_sales_values(spark.createDataFrame(rows, SALES_SCHEMA)).collect()
    got = {r.sls_ord_num: (r.sls_sales, r.sls_quantity, r.sls_price) for r in out}
    for i, (_, expected) in enumerate(REPAIRS):
        assert got[f"SO{i}"] == expected, (REPAIRS[i], got[f"SO{i}"])


def test_int_dates(spark):
    df = spark.createDataFrame([(20130105,), (0,), (5489,), (20130231,), (None,), (-1234567,)], "d int")
    got = [r[0] for r in df.select(int_to_date("d")).collect()]
    assert got == [D(2013, 1, 5), None, None, None, None, None]


def test_keep_latest_keeps_ties_and_drops_junk_ids(spark):
    rows = [
        (1, D(2020, 1, 1)),
        (1, D(2020, 1, 2)),
        (1, D(2020, 1, 2)),
        (1, None),
        (2, None),
        (2, None),
        (0, D(2020, 1, 1)),
        (None, D(2020, 1, 1)),
    ]
    df = spark.createDataFrame(rows, "cst_id bigint, cst_create_date date")
    cleaned = keep_latest(df.filter(F.col("cst_id").isNotNull() & (F.col("cst_id") != 0)), "cst_id", "cst_create_date")
    got = sorted((r.cst_id, r.cst_create_date) for r in cleaned.collect())
    assert got == [(1, D(2020, 1, 2)), (1, D(2020, 1, 2)), (2, None), (2, None)]


def test_code_maps(spark):
    df = spark.createDataFrame([(" m",), ("X",), ("",), (None,), ("s ",), ("\tM",)], "v string")
    got = [r[0] for r in df.select(standardize_code("v", codes.MARITAL_STATUS)).collect()]
    # a tab is not a space, so it is not trimmed and the code is unknown
    assert got == ["Married", "n/a", "n/a", "n/a", "Single", "n/a"]


def test_erp_gender_words(spark):
    df = spark.createDataFrame([("female",), ("MALE",), (" m",), ("x",), (None,)], "v string")
    got = [r[0] for r in df.select(standardize_code("v", codes.ERP_GENDER)).collect()]
    assert got == ["Female", "Male", "Male", "n/a", "n/a"]


def test_country_normalisation(spark):
    df = spark.createDataFrame([(" us",), ("DE",), ("",), (None,), (" ",), (" France ",), ("Usa",)], "c string")
    got = [r[0] for r in df.select(normalize_country("c")).collect()]
    assert got == ["United States", "Germany", "n/a", "n/a", "", "France", "United States"]


def test_nas_prefix_any_case(spark):
    df = spark.createDataFrame([("NASAW1",), ("nasAW1",), ("AW1",), ("NA",)], "c string")
    assert [r[0] for r in df.select(prefixed_id("c", "NAS")).collect()] == ["AW1", "AW1", "AW1", "NA"]


def test_future_birth_dates(spark):
    as_of = D(2027, 1, 1)
    df = spark.createDataFrame([("a", as_of, "M"), ("b", D(2027, 1, 2), "F"), ("c", D(1916, 1, 1), None)], "cid string, bdate date, gen string")
    got = [r.bdate for r in silver.clean_demographic_values(df, as_of).collect()]
    assert got == [as_of, None, D(1916, 1, 1)]


def test_end_dates_rebuilt_from_next_version(spark):
    rows = [
        (1, "AB-CD-X1", D(2011, 7, 1), None),
        (2, "AB-CD-X1", D(2012, 7, 1), D(2000, 1, 1)),
        (3, "AB-CD-X1", D(2013, 7, 1), None),
        (4, "AB-CD-X2", None, None),
        (5, "AB-CD-X2", D(2014, 1, 1), None),
        (6, "AB-CD-X3", D(2015, 1, 1), None),
        (7, "AB-CD-X3", D(2015, 1, 1), None),
    ]
    df = spark.createDataFrame(
        [(i, k, "n", 1, "R ", s, e) for i, k, s, e in rows],
        "prd_id bigint, prd_key string, prd_nm string, prd_cost int, prd_line string, prd_start_dt date, prd_end_dt date",
    )
    got = {r.prd_id: (r.cat_id, r.prd_key, r.prd_end_dt, r.prd_line) for r in silver.silver_products(df).collect()}
    assert got[1] == ("AB_CD", "X1", D(2012, 6, 30), "Road")
    assert got[2][2] == D(2013, 6, 30)
    assert got[3][2] is None
    assert got[4][2] == D(2013, 12, 31)  # NULL start sorts first
    assert got[6][2] == D(2014, 12, 31)  # equal starts: ends the day before its own start
    assert got[7][2] is None


def test_prefer_source(spark):
    df = spark.createDataFrame([("Male", "Female"), ("n/a", "Female"), ("n/a", None)], "a string, b string")
    assert [r[0] for r in df.select(prefer_source("a", "b")).collect()] == ["Male", "Female", "n/a"]


def test_ratio_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 3), (2, 3), (-5, 2), (5, 2), (1, 0), (None, 2), (7, -2), (1, 8)], "a long, b long")
    got = [r[0] for r in df.select(ratio("a", "b")).collect()]
    assert got == [Decimal("0.3333"), Decimal("0.6667"), Decimal("-2.5000"), Decimal("2.5000"), None, None, Decimal("-3.5000"), Decimal("0.1250")]
    eight = df.select(ratio(F.col("a") * 10_000 + 1, F.col("b") * 10_000, 8, 24)).first()[0]
    assert eight == Decimal("0.33336667")


def test_complete_months(spark):
    pairs = [(D(2020, 1, 31), D(2020, 2, 29)), (D(2020, 1, 15), D(2021, 1, 14)), (D(2020, 1, 15), D(2021, 1, 15))]
    df = spark.createDataFrame(pairs, "a date, b date")
    assert [r[0] for r in df.select(complete_months("a", "b")).collect()] == [0, 11, 12]


def test_line_prices_in_whole_numbers_equal_exact_decimals(spark):
    edge = [None, 0, 1, -1, 2, 3, -3, 7, 64, 3_000_001, -128_000_000, 2**31 - 1, -(2**31)]
    pairs = spark.createDataFrame([(a, b) for a in edge for b in edge], "a int, b int")
    rows = pairs.select(scaled_quotient("a", "b", 6).alias("found"), as_scaled_integer(ratio("a", "b", 6, 38), 6).alias("exact")).collect()
    assert [r.found for r in rows] == [None if r.exact is None else int(r.exact) for r in rows]
