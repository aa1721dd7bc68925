"""Data-quality checks and profiles for the bronze, silver and gold layers.

Each check returns the offending rows (or the values to look at). A non-empty
result is a finding about the source data, not a failure of the job. The
suites run every check, keep each result as a table for inspection, and
report the row counts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.functions import codes
from spokehouse.operators.cleanse import (
    derive_end_dates,
    normalize_country,
    prefixed_id,
    remove_separator,
    repaired_price,
    repaired_sales,
    split_product_key,
    standardize_code,
)
from spokehouse.operators.io import full_refresh, preview
from spokehouse.operators.keys import prefer_source
from spokehouse.operators.quality import failing_columns, orphans, repeated_keys, untrimmed_values, value_profile

# -- bronze: keys, padding, domains ----------------------------------------

def dq_key_violations(customers: DataFrame, products: DataFrame, sales: DataFrame) -> DataFrame:
    """Primary-key candidates that repeat or are NULL: customer id, product version id, order number."""
    parts = [
        repeated_keys(customers, "cst_id").select(F.lit("crm_cust_info").alias("table_name"), "*"),
        repeated_keys(products, "prd_id").select(F.lit("crm_prd_info").alias("table_name"), "*"),
        repeated_keys(sales, "sls_ord_num").select(F.lit("crm_sales_details").alias("table_name"), "*"),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


UNTRIMMED_COLUMNS = {
    "crm_cust_info": ["cst_firstname", "cst_lastname"],
    "crm_prd_info": ["prd_nm"],
    "crm_sales_details": ["sls_ord_num"],
    "erp_px_cat_g1v2": ["cat", "subcat", "maintenance"],
}

DOMAIN_COLUMNS = {
    "crm_cust_info": ["cst_gndr", "cst_marital_status"],
    "crm_prd_info": ["prd_line"],
    "erp_cust_az12": ["gen"],
    "erp_loc_a101": ["cntry"],
    "erp_px_cat_g1v2": ["cat", "subcat", "maintenance"],
}


def _union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def dq_untrimmed(tables: Mapping[str, DataFrame], columns: Mapping[str, Sequence[str]] = UNTRIMMED_COLUMNS) -> DataFrame:
    """Distinct values with leading or trailing spaces in names, order numbers and category text."""
    return _union_all([untrimmed_values(tables[t], t, cols) for t, cols in columns.items()])


def dq_domain_values(tables: Mapping[str, DataFrame], columns: Mapping[str, Sequence[str]] = DOMAIN_COLUMNS) -> DataFrame:
    """Raw distinct values of every coded column, with row counts; NULL is one value."""
    return _union_all([value_profile(tables[t], t, cols) for t, cols in columns.items()])


def dq_standardized_domain(demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Distinct gender and country values after standardisation, with row counts."""
    gen = demographics.select(F.lit("gen").alias("column_name"), standardize_code("gen", codes.ERP_GENDER).alias("value"))
    cntry = locations.select(F.lit("cntry").alias("column_name"), normalize_country("cntry").alias("value"))
    return gen.unionByName(cntry).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("occurrences"))


# -- bronze: products -------------------------------------------------------

def dq_invalid_cost(products: DataFrame) -> DataFrame:
    """Product versions whose cost is NULL or negative (0 passes)."""
    return products.filter(F.col("prd_cost").isNull() | (F.col("prd_cost") < 0)).select("prd_id", "prd_cost")


def dq_missing_dates(products: DataFrame) -> DataFrame:
    """Product versions with a NULL start or end date (open-ended versions included)."""
    return products.filter(F.col("prd_start_dt").isNull() | F.col("prd_end_dt").isNull()).select(
        "prd_id", "prd_key", "prd_start_dt", "prd_end_dt"
    )


def dq_inverted_interval(products: DataFrame) -> DataFrame:
    """Product versions whose source start date is after their end date."""
    return products.filter(F.col("prd_start_dt") > F.col("prd_end_dt")).select(
        "prd_id", "prd_key", "prd_start_dt", "prd_end_dt"
    )


def dq_end_date_comparison(products: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Source end date next to the rebuilt one, for chosen keys (default: keys with several versions)."""
    rebuilt = derive_end_dates(products, "prd_key", "prd_start_dt", "prd_id", "prd_end_dt_test")
    if keys is None:
        multi = products.groupBy("prd_key").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).select("prd_key")
        chosen = rebuilt.join(multi, "prd_key", "left_semi")
    else:
        chosen = rebuilt.filter(F.col("prd_key").isin(list(keys)))
    return chosen.select("prd_id", "prd_key", "prd_start_dt", "prd_end_dt", "prd_end_dt_test")


def dq_unknown_category(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Products whose derived category id is missing from the category list."""
    cat_id, _ = split_product_key("prd_key")
    with_cat = products.select("prd_id", "prd_key", cat_id.alias("prd_cat"))
    known = categories.select(F.col("id").alias("_id")).filter(F.col("_id").isNotNull()).distinct()
    return with_cat.join(known, with_cat["prd_cat"] == known["_id"], "left_anti")


def dq_unsold_products(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Product versions whose product number appears on no order line."""
    _, number = split_product_key("prd_key")
    with_number = products.select("prd_id", "prd_key", number.alias("product_number"))
    sold = sales.select(F.col("sls_prd_key").alias("_sold")).filter(F.col("_sold").isNotNull()).distinct()
    return with_number.join(sold, with_number["product_number"] == sold["_sold"], "left_anti")


def dq_unused_categories(categories: DataFrame, silver_products: DataFrame) -> DataFrame:
    """Categories that no cleaned product version refers to."""
    used = silver_products.select(F.col("cat_id").alias("_used")).filter(F.col("_used").isNotNull()).distinct()
    return categories.join(used, categories["id"] == used["_used"], "left_anti").select("id")


# -- bronze and silver: sales lines -----------------------------------------

def dq_orphan_sales(sales: DataFrame, silver_products: DataFrame, silver_customers: DataFrame) -> DataFrame:
    """Order lines whose product or customer is unknown to the cleaned master data."""
    product = orphans(sales, "sls_prd_key", silver_products, "prd_key").select(
        "sls_ord_num", F.lit("product").alias("check_name"), F.col("sls_prd_key").alias("key_value")
    )
    customer = orphans(sales, "sls_cust_id", silver_customers, "cst_id").select(
        "sls_ord_num", F.lit("customer").alias("check_name"), F.col("sls_cust_id").cast("string").alias("key_value")
    )
    return product.unionByName(customer)


def dq_orphan_erp_ids(demographics: DataFrame, locations: DataFrame, silver_customers: DataFrame) -> DataFrame:
    """ERP ids that match no cleaned CRM customer number after their id repair."""
    d = demographics.select(F.lit("erp_cust_az12").alias("table_name"), "cid", prefixed_id("cid", "NAS").alias("repaired_cid"))
    loc = locations.select(F.lit("erp_loc_a101").alias("table_name"), "cid", remove_separator("cid", "-").alias("repaired_cid"))
    known = silver_customers.select(F.col("cst_key").alias("_key")).filter(F.col("_key").isNotNull()).distinct()
    unmatched = d.unionByName(loc).join(known, F.col("repaired_cid") == known["_key"], "left_anti")
    return unmatched.groupBy("table_name", "cid", "repaired_cid").agg(F.count(F.lit(1)).alias("occurrences"))


def dq_invalid_int_dates(sales: DataFrame) -> DataFrame:
    """Integer order, ship or due dates that are non-positive (order date: or not 8 digits)."""

    def failing(v, column):
        bad = v <= 0
        if column == "sls_order_dt":
            bad = bad | (F.length(v.cast("string")) != 8)
        return v.isNotNull() & bad

    rows = failing_columns(sales, ["sls_ord_num"], ["sls_order_dt", "sls_ship_dt", "sls_due_dt"], failing, cast="int")
    return rows.select("sls_ord_num", "column_name", F.nullif("raw_value", F.lit(0)).alias("raw_value"))


def dq_out_of_range(
    sales: DataFrame,
    demographics: DataFrame,
    as_of: dt.date,
    order_low: int = 19000101,
    order_high: int = 20500101,
    birth_low: dt.date = dt.date(1924, 1, 1),
) -> DataFrame:
    """Order dates outside the plausible integer range, and distinct birth dates outside
    ``birth_low`` .. ``as_of``. The bounds themselves pass."""
    o = F.col("sls_order_dt")
    orders = sales.filter(o.isNotNull() & ~o.between(order_low, order_high)).select(
        F.lit("order_date").alias("check_name"), "sls_ord_num", o.cast("string").alias("value")
    )
    b = F.col("bdate")
    births = (
        demographics.filter(b.isNotNull() & ~b.between(F.lit(birth_low), F.lit(as_of)))
        .select("bdate")
        .distinct()
        .select(
            F.lit("birth_date").alias("check_name"),
            F.lit(None).cast("string").alias("sls_ord_num"),
            F.date_format("bdate", "yyyy-MM-dd").alias("value"),
        )
    )
    return orders.unionByName(births)


def dq_date_sequence(sales: DataFrame) -> DataFrame:
    """Order lines ordered after they shipped or fell due, comparing the raw integers."""
    o = F.col("sls_order_dt")
    return sales.filter((o > F.col("sls_ship_dt")) | (o > F.col("sls_due_dt"))).select(
        "sls_ord_num", "sls_order_dt", "sls_ship_dt", "sls_due_dt"
    )


MEASURES = ["sls_quantity", "sls_price", "sls_sales"]


def dq_non_positive(sales: DataFrame) -> DataFrame:
    """One row per line and measure that is NULL, zero or negative."""
    rows = failing_columns(sales, ["sls_ord_num"], MEASURES, lambda v, _c: v.isNull() | (v <= 0), cast="int")
    return rows.select("sls_ord_num", "column_name", "raw_value")


def _identity_broken():
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    return s.isNotNull() & q.isNotNull() & p.isNotNull() & (s.cast("long") != q.cast("long") * p.cast("long"))


def dq_sales_identity(sales: DataFrame) -> DataFrame:
    """Lines whose sales differ from quantity times price (all three present)."""
    return sales.filter(_identity_broken()).select("sls_ord_num", "sls_sales", "sls_quantity", "sls_price")


def dq_repair_audit(sales: DataFrame) -> DataFrame:
    """Every faulty line next to its repaired sales and price before integer rounding."""
    non_positive = None
    for c in MEASURES:
        cond = F.col(c).isNull() | (F.col(c) <= 0)
        non_positive = cond if non_positive is None else non_positive | cond
    faulty = sales.filter(non_positive | _identity_broken())
    price = repaired_price("sls_sales", "sls_quantity", "sls_price")
    return faulty.select(
        "sls_sales",
        "sls_quantity",
        "sls_price",
        repaired_sales("sls_sales", "sls_quantity", "sls_price").cast("decimal(20,4)").alias("new_sls_sales"),
        F.round(price, 4).cast("decimal(20,4)").alias("new_sls_price"),
    ).orderBy(*[F.col(c).asc_nulls_first() for c in ("sls_sales", "sls_quantity", "sls_price")])


def dq_amount_overflow(sales: DataFrame) -> DataFrame:
    """Order lines whose repaired sales amount or price is too large for the cleaned table, which holds NULL there."""
    amounts = {
        "repaired_sales": repaired_sales("sls_sales", "sls_quantity", "sls_price"),
        "repaired_price": F.round(repaired_price("sls_sales", "sls_quantity", "sls_price"), 0).cast("long"),
    }
    lost = [F.col(c).isNotNull() & F.col(c).try_cast("int").isNull() for c in amounts]
    columns = ["sls_ord_num", "sls_prd_key", "sls_sales", "sls_quantity", "sls_price"]
    return sales.select(*columns).withColumns(amounts).filter(lost[0] | lost[1])


# -- gold -------------------------------------------------------------------

def dq_gender_sources(silver_customers: DataFrame, silver_demographics: DataFrame) -> DataFrame:
    """Distinct CRM and ERP gender pairs with the value the dimension uses."""
    d = silver_demographics.select(F.col("cid").alias("_cid"), "gen")
    pairs = silver_customers.join(d, silver_customers["cst_key"] == d["_cid"], "left").select("cst_gndr", "gen").distinct()
    return pairs.withColumn("test", prefer_source("cst_gndr", "gen")).orderBy(
        F.col("cst_gndr").asc_nulls_first(), F.col("gen").asc_nulls_first()
    )


def dq_current_products(silver_products: DataFrame) -> DataFrame:
    """Id and start date of each current silver product version."""
    return silver_products.filter(F.col("prd_end_dt").isNull()).select("prd_id", F.col("prd_start_dt").alias("start_date"))


def dq_null_fact_keys(fact: DataFrame) -> DataFrame:
    """Fact rows that lost their customer or product link."""
    return fact.filter(F.col("customer_key").isNull() | F.col("product_key").isNull())


def dq_missing_dimension(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Fact rows with no dimension row, per dimension; NULL keys count as missing."""
    cols = ["order_number", "order_date", "sales_amount"]

    def missing(dim: DataFrame, key: str, label: str) -> DataFrame:
        # NULL keys need no join, and plain inputs let Spark split a product with many lines
        keys = dim.select(F.col(key).alias("_k"))
        unmatched = fact.filter(F.col(key).isNotNull()).join(keys, F.col(key) == F.col("_k"), "left_anti")
        lost = fact.filter(F.col(key).isNull()).unionByName(unmatched)
        return lost.select(F.lit(label).alias("dimension"), *cols)

    return missing(customers, "customer_key", "customer").unionByName(missing(products, "product_key", "product"))


def dq_duplicate_keys(customers: DataFrame, products: DataFrame, fact: DataFrame) -> DataFrame:
    """Repeated non-NULL surrogate and natural keys in the gold tables."""
    checks = [
        ("gold_dim_customers", customers, "customer_key"),
        ("gold_dim_customers", customers, "customer_id"),
        ("gold_dim_products", products, "product_key"),
        ("gold_dim_products", products, "product_number"),
        ("gold_fact_sales", fact, "order_number"),
    ]
    parts = [
        repeated_keys(df, key, include_null=False).select(
            F.lit(table).alias("table_name"), F.lit(key).alias("key_column"), "key_value", F.col("occurrences").alias("cnt")
        )
        for table, df, key in checks
    ]
    return _union_all(parts)


def gold_sample(fact: DataFrame, n: int = 25) -> DataFrame:
    """Any ``n`` fact rows, for a person to look at."""
    return preview(fact, n=n)


# -- suites -----------------------------------------------------------------

def run_suite(
    spark: SparkSession,
    checks: Mapping[str, Callable[[], DataFrame]],
    root: str,
    tables: Mapping[str, DataFrame] | None = None,
    parallel: int = 6,
) -> DataFrame:
    """Run each check, keep its rows as a table under ``root``, and report row counts.

    The counts are read back from the written tables, so the result is a
    Spark job over the kept rows rather than numbers assembled on the driver.
    ``tables`` adds one ``count_<name>`` row per given table.
    """
    from concurrent.futures import ThreadPoolExecutor

    def keep(item: tuple[str, Callable[[], DataFrame]]) -> int:
        name, check = item
        return full_refresh(check(), f"{root}/{name}")

    # The checks are independent jobs; running a few at a time keeps the cluster busy.
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(checks)))) as pool:
        list(pool.map(keep, checks.items()))
    counts = [
        spark.read.parquet(f"{root}/{name}").agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("check_name"), "row_count")
        for name in checks
    ]
    for name, df in (tables or {}).items():
        counts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(f"count_{name}").alias("check_name"), "row_count"))
    return _union_all(counts)

