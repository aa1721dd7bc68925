"""Silver layer: cleaned copies of the six bronze feeds.

Each function takes the bronze DataFrame and returns the cleaned DataFrame
with the load stamp ``dwh_create_date`` as its last column. Only the customer
and product tables shuffle (latest record per id, validity intervals per
product key); the others are single-stage projections.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.functions import codes
from spokehouse.functions.expressions import int_to_date, space_trim
from spokehouse.operators.cleanse import (
    derive_end_dates,
    keep_latest,
    normalize_country,
    null_future_dates,
    prefixed_id,
    remove_separator,
    repaired_price,
    repaired_sales,
    split_product_key,
    standardize_code,
    valid_ids,
    zero_to_null,
)
from spokehouse.operators.io import stamp_load_time

CUSTOMER_COLUMNS = [
    "cst_id",
    "cst_key",
    "cst_firstname",
    "cst_lastname",
    "cst_marital_status",
    "cst_gndr",
    "cst_create_date",
]


def clean_customer_values(df: DataFrame) -> DataFrame:
    """Trim names and standardise the marital status and gender codes of customer rows."""
    return df.select(
        F.col("cst_id").cast("long").alias("cst_id"),
        "cst_key",
        space_trim("cst_firstname").alias("cst_firstname"),
        space_trim("cst_lastname").alias("cst_lastname"),
        standardize_code("cst_marital_status", codes.MARITAL_STATUS).alias("cst_marital_status"),
        standardize_code("cst_gndr", codes.CRM_GENDER).alias("cst_gndr"),
        "cst_create_date",
    )


def silver_customers(bronze: DataFrame, load_time: dt.datetime | None = None) -> DataFrame:
    """Latest record per customer id (ties kept), names trimmed, codes standardised."""
    latest = keep_latest(valid_ids(bronze, "cst_id"), "cst_id", "cst_create_date")
    return stamp_load_time(clean_customer_values(latest), load_time)


PRODUCT_COLUMNS = ["prd_id", "cat_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_start_dt", "prd_end_dt"]


def silver_products(bronze: DataFrame, load_time: dt.datetime | None = None) -> DataFrame:
    """Split the product key, map line codes and rebuild validity end dates.

    End dates come from the next version of the same full source key; the
    source end date is discarded.
    """
    cat_id, number = split_product_key("prd_key")
    versions = derive_end_dates(bronze, "prd_key", "prd_start_dt", "prd_id", "_end")
    out = versions.select(
        F.col("prd_id").cast("long").alias("prd_id"),
        cat_id.alias("cat_id"),
        number.alias("prd_key"),
        "prd_nm",
        F.col("prd_cost").cast("int").alias("prd_cost"),
        standardize_code("prd_line", codes.PRODUCT_LINE).alias("prd_line"),
        "prd_start_dt",
        F.col("_end").alias("prd_end_dt"),
    )
    return stamp_load_time(out, load_time)


def clean_sales_values(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse the integer dates and repair price, sales and quantity of order lines."""
    price = repaired_price("sls_sales", "sls_quantity", "sls_price")
    return df.select(
        *keep,
        "sls_ord_num",
        "sls_prd_key",
        F.col("sls_cust_id").cast("long").alias("sls_cust_id"),
        int_to_date("sls_order_dt").alias("sls_order_dt"),
        int_to_date("sls_ship_dt").alias("sls_ship_dt"),
        int_to_date("sls_due_dt").alias("sls_due_dt"),
        repaired_sales("sls_sales", "sls_quantity", "sls_price").try_cast("int").alias("sls_sales"),
        zero_to_null("sls_quantity").alias("sls_quantity"),
        F.round(price, 0).try_cast("int").alias("sls_price"),
    )


def silver_sales(bronze: DataFrame, load_time: dt.datetime | None = None) -> DataFrame:
    """Every order line, with dates parsed and amounts repaired; nothing dropped."""
    return stamp_load_time(clean_sales_values(bronze), load_time)


def clean_demographic_values(df: DataFrame, as_of: dt.date, keep: tuple[str, ...] = ()) -> DataFrame:
    """Strip the NAS prefix, NULL future birth dates and standardise gender."""
    return df.select(
        *keep,
        prefixed_id("cid", "NAS").alias("cid"),
        null_future_dates("bdate", as_of).alias("bdate"),
        standardize_code("gen", codes.ERP_GENDER).alias("gen"),
    )


def silver_demographics(bronze: DataFrame, as_of: dt.date, load_time: dt.datetime | None = None) -> DataFrame:
    """ERP birth dates and gender, one row per bronze row."""
    return stamp_load_time(clean_demographic_values(bronze, as_of), load_time)


def clean_location_values(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Remove hyphens from ids and standardise country names."""
    return df.select(*keep, remove_separator("cid", "-").alias("cid"), normalize_country("cntry").alias("cntry"))


def silver_locations(bronze: DataFrame, load_time: dt.datetime | None = None) -> DataFrame:
    """ERP customer countries, one row per bronze row."""
    return stamp_load_time(clean_location_values(bronze), load_time)


def silver_categories(bronze: DataFrame, load_time: dt.datetime | None = None) -> DataFrame:
    """The category list copied unchanged."""
    return stamp_load_time(bronze.select("id", "cat", "subcat", "maintenance"), load_time)
