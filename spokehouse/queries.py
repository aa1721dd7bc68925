"""Named queries: each takes a session and the folder holding the source tables.

These are the entry points a scheduler or notebook calls. Every one reads the
source tables of ``source_dir`` (or the warehouse layers built from them once
per session) and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from spokehouse.operators.sketches import heavy_hitters
from spokehouse.plans import breaks, checks, customers, deliveries, explore, profiling, reports, trends
from spokehouse.plans.warehouse import (
    DEFAULT_AS_OF,
    FEED_NAMES,
    DeliveredWarehouse,
    Warehouse,
    gold_data_catalog as catalog_of_gold,
    rerun_stability,
    warehouse_for,
)
from spokehouse.session import scratch_path
from spokehouse.sources.deliveries import parse_lines


def _wh(spark: SparkSession, source_dir: str) -> Warehouse:
    return warehouse_for(spark, source_dir, DEFAULT_AS_OF)


# -- silver -----------------------------------------------------------------

def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).silver("crm_cust_info")


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).silver("crm_prd_info")


def silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).silver("crm_sales_details")


def silver_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).silver("erp_cust_az12")


def silver_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).silver("erp_loc_a101")


def silver_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).silver("erp_px_cat_g1v2")


# -- gold -------------------------------------------------------------------

def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).dim_customers


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).dim_products


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).fact_sales


# -- exploration ------------------------------------------------------------

def list_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.list_countries(_wh(spark, source_dir).dim_customers)


def list_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.list_categories(_wh(spark, source_dir).dim_products)


def product_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.product_hierarchy(_wh(spark, source_dir).dim_products)


def order_date_span(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.order_date_span(_wh(spark, source_dir).fact_sales)


def youngest_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.youngest_customers(_wh(spark, source_dir).dim_customers, DEFAULT_AS_OF)


def oldest_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.oldest_customers(_wh(spark, source_dir).dim_customers, DEFAULT_AS_OF)


def core_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return explore.core_kpis(wh.fact_sales, wh.dim_products, wh.dim_customers)


def kpi_report(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return explore.kpi_report(wh.fact_sales, wh.dim_products, wh.dim_customers)


def customers_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.customers_by_country(_wh(spark, source_dir).dim_customers)


def customers_by_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.customers_by_gender(_wh(spark, source_dir).dim_customers)


def products_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.products_by_category(_wh(spark, source_dir).dim_products)


def avg_cost_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.avg_cost_by_category(_wh(spark, source_dir).dim_products)


def revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return explore.revenue_by_category(wh.fact_sales, wh.dim_products)


def revenue_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return explore.revenue_by_customer(wh.fact_sales, wh.dim_customers)


def items_share_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return explore.items_share_by_country(wh.fact_sales, wh.dim_customers)


def top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return explore.top_products(wh.fact_sales, wh.dim_products)


def bottom_products(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return explore.bottom_products(wh.fact_sales, wh.dim_products)


def top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return explore.top_customers(wh.fact_sales, wh.dim_customers)


def least_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return explore.least_active_customers(wh.fact_sales, wh.dim_customers)


# -- trends and segments ----------------------------------------------------

def sales_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.sales_by_year(_wh(spark, source_dir).fact_sales)


def customers_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.customers_by_year(_wh(spark, source_dir).fact_sales)


def sales_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.sales_by_month(_wh(spark, source_dir).fact_sales)


def customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.customers_by_month(_wh(spark, source_dir).fact_sales)


def approx_buyers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.approx_buyers_by_month(_wh(spark, source_dir).fact_sales)


def cumulative_yearly(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.cumulative_yearly(_wh(spark, source_dir).fact_sales)


def cumulative_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.cumulative_monthly(_wh(spark, source_dir).fact_sales)


def product_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return trends.product_performance(wh.fact_sales, wh.dim_products)


def category_contribution(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return trends.category_contribution(wh.fact_sales, wh.dim_products)


def category_yoy_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return trends.category_yoy_growth(wh.fact_sales, wh.dim_products)


def cost_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.cost_segments(_wh(spark, source_dir).dim_products)


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.customer_segments(_wh(spark, source_dir).fact_sales)


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.cohort_retention(_wh(spark, source_dir).fact_sales)


def sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return trends.sales_cube(wh.fact_sales, wh.dim_customers, wh.dim_products)


def shipping_lead_times(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return trends.shipping_lead_times(wh.fact_sales, wh.dim_products)


def order_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.order_headers(_wh(spark, source_dir).fact_sales)


def order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.order_value_quantiles(_wh(spark, source_dir).silver("crm_sales_details"))


# -- reports ----------------------------------------------------------------

def report_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer report, written and published as ``gold_report_customers``."""
    wh = _wh(spark, source_dir)
    report = wh.report_customers
    wh.publish()
    return report


def report_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product report, written and published as ``gold_report_products``."""
    wh = _wh(spark, source_dir)
    report = wh.report_products
    wh.publish()
    return report


def gold_data_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the gold tables and reports, then describe them as another session finds them."""
    wh = _wh(spark, source_dir)
    for _ in (wh.dim_customers, wh.dim_products, wh.fact_sales, wh.report_customers, wh.report_products):
        pass
    wh.publish()
    return catalog_of_gold(spark.newSession())


def customer_dimension_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).dim_customers_history


# -- data quality -----------------------------------------------------------

def _bronze_tables(wh: Warehouse) -> dict[str, DataFrame]:
    return {name: wh.bronze(name) for name in FEED_NAMES}


def dq_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return checks.dq_key_violations(wh.bronze("crm_cust_info"), wh.bronze("crm_prd_info"), wh.bronze("crm_sales_details"))


def dq_untrimmed(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.dq_untrimmed(_bronze_tables(_wh(spark, source_dir)))


def dq_domain_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.dq_domain_values(_bronze_tables(_wh(spark, source_dir)))


def dq_standardized_domain(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return checks.dq_standardized_domain(wh.bronze("erp_cust_az12"), wh.bronze("erp_loc_a101"))


def dq_invalid_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.dq_invalid_cost(_wh(spark, source_dir).bronze("crm_prd_info"))


def dq_missing_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.dq_missing_dates(_wh(spark, source_dir).bronze("crm_prd_info"))


def dq_inverted_interval(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.dq_inverted_interval(_wh(spark, source_dir).bronze("crm_prd_info"))


def dq_end_date_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.dq_end_date_comparison(_wh(spark, source_dir).bronze("crm_prd_info"))


def dq_unknown_category(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return checks.dq_unknown_category(wh.bronze("crm_prd_info"), wh.bronze("erp_px_cat_g1v2"))


def dq_unsold_products(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return checks.dq_unsold_products(wh.bronze("crm_prd_info"), wh.bronze("crm_sales_details"))


def dq_orphan_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return checks.dq_orphan_sales(wh.bronze("crm_sales_details"), wh.silver("crm_prd_info"), wh.silver("crm_cust_info"))


def dq_orphan_erp_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return checks.dq_orphan_erp_ids(wh.bronze("erp_cust_az12"), wh.bronze("erp_loc_a101"), wh.silver("crm_cust_info"))


def dq_unused_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return checks.dq_unused_categories(wh.bronze("erp_px_cat_g1v2"), wh.silver("crm_prd_info"))


def dq_invalid_int_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.dq_invalid_int_dates(_wh(spark, source_dir).bronze("crm_sales_details"))


def dq_out_of_range(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return checks.dq_out_of_range(wh.bronze("crm_sales_details"), wh.bronze("erp_cust_az12"), DEFAULT_AS_OF)


def dq_date_sequence(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.dq_date_sequence(_wh(spark, source_dir).bronze("crm_sales_details"))


def dq_non_positive(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.dq_non_positive(_wh(spark, source_dir).bronze("crm_sales_details"))


def dq_sales_identity(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.dq_sales_identity(_wh(spark, source_dir).bronze("crm_sales_details"))


def dq_repair_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.dq_repair_audit(_wh(spark, source_dir).bronze("crm_sales_details"))


def dq_amount_overflow(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.dq_amount_overflow(_wh(spark, source_dir).bronze("crm_sales_details"))


def dq_gender_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return checks.dq_gender_sources(wh.silver("crm_cust_info"), wh.silver("erp_cust_az12"))


def dq_current_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.dq_current_products(_wh(spark, source_dir).silver("crm_prd_info"))


def dq_null_fact_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.dq_null_fact_keys(_wh(spark, source_dir).fact_sales)


def dq_missing_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return checks.dq_missing_dimension(wh.fact_sales, wh.dim_customers, wh.dim_products)


def dq_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return checks.dq_duplicate_keys(wh.dim_customers, wh.dim_products, wh.fact_sales)


def gold_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.gold_sample(_wh(spark, source_dir).fact_sales)


SILVER_CHECKS = [
    "dq_key_violations",
    "dq_untrimmed",
    "dq_domain_values",
    "dq_standardized_domain",
    "dq_invalid_cost",
    "dq_missing_dates",
    "dq_inverted_interval",
    "dq_unknown_category",
    "dq_unsold_products",
    "dq_orphan_sales",
    "dq_orphan_erp_ids",
    "dq_unused_categories",
    "dq_invalid_int_dates",
    "dq_out_of_range",
    "dq_date_sequence",
    "dq_non_positive",
    "dq_sales_identity",
    "dq_repair_audit",
]

GOLD_CHECKS = ["dq_gender_sources", "dq_current_products", "dq_null_fact_keys", "dq_missing_dimension", "dq_duplicate_keys"]


def silver_quality_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every bronze and silver check with its row count; each check's rows are kept."""
    wh = _wh(spark, source_dir)
    run = {name: (lambda f=globals()[name]: f(spark, source_dir)) for name in SILVER_CHECKS}
    return checks.run_suite(spark, run, f"{wh.root}/checks/silver")


def gold_quality_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """The gold consistency and integrity checks with row counts, plus gold table counts."""
    wh = _wh(spark, source_dir)
    run = {name: (lambda f=globals()[name]: f(spark, source_dir)) for name in GOLD_CHECKS}
    tables = {"gold_dim_customers": wh.dim_customers, "gold_dim_products": wh.dim_products, "gold_fact_sales": wh.fact_sales}
    return checks.run_suite(spark, run, f"{wh.root}/checks/gold", tables)


# -- deliveries -------------------------------------------------------------

def _lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).source("extract_lines")


def bronze_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return deliveries.bronze_load(spark, _lines(spark, source_dir), scratch_path(spark, "bronze_load"))


def ingest_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    return deliveries.ingest_quarantine(spark, _lines(spark, source_dir), scratch_path(spark, "ingest_quarantine"))


def delivery_lateness(spark: SparkSession, source_dir: str) -> DataFrame:
    return deliveries.delivery_lateness(_lines(spark, source_dir))


def delivery_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return deliveries.delivery_reconciliation(_lines(spark, source_dir), wh.dim_products, wh.dim_customers)


def late_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return deliveries.late_sales_lines(parse_lines(_lines(spark, source_dir)))


def customer_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return deliveries.customer_upsert(
        spark, _lines(spark, source_dir), wh.silver("crm_cust_info"), scratch_path(spark, "customer_upsert")
    )


def demographics_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    merged = deliveries.demographics_upsert(
        spark, _lines(spark, source_dir), wh.silver("erp_cust_az12"), scratch_path(spark, "demographics_upsert"), DEFAULT_AS_OF
    )
    return merged.select("cid", "bdate", "gen")


def category_list_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return deliveries.category_list_merge(_lines(spark, source_dir), wh.bronze("erp_px_cat_g1v2"))


def product_version_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return deliveries.product_version_merge(
        spark, _lines(spark, source_dir), wh.bronze("crm_prd_info"), scratch_path(spark, "product_version_merge")
    )


def incremental_fact_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return deliveries.incremental_fact_refresh(
        spark,
        _lines(spark, source_dir),
        wh.fact_sales,
        wh.dim_products,
        wh.dim_customers,
        scratch_path(spark, "incremental_fact_refresh"),
    )


def customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return deliveries.customer_history(_wh(spark, source_dir).bronze("crm_cust_info"))


# -- layer loads ------------------------------------------------------------

def warehouse_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """A full refresh into a fresh warehouse folder; rows written per table."""
    return Warehouse(spark, source_dir, as_of=DEFAULT_AS_OF).refresh()


def warehouse_after_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bring a warehouse up to date with all delivered files; the sales it then holds."""
    wh = DeliveredWarehouse(spark, source_dir, as_of=DEFAULT_AS_OF)
    wh.refresh()
    return wh.sales_summary()


def warehouse_rerun_stability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two full refreshes into one folder; the stored rows per table after each."""
    return rerun_stability(spark, source_dir, scratch_path(spark, "rerun_stability"), DEFAULT_AS_OF)


def load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """The silver layer load of a fresh warehouse folder, timed per table with a TOTAL row."""
    return Warehouse(spark, source_dir, as_of=DEFAULT_AS_OF).load_silver()


# -- sketches and models ----------------------------------------------------

def heavy_hitter_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products that dominate order lines, from a one-pass mergeable summary of the bronze lines."""
    return heavy_hitters(_wh(spark, source_dir).bronze("crm_sales_details"), "sls_prd_key")


# -- customers' next steps, revenue levels and undeclared keys ---------------

def time_to_next_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.time_to_next_order(_wh(spark, source_dir).silver("crm_sales_details"), dt.date(2026, 6, 30))


def customer_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expectations as of 1 July 2025 for the year that follows."""
    return customers.customer_lifetime_value(_wh(spark, source_dir).silver("crm_sales_details"), dt.date(2025, 7, 1))


def buying_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return customers.buying_sequences(wh.silver("crm_sales_details"), wh.silver("crm_prd_info"))


def revenue_break_points(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return breaks.revenue_break_points(wh.fact_sales, wh.dim_products, dt.date(2019, 1, 1), dt.date(2026, 6, 30))


def raw_table_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return profiling.raw_table_keys({name: wh.source(name) for name in FEED_NAMES})
