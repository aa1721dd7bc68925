"""Trend, cumulative, segmentation and cohort analyses over the gold star schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.expressions import (
    as_scaled_integer,
    calendar_month_offset,
    complete_months,
    first_match,
    month_bucket,
    percent,
    ratio,
    year_bucket,
)
from spokehouse.operators.analytics import dated, with_share


# -- change over time -------------------------------------------------------

def sales_by_year(fact: DataFrame) -> DataFrame:
    """Dated sales per calendar year."""
    return (
        dated(fact)
        .groupBy(F.year("order_date").alias("order_year"))
        .agg(F.sum("sales_amount").alias("total_sales_per_year"))
        .orderBy("order_year")
    )


def customers_by_year(fact: DataFrame) -> DataFrame:
    """Distinct buying customer keys per calendar year."""
    return (
        dated(fact)
        .groupBy(F.year("order_date").alias("order_year"))
        .agg(F.count_distinct("customer_key").alias("customers_per_year"))
        .orderBy("order_year")
    )


def sales_by_month(fact: DataFrame) -> DataFrame:
    """Dated sales per month of the year, pooling years (seasonality)."""
    return (
        dated(fact)
        .groupBy(F.month("order_date").alias("order_month"))
        .agg(F.sum("sales_amount").alias("total_sales_per_month"))
        .orderBy("order_month")
    )


def customers_by_month(fact: DataFrame) -> DataFrame:
    """Distinct buying customer keys per month of the year, pooling years."""
    return (
        dated(fact)
        .groupBy(F.month("order_date").alias("order_month"))
        .agg(F.count_distinct("customer_key").alias("customers_per_month"))
        .orderBy("order_month")
    )


def approx_buyers_by_month(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct buying customers per calendar month, estimated with HyperLogLog++.

    The sketches are merged map-side, so the shuffle carries one small
    register array per month and partition instead of every customer key.
    """
    return (
        dated(fact)
        .groupBy(F.trunc("order_date", "month").alias("month_start"))
        .agg(F.approx_count_distinct("customer_key", rsd).cast("long").alias("est_customers"))
        .orderBy("month_start")
    )


# -- cumulative -------------------------------------------------------------

def _period_sales(fact: DataFrame, bucket) -> DataFrame:
    return dated(fact).groupBy(bucket).agg(
        F.sum("sales_amount").alias("_total"),
        F.count("sales_amount").alias("_n"),
    )


def _cumulate(per: DataFrame, bucket: str, partition: Sequence[str], total: str, avg: str) -> DataFrame:
    w = Window.partitionBy(*partition).orderBy(bucket).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_avg = per.withColumn(avg, ratio("_total", "_n")).withColumn(total, F.col("_total"))
    scaled_avg = as_scaled_integer(avg, 4)
    return with_avg.withColumns(
        {
            "running_total_sales": F.sum(total).over(w),
            "moving_average_sales": ratio(
                F.sum(scaled_avg).over(w), F.count(avg).over(w) * F.lit(10_000), 8, 24
            ),
        }
    )


def cumulative_yearly(fact: DataFrame) -> DataFrame:
    """Yearly sales, their running total and the running mean of yearly average line values.

    The window runs over one row per year, so its single partition stays tiny.
    """
    per = _period_sales(fact, year_bucket("order_date").alias("year_bucket"))
    out = _cumulate(per, "year_bucket", [], "total_sales_per_year", "avg_sales_per_year")
    return out.select(
        "year_bucket", "total_sales_per_year", "avg_sales_per_year", "running_total_sales", "moving_average_sales"
    ).orderBy("year_bucket")


def cumulative_monthly(fact: DataFrame) -> DataFrame:
    """Monthly sales with a running total and running mean that restart each year."""
    per = _period_sales(fact, month_bucket("order_date").alias("month_bucket")).withColumn(
        "_year", F.substring("month_bucket", 1, 4)
    )
    out = _cumulate(per, "month_bucket", ["_year"], "total_sales_per_month", "avg_sales_per_month")
    return out.select(
        "month_bucket", "total_sales_per_month", "avg_sales_per_month", "running_total_sales", "moving_average_sales"
    ).orderBy("month_bucket")


# -- performance ------------------------------------------------------------

def product_performance(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Each product's yearly sales against its own mean year and its previous year with sales."""
    per = (
        dated(fact)
        .groupBy("product_key", year_bucket("order_date").alias("year_bucket"))
        .agg(F.sum("sales_amount").alias("total_sales_per_product_per_year"))
    )
    names = products.select(F.col("product_key").alias("_pk"), "product_name")
    per = per.join(names, per["product_key"] == names["_pk"], "left").drop("_pk")
    whole = Window.partitionBy("product_key")
    ordered = Window.partitionBy("product_key").orderBy("year_bucket")
    total = F.col("total_sales_per_product_per_year")
    out = per.withColumns(
        {
            "avg_sales": ratio(F.sum(total).over(whole), F.count(total).over(whole)),
            "py_sales": F.lag(total).over(ordered),
        }
    )
    out = out.withColumns(
        {
            "avg_comparision": (total.cast("decimal(20,4)") - F.col("avg_sales")).cast("decimal(21,4)"),
            "py_comparision": total - F.col("py_sales"),
        }
    )
    return out.select(
        "year_bucket",
        "product_key",
        "product_name",
        "total_sales_per_product_per_year",
        "avg_sales",
        "avg_comparision",
        first_match(
            [(F.col("avg_comparision") > 0, "Above_average"), (F.col("avg_comparision") < 0, "Below_average")],
            "No change",
        ).alias("average_change"),
        "py_sales",
        "py_comparision",
        first_match(
            [(F.col("py_comparision") > 0, "Increase"), (F.col("py_comparision") < 0, "Decrease")], "No change"
        ).alias("py_change"),
    ).orderBy(F.col("product_key").asc_nulls_first(), "year_bucket")


def category_contribution(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Each category's share of all sales (undated lines included), as ``12.3456%`` text."""
    per_key = fact.groupBy("product_key").agg(F.sum("sales_amount").alias("_rev"))
    cats = products.select(F.col("product_key").alias("_pk"), "category")
    per_cat = (
        per_key.join(cats, per_key["product_key"] == cats["_pk"], "left")
        .groupBy("category")
        .agg(F.sum("_rev").alias("total_sales_per_category"))
    )
    shared = with_share(per_cat, "total_sales_per_category", "_share")
    return shared.orderBy(F.col("_share").desc_nulls_last(), F.col("category").asc_nulls_first()).select(
        "category",
        "total_sales_per_category",
        F.concat(F.col("_share").cast("string"), F.lit("%")).alias("category_percentage"),
    )


def category_yoy_growth(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Yearly sales per category against the same category's previous calendar year."""
    per_key = dated(fact).groupBy("product_key", F.year("order_date").alias("order_year")).agg(
        F.sum("sales_amount").alias("_rev")
    )
    cats = products.select(F.col("product_key").alias("_pk"), "category")
    per_cat = (
        per_key.join(cats, per_key["product_key"] == cats["_pk"], "left")
        .groupBy("category", "order_year")
        .agg(F.sum("_rev").alias("total_sales"))
    )
    w = Window.partitionBy("category").orderBy("order_year")
    prev = F.when(F.lag("order_year").over(w) == F.col("order_year") - 1, F.lag("total_sales").over(w))
    out = per_cat.withColumn("prev_year_sales", prev)
    growth = ratio(
        (F.col("total_sales") - F.col("prev_year_sales")).cast("decimal(38,0)") * F.lit(100),
        "prev_year_sales",
        4,
        24,
    )
    return out.withColumn("growth_pct", growth).select(
        "category", "order_year", "total_sales", "prev_year_sales", "growth_pct"
    ).orderBy(F.col("category").asc_nulls_first(), "order_year")


# -- segmentation -----------------------------------------------------------

def cost_segments(products: DataFrame) -> DataFrame:
    """Current products per cost band; NULL cost falls in the top band."""
    cost = F.col("cost")
    band = first_match(
        [(cost < 100, "Below 100"), (cost.between(100, 500), "100-500"), (cost.between(500, 1000), "500-1000")],
        "Above 1000",
    )
    return (
        products.groupBy(band.alias("cost_range"))
        .agg(F.count(F.lit(1)).alias("number_of_products"))
        .orderBy(F.col("number_of_products").desc(), "cost_range")
    )


def customer_segment(lifespan, total, months: int = 12, spend: int = 5000):
    """New below ``months`` of lifespan; otherwise VIP above ``spend``, Regular at or below it.

    A NULL total with a long enough lifespan gives a NULL segment.
    """
    return F.when(lifespan < months, "New").when(total > spend, "VIP").when(total <= spend, "Regular")


def customer_lifetimes(fact: DataFrame) -> DataFrame:
    """Per customer key (NULL one group): first and last dated order, spend and lifespan."""
    per = dated(fact).groupBy("customer_key").agg(
        F.min("order_date").alias("_first"),
        F.max("order_date").alias("_last"),
        F.sum("sales_amount").alias("_spend"),
    )
    return per.withColumn("_lifespan", complete_months("_first", "_last"))


def customer_segments(fact: DataFrame, months: int = 12, spend: int = 5000) -> DataFrame:
    """Customers per segment; the NULL segment is listed with a count of 0."""
    per = customer_lifetimes(fact).withColumn(
        "customer_category", customer_segment(F.col("_lifespan"), F.col("_spend"), months, spend)
    )
    return (
        per.groupBy("customer_category")
        .agg(F.count("customer_category").alias("number_of_customers"))
        .orderBy(F.col("number_of_customers").desc(), F.col("customer_category").asc_nulls_first())
    )


# -- cohorts, cubes, orders -------------------------------------------------

def cohort_retention(fact: DataFrame) -> DataFrame:
    """Customers by month of first order, and how many order again in each later month.

    Activity is first reduced to distinct (customer, month) pairs, so the
    per-customer window afterwards sees at most one row per month of history
    and a customer with many lines cannot skew it.
    """
    active = (
        dated(fact)
        .filter(F.col("customer_key").isNotNull())
        .select("customer_key", F.trunc("order_date", "month").alias("_month"))
        .distinct()
    )
    with_cohort = active.withColumn("cohort_month", F.min("_month").over(Window.partitionBy("customer_key")))
    counts = with_cohort.groupBy(
        "cohort_month", calendar_month_offset("cohort_month", "_month").alias("month_offset")
    ).agg(F.count(F.lit(1)).alias("active_customers"))
    sizes = counts.filter(F.col("month_offset") == 0).select("cohort_month", F.col("active_customers").alias("cohort_size"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "month_offset", "active_customers", "cohort_size"
    ).orderBy("cohort_month", "month_offset")


def sales_cube(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Sales by country, category and year with every subtotal (a data cube).

    ``level_mask`` has bit 4 for country, 2 for category and 1 for year when
    that column is rolled up. The fact is reduced per customer, product and
    year before the dimension lookups and the cube's expansion.
    """
    base = dated(fact).groupBy("customer_key", "product_key", F.year("order_date").alias("order_year")).agg(
        F.sum("sales_amount").alias("_s"), F.sum("quantity").alias("_q"), F.count(F.lit(1)).alias("_n")
    )
    cust = customers.select(F.col("customer_key").alias("_ck"), "country")
    prod = products.select(F.col("product_key").alias("_pk"), "category")
    rows = base.join(cust, base["customer_key"] == cust["_ck"], "left").join(
        prod, base["product_key"] == prod["_pk"], "left"
    )
    return (
        rows.cube("country", "category", "order_year")
        .agg(
            F.grouping_id().cast("int").alias("level_mask"),
            F.sum("_s").alias("total_sales"),
            F.sum("_q").alias("total_quantity"),
            F.sum("_n").alias("line_count"),
        )
        .select("level_mask", "country", "category", "order_year", "total_sales", "total_quantity", "line_count")
        .orderBy("level_mask", F.col("country").asc_nulls_first(), F.col("category").asc_nulls_first(), "order_year")
    )


def shipping_lead_times(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Order-to-ship days per category and year, with late and early shipments."""
    shipped = fact.filter(F.col("order_date").isNotNull() & F.col("shipping_date").isNotNull())
    days = F.datediff("shipping_date", "order_date")
    base = shipped.groupBy("product_key", F.year("order_date").alias("order_year")).agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum(days.cast("long")).alias("_days"),
        F.max(days).alias("_max"),
        F.count(F.when(F.col("due_date") < F.col("shipping_date"), 1)).alias("_late"),
        F.count(F.when(F.col("shipping_date") < F.col("order_date"), 1)).alias("_early"),
    )
    prod = products.select(F.col("product_key").alias("_pk"), "category")
    per = (
        base.join(prod, base["product_key"] == prod["_pk"], "left")
        .groupBy("category", "order_year")
        .agg(
            F.sum("_lines").alias("lines"),
            F.sum("_days").alias("_days"),
            F.max("_max").alias("max_ship_days"),
            F.sum("_late").alias("late_lines"),
            F.sum("_early").alias("early_ship_lines"),
        )
    )
    return per.select(
        "category",
        "order_year",
        "lines",
        ratio("_days", "lines").alias("avg_ship_days"),
        "max_ship_days",
        "late_lines",
        "early_ship_lines",
    ).orderBy(F.col("category").asc_nulls_first(), "order_year")


def order_headers(fact: DataFrame) -> DataFrame:
    """One row per order number with its line count, totals, dates and distinct parties.

    An order has few lines, so they are brought together first and counted where they are:
    no task gathers the orders of a whole file, and lines move once.
    """
    different = lambda key: F.size(F.collect_set(key)).cast("long")
    return fact.repartition("order_number").groupBy("order_number").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("sales_amount").alias("total_sales"),
        F.sum("quantity").alias("total_quantity"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        different("customer_key").alias("distinct_customers"),
        different("product_key").alias("distinct_products"),
    )


def order_value_quantiles(silver_sales: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 95th percentile of order value per year.

    Orders are summed per order number, then each year's values feed a
    mergeable quantile summary (``percentile_approx``), so no year's values are
    ever gathered in one place. With ``accuracy`` 10,000 the rank error is at
    most 0.01% of the year's order count.
    """
    orders = (
        silver_sales.filter(F.col("sls_order_dt").isNotNull())
        .groupBy("sls_ord_num")
        .agg(F.sum("sls_sales").alias("_value"), F.min("sls_order_dt").alias("_first"))
        .filter(F.col("_value").isNotNull())
    )
    q = F.percentile_approx("_value", [0.25, 0.5, 0.75, 0.95], accuracy)
    per = orders.groupBy(F.year("_first").alias("order_year")).agg(
        F.count(F.lit(1)).alias("orders"), q.alias("_q")
    )
    return per.select(
        "order_year",
        "orders",
        *[F.col("_q")[i].cast("long").alias(name) for i, name in enumerate(["p25", "p50", "p75", "p95"])],
    ).orderBy("order_year")


__all__ = [
    "approx_buyers_by_month",
    "category_contribution",
    "category_yoy_growth",
    "cohort_retention",
    "cost_segments",
    "cumulative_monthly",
    "cumulative_yearly",
    "customer_lifetimes",
    "customer_segment",
    "customer_segments",
    "customers_by_month",
    "customers_by_year",
    "order_headers",
    "order_value_quantiles",
    "percent",
    "product_performance",
    "sales_by_month",
    "sales_by_year",
    "sales_cube",
    "shipping_lead_times",
]
