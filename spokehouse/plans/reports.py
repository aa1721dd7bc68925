"""Customer and product reports: one row per buying customer or sold product.

Both aggregate the dated fact per surrogate key first (distinct counts
included) and only then look up the dimension, whose keys are unique.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.expressions import (
    complete_months,
    complete_years,
    first_match,
    full_name,
    ratio,
    scaled_quotient,
)
from spokehouse.operators.analytics import dated, with_distinct_counts
from spokehouse.plans.trends import customer_segment

CUSTOMER_REPORT_COLUMNS = [
    "customer_key",
    "customer_number",
    "full_name",
    "age",
    "age_group",
    "customer_segment",
    "last_order_date",
    "recency",
    "total_orders",
    "total_sales",
    "total_quantity",
    "total_products",
    "lifespan",
    "avg_order_value",
    "avg_monthly_spend",
]

PRODUCT_REPORT_COLUMNS = [
    "product_key",
    "product_name",
    "category",
    "subcategory",
    "cost",
    "last_sale_date",
    "recency_in_months",
    "product_segment",
    "lifespan",
    "total_orders",
    "total_sales",
    "total_quantity",
    "total_customers",
    "avg_selling_price",
    "avg_order_revenue",
    "avg_monthly_revenue",
]


def _per_order(total, orders):
    return F.when(orders == 0, F.lit(0).cast("decimal(20,4)")).otherwise(ratio(total, orders))


def _per_month(total, lifespan):
    return F.when(lifespan == 0, total.cast("decimal(20,4)")).otherwise(ratio(total, lifespan))


def age_group(age):
    """Under 20, 20-29, 30-39, 40-49, otherwise (NULL included) 50 and above."""
    return first_match(
        [(age < 20, "Under 20"), (age.between(20, 29), "20-29"), (age.between(30, 39), "30-39"), (age.between(40, 49), "40-49")],
        "50 and above",
    )


def report_customers(
    fact: DataFrame, customers: DataFrame, as_of: dt.date, months: int = 12, spend: int = 5000
) -> DataFrame:
    """One row per customer key with a dated sale (unmatched sales form the NULL key)."""
    per = with_distinct_counts(
        dated(fact),
        "customer_key",
        {
            "_first": F.min("order_date"),
            "last_order_date": F.max("order_date"),
            "total_sales": F.sum("sales_amount"),
            "total_quantity": F.sum("quantity"),
        },
        {"total_orders": "order_number", "total_products": "product_key"},
    )
    attrs = customers.select(
        F.col("customer_key").alias("_ck"), "customer_number", "first_name", "last_name", "birth_date"
    )
    rows = per.join(attrs, per["customer_key"] == attrs["_ck"], "left")
    today = F.lit(as_of)
    lifespan = complete_months("_first", "last_order_date")
    age = complete_years("birth_date", today)
    return rows.select(
        "customer_key",
        "customer_number",
        full_name("first_name", "last_name").alias("full_name"),
        age.alias("age"),
        age_group(age).alias("age_group"),
        customer_segment(lifespan, F.col("total_sales"), months, spend).alias("customer_segment"),
        "last_order_date",
        complete_months("last_order_date", today).alias("recency"),
        "total_orders",
        "total_sales",
        "total_quantity",
        "total_products",
        lifespan.alias("lifespan"),
        _per_order(F.col("total_sales"), F.col("total_orders")).alias("avg_order_value"),
        _per_month(F.col("total_sales"), lifespan).alias("avg_monthly_spend"),
    )


def report_products(
    fact: DataFrame, products: DataFrame, as_of: dt.date, high: int = 50_000, mid: int = -10_000
) -> DataFrame:
    """One row per product key with a dated sale (unmatched sales form the NULL key).

    The average selling price averages per-line prices taken to 6 places and
    rounds the mean to 1 place; both steps are exact decimal arithmetic.
    """
    line_price = scaled_quotient("sales_amount", "quantity", 6)
    unit = F.lit(1_000_000).cast("long")
    per = with_distinct_counts(
        dated(fact),
        "product_key",
        {
            "_first": F.min("order_date"),
            "last_sale_date": F.max("order_date"),
            "total_sales": F.sum("sales_amount"),
            "total_quantity": F.sum("quantity"),
            # whole units and millionths apart, so that neither sum outgrows a long
            "_price_units": F.sum(F.call_function("div", line_price, unit)),
            "_price_rest": F.sum(line_price % unit),
            "_price_n": F.count(line_price),
        },
        {"total_orders": "order_number", "total_customers": "customer_key"},
    )
    attrs = products.select(F.col("product_key").alias("_pk"), "product_name", "category", "subcategory", "cost")
    rows = per.join(attrs, per["product_key"] == attrs["_pk"], "left")
    today = F.lit(as_of)
    lifespan = complete_months("_first", "last_sale_date")
    total = F.col("total_sales")
    price_sum = F.col("_price_units").cast("decimal(20,0)") * 1_000_000 + F.col("_price_rest")
    segment = first_match([(total > high, "High Performer"), (total > mid, "Mid Range")], "Low Performer")
    return rows.select(
        "product_key",
        "product_name",
        "category",
        "subcategory",
        "cost",
        "last_sale_date",
        complete_months("last_sale_date", today).alias("recency_in_months"),
        segment.alias("product_segment"),
        lifespan.alias("lifespan"),
        "total_orders",
        "total_sales",
        "total_quantity",
        "total_customers",
        ratio(price_sum, F.col("_price_n") * F.lit(1_000_000), 1).alias("avg_selling_price"),
        _per_order(total, F.col("total_orders")).alias("avg_order_revenue"),
        _per_month(total, lifespan).alias("avg_monthly_revenue"),
    )
