"""Exploratory analytics over the gold star schema: dimensions, measures, magnitudes, rankings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.expressions import complete_months, complete_years, full_name, ratio
from spokehouse.operators.analytics import by_key_then_join, dated, top_n, with_share


# -- dimensions -------------------------------------------------------------

def list_countries(customers: DataFrame) -> DataFrame:
    """Distinct customer countries, NULL first."""
    return customers.select("country").distinct().orderBy(F.col("country").asc_nulls_first())


def list_categories(products: DataFrame) -> DataFrame:
    """Distinct categories of current products, NULL (unknown id) first."""
    return products.select("category").distinct().orderBy(F.col("category").asc_nulls_first())


def product_hierarchy(products: DataFrame) -> DataFrame:
    """Distinct category, subcategory and product name of current products."""
    cols = ["category", "subcategory", "product_name"]
    return products.select(*cols).distinct().orderBy(*[F.col(c).asc_nulls_first() for c in cols])


# -- dates ------------------------------------------------------------------

def order_date_span(fact: DataFrame) -> DataFrame:
    """First and last order date and the complete years and months between them."""
    span = dated(fact).agg(F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date"))
    return span.select(
        "first_order_date",
        "last_order_date",
        complete_years("first_order_date", "last_order_date").alias("years_of_sales"),
        complete_months("first_order_date", "last_order_date").alias("months_of_sales"),
    )


def _customers_at_birth_extreme(customers: DataFrame, as_of: dt.date, extreme) -> DataFrame:
    target = customers.agg(extreme("birth_date").alias("_bd"))
    hit = customers.join(F.broadcast(target), customers["birth_date"] == target["_bd"])
    return hit.select(
        "first_name", "last_name", "birth_date", complete_years("birth_date", F.lit(as_of)).alias("age")
    )


def youngest_customers(customers: DataFrame, as_of: dt.date) -> DataFrame:
    """Every dimension row with the latest birth date, with the age at ``as_of``."""
    return _customers_at_birth_extreme(customers, as_of, F.max)


def oldest_customers(customers: DataFrame, as_of: dt.date) -> DataFrame:
    """Every dimension row with the earliest birth date, with the age at ``as_of``."""
    return _customers_at_birth_extreme(customers, as_of, F.min)


# -- measures ---------------------------------------------------------------

def _kpi_parts(fact: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    f = fact.agg(
        F.sum("sales_amount").alias("total_sales"),
        F.sum("quantity").alias("total_items"),
        F.sum(F.col("price").cast("long")).alias("_price_sum"),
        F.count("price").alias("_price_n"),
        F.count("order_number").alias("no_orders"),
        F.count_distinct("customer_key").alias("_buyers"),
    )
    p = products.agg(F.count(F.lit(1)).alias("no_products"))
    c = customers.agg(F.count(F.lit(1)).alias("no_customers"))
    return f.crossJoin(p).crossJoin(c).withColumn("average_price", ratio("_price_sum", "_price_n"))


def core_kpis(fact: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """The headline measures in one row (``no_orders`` counts lines, not orders)."""
    return _kpi_parts(fact, products, customers).select(
        "total_sales", "total_items", "average_price", "no_orders", "no_products", "no_customers"
    )


def kpi_report(fact: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """The headline measures as one name and 4-place decimal value per row."""
    parts = _kpi_parts(fact, products, customers)
    names = [
        ("Total_sales", "total_sales"),
        ("Number_of_customers_in_sales", "_buyers"),
        ("Total_items", "total_items"),
        ("Average_price", "average_price"),
        ("Number_of_orders", "no_orders"),
        ("Number_of_products", "no_products"),
        ("Number_of_customers", "no_customers"),
    ]
    rows = F.array(
        *[
            F.struct(F.lit(label).alias("measure_name"), F.col(col).cast("decimal(24,4)").alias("measure_value"))
            for label, col in names
        ]
    )
    return parts.select(F.inline(rows))


# -- magnitudes -------------------------------------------------------------

def _count_by(df: DataFrame, col: str, out: str) -> DataFrame:
    return (
        df.groupBy(col)
        .agg(F.count(F.lit(1)).alias(out))
        .orderBy(F.col(out).desc(), F.col(col).asc_nulls_first())
    )


def customers_by_country(customers: DataFrame) -> DataFrame:
    """Dimension rows per country, NULL as one group, most first."""
    return _count_by(customers, "country", "number_of_customers")


def customers_by_gender(customers: DataFrame) -> DataFrame:
    """Dimension rows per gender, most first."""
    return _count_by(customers, "gender", "number_of_customers")


def products_by_category(products: DataFrame) -> DataFrame:
    """Current products per category, NULL as one group, most first."""
    return _count_by(products, "category", "number_of_products")


def avg_cost_by_category(products: DataFrame) -> DataFrame:
    """Mean cost of current products per category (4 places, exact)."""
    return (
        products.groupBy("category")
        .agg(ratio(F.sum(F.col("cost").cast("long")), F.count("cost")).alias("average_cost_by_category"))
        .orderBy(F.col("average_cost_by_category").desc(), F.col("category").asc_nulls_first())
    )


def revenue_by_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per category driven from the product dimension; unsold categories give NULL."""
    per_product = fact.filter(F.col("product_key").isNotNull()).groupBy("product_key").agg(
        F.sum("sales_amount").alias("_rev")
    )
    joined = products.select("product_key", "category").join(per_product, "product_key", "left")
    return (
        joined.groupBy("category")
        .agg(F.sum("_rev").alias("revenue_by_category"))
        .orderBy(F.col("revenue_by_category").desc_nulls_last(), F.col("category").asc_nulls_first())
    )


def _revenue_per_customer(fact: DataFrame, customers: DataFrame) -> DataFrame:
    rows = by_key_then_join(
        fact,
        "customer_key",
        [F.sum("sales_amount").alias("revenue_by_customer")],
        customers,
        ["customer_number", "first_name", "last_name"],
    )
    return rows.select(
        "customer_key",
        "customer_number",
        full_name("first_name", "last_name").alias("full_name"),
        "revenue_by_customer",
    )


def revenue_by_customer(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue per customer key; unmatched sales form one NULL-key group."""
    return _revenue_per_customer(fact, customers).orderBy(
        F.col("revenue_by_customer").desc_nulls_last(), F.col("customer_key").asc_nulls_first()
    )


def items_share_by_country(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Units sold per customer country and each country's share of all units."""
    per_key = by_key_then_join(fact, "customer_key", [F.sum("quantity").alias("_items")], customers, ["country"])
    per_country = per_key.groupBy("country").agg(F.sum("_items").alias("items_per_country"))
    return with_share(per_country, "items_per_country", "percentage_of_distribution").orderBy(
        F.col("items_per_country").desc_nulls_last(), F.col("country").asc_nulls_first()
    )


# -- rankings ---------------------------------------------------------------

def _revenue_per_product_name(fact: DataFrame, products: DataFrame) -> DataFrame:
    per_key = by_key_then_join(fact, "product_key", [F.sum("sales_amount").alias("_rev")], products, ["product_name"])
    return per_key.groupBy("product_name").agg(F.sum("_rev").alias("revenue_by_product"))


def top_products(fact: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` product names with the highest revenue (grouped by name, not key)."""
    return top_n(
        _revenue_per_product_name(fact, products),
        [F.col("revenue_by_product").desc_nulls_last(), F.col("product_name").asc_nulls_first()],
        n,
    )


def bottom_products(fact: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` sold product names with the lowest revenue, a NULL revenue first."""
    return top_n(
        _revenue_per_product_name(fact, products),
        [F.col("revenue_by_product").asc_nulls_first(), F.col("product_name").asc_nulls_first()],
        n,
    )


def top_customers(fact: DataFrame, customers: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest revenue, numbered 1 to n."""
    ranked = top_n(
        _revenue_per_customer(fact, customers),
        [F.col("revenue_by_customer").desc_nulls_last(), F.col("customer_key").asc_nulls_first()],
        n,
        "rank_customers",
    )
    return ranked.select("customer_key", "full_name", "revenue_by_customer", "rank_customers")


def least_active_customers(fact: DataFrame, customers: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` buying customers with the fewest order lines, numbered 1 to n."""
    per_key = by_key_then_join(
        fact, "customer_key", [F.count(F.lit(1)).alias("_lines")], customers, ["first_name", "last_name"]
    ).withColumn("full_name", full_name("first_name", "last_name"))
    ranked = top_n(
        per_key, [F.col("_lines").asc(), F.col("customer_key").asc_nulls_first()], n, "rank_customers"
    )
    return ranked.select("customer_key", "full_name", "rank_customers")
