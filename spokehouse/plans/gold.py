"""Gold layer: the customer and product dimensions and the sales fact (a star schema)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.operators.keys import current_rows, key_lookup, prefer_source, surrogate_key

DIM_CUSTOMER_COLUMNS = [
    "customer_key",
    "customer_id",
    "customer_number",
    "first_name",
    "last_name",
    "country",
    "marital_status",
    "gender",
    "birth_date",
    "create_date",
]

DIM_PRODUCT_COLUMNS = [
    "product_key",
    "product_id",
    "product_number",
    "product_name",
    "category_id",
    "category",
    "subcategory",
    "maintenance",
    "cost",
    "product_line",
    "start_date",
]

FACT_COLUMNS = [
    "order_number",
    "product_key",
    "customer_key",
    "order_date",
    "shipping_date",
    "due_date",
    "sales_amount",
    "quantity",
    "price",
]


def customer_rows(
    customers: DataFrame, demographics: DataFrame, locations: DataFrame, dates: dict[str, str] | None = None
) -> DataFrame:
    """Silver customers enriched with ERP birth date, gender and country, before keying.

    Both ERP tables join on the customer number, so the second join reuses the
    first one's partitioning. Every match pair gives a row, so repeated ERP
    rows multiply a customer, as in the source systems. ``dates`` maps the columns that
    date a customer row to their dimension names.
    """
    dates = dates or {"cst_create_date": "create_date"}
    d = demographics.select(F.col("cid").alias("_d_cid"), "bdate", "gen")
    loc = locations.select(F.col("cid").alias("_l_cid"), "cntry")
    joined = (
        customers.join(d, customers["cst_key"] == d["_d_cid"], "left")
        .join(loc, customers["cst_key"] == loc["_l_cid"], "left")
    )
    return joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        prefer_source("cst_gndr", "gen").alias("gender"),
        F.col("bdate").alias("birth_date"),
        *[F.col(source).alias(name) for source, name in dates.items()],
    )


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customer dimension keyed 1 to N by customer id."""
    rows = customer_rows(customers, demographics, locations)
    keyed = surrogate_key(rows, [F.col("customer_id").asc_nulls_first(), F.col("customer_number").asc_nulls_first()], "customer_key")
    return keyed.select(*DIM_CUSTOMER_COLUMNS)


def customer_dimension_history(history: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customer dimension with a keyed row for every validity interval of a customer.

    A sale belongs to the row of its customer whose interval holds the order date. The ERP
    attributes have no history and apply to all versions.
    """
    validity = {name: name for name in ("valid_from", "valid_to", "is_current")}
    rows = customer_rows(history, demographics, locations, validity)
    keyed = surrogate_key(rows, [F.col("customer_id").asc(), F.col("valid_from").asc()], "customer_key")
    return keyed.select(*DIM_CUSTOMER_COLUMNS[:-1], *validity)


def product_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current silver product versions with their category attributes, before keying.

    The category list is a small reference table; the planner broadcasts it
    when its measured size is under the broadcast threshold and falls back to
    a shuffle join otherwise.
    """
    cats = categories.select(F.col("id").alias("_cat_id"), "cat", "subcat", "maintenance")
    current = current_rows(products, "prd_end_dt")
    joined = current.join(cats, current["cat_id"] == cats["_cat_id"], "left")
    return joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        "maintenance",
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product dimension of current versions, keyed by start date then product number."""
    rows = product_rows(products, categories)
    keyed = surrogate_key(
        rows,
        [F.col("start_date").asc_nulls_first(), F.col("product_number").asc_nulls_first(), F.col("product_id").asc()],
        "product_key",
    )
    return keyed.select(*DIM_PRODUCT_COLUMNS)


def fact_sales(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Cleaned order lines with natural keys swapped for surrogate keys.

    Unmatched lines keep NULL keys. A customer with k dimension rows yields k
    fact rows per line. One product carries a large share of all lines; adaptive
    execution splits the hot keys of both lookups over tasks.
    """
    prod = key_lookup(products.select(F.col("product_number").alias("_p_number"), "product_key"))
    cust = key_lookup(customers.select(F.col("customer_id").alias("_c_id"), "customer_key"))
    keyed = sales.join(prod, F.col("sls_prd_key") == F.col("_p_number"), "left").join(cust, F.col("sls_cust_id") == F.col("_c_id"), "left")
    return keyed.select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key",
        "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
    )
