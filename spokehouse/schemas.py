"""Declared schemas of the bronze feeds.

A feed's columns are listed in the order the source system writes them to
its CSV extract, which is also the bronze table's column order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Feed:
    name: str
    columns: tuple[tuple[str, str], ...]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, _TYPES[t](), True) for c, t in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def bronze_table(self) -> str:
        return f"bronze_{self.name}"

    @property
    def silver_table(self) -> str:
        return f"silver_{self.name}"


_TYPES = {
    "bigint": T.LongType,
    "int": T.IntegerType,
    "string": T.StringType,
    "date": T.DateType,
}

CUSTOMERS = Feed(
    "crm_cust_info",
    (
        ("cst_id", "bigint"),
        ("cst_key", "string"),
        ("cst_firstname", "string"),
        ("cst_lastname", "string"),
        ("cst_marital_status", "string"),
        ("cst_gndr", "string"),
        ("cst_create_date", "date"),
    ),
)

PRODUCTS = Feed(
    "crm_prd_info",
    (
        ("prd_id", "bigint"),
        ("prd_key", "string"),
        ("prd_nm", "string"),
        ("prd_cost", "int"),
        ("prd_line", "string"),
        ("prd_start_dt", "date"),
        ("prd_end_dt", "date"),
    ),
)

SALES = Feed(
    "crm_sales_details",
    (
        ("sls_ord_num", "string"),
        ("sls_prd_key", "string"),
        ("sls_cust_id", "bigint"),
        ("sls_order_dt", "int"),
        ("sls_ship_dt", "int"),
        ("sls_due_dt", "int"),
        ("sls_sales", "int"),
        ("sls_quantity", "int"),
        ("sls_price", "int"),
    ),
)

DEMOGRAPHICS = Feed("erp_cust_az12", (("cid", "string"), ("bdate", "date"), ("gen", "string")))

LOCATIONS = Feed("erp_loc_a101", (("cid", "string"), ("cntry", "string")))

CATEGORIES = Feed(
    "erp_px_cat_g1v2",
    (("id", "string"), ("cat", "string"), ("subcat", "string"), ("maintenance", "string")),
)

FEEDS: dict[str, Feed] = {f.name: f for f in (CUSTOMERS, PRODUCTS, SALES, DEMOGRAPHICS, LOCATIONS, CATEGORIES)}

# Raw delivered CSV lines, one row per line of a received file.
DELIVERED_LINES = T.StructType(
    [
        T.StructField("feed", T.StringType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("received_at", T.TimestampNTZType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)
