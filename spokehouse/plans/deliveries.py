"""Daily deliveries: load delivered CSV files into bronze, monitor them, and merge them onward.

Deliveries arrive as raw lines (see :mod:`spokehouse.sources.deliveries`).
The batch loader parses each counted file once, writes the six typed bronze
tables and a quarantine table of rejected lines, and reports per-feed counts.
The merge jobs apply delivered rows to the cleaned tables in place, record
the delivered files they have processed, and skip them on the next run.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokehouse import schemas
from spokehouse.functions.expressions import int_to_date
from spokehouse.operators.cleanse import keep_latest, valid_ids
from spokehouse.operators.io import audited_load, full_refresh, stamp_load_time
from spokehouse.operators.snapshots import SnapshotTable
from spokehouse.plans import gold, silver
from spokehouse.sources.csv_folder import read_csv_folder
from spokehouse.sources.deliveries import (
    business_day,
    file_counts,
    load_counts,
    parse_lines,
    rejected_lines,
    typed_rows,
)


# -- batch load into bronze -------------------------------------------------

class DeliveryLoad:
    """Parse delivered lines once and write bronze tables and the quarantine under ``root``."""

    def __init__(self, spark: SparkSession, lines: DataFrame, root: str) -> None:
        self.spark = spark
        self.lines = lines
        self.root = root.rstrip("/")
        self._parsed: DataFrame | None = None

    @property
    def parsed(self) -> DataFrame:
        """Classified data lines, written once for all feeds, in the order in which they come, so that no task sorts its lines."""
        if self._parsed is None:
            path = f"{self.root}/_parsed"
            parse_lines(self.lines).write.mode("overwrite").parquet(path)
            self._parsed = self.spark.read.parquet(path)
        return self._parsed

    def bronze_path(self, feed: str) -> str:
        return f"{self.root}/bronze_{feed}"

    def quarantine_path(self) -> str:
        return f"{self.root}/quarantine"

    def run(self) -> DataFrame:
        """Write the six bronze tables and the quarantine; return the load audit."""
        parsed = self.parsed
        steps = [
            (f"bronze_{name}", lambda feed=feed: full_refresh(typed_rows(parsed, feed), self.bronze_path(feed.name)))
            for name, feed in schemas.FEEDS.items()
        ]
        steps.append(("quarantine", lambda: full_refresh(rejected_lines(parsed), self.quarantine_path())))
        return audited_load(self.spark, groups=[steps])

    def counts(self) -> DataFrame:
        """Per feed: counted files, data lines, loaded and rejected lines."""
        return load_counts(self.lines, self.parsed)

    def bronze(self, feed: str) -> DataFrame:
        return self.spark.read.parquet(self.bronze_path(feed))

    def quarantine(self) -> DataFrame:
        return self.spark.read.parquet(self.quarantine_path())


def bronze_load(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Load every delivered file into the typed bronze tables; return per-feed counts."""
    load = DeliveryLoad(spark, lines, root)
    audit = load.run()
    full_refresh(audit, f"{root}/_audit")
    return load.counts()


def csv_folder_load(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Load a folder of CSV extract files into the typed bronze tables; return counts per file.

    ``null_values`` counts the NULLs over all columns of a file's loaded rows.
    """
    load = DeliveryLoad(spark, read_csv_folder(spark, folder), root)
    full_refresh(load.run(), f"{root}/_audit")
    nulls = [
        typed_rows(load.parsed, feed, keep=("file_name",)).select(
            "file_name", sum(F.col(c).isNull().cast("long") for c in feed.column_names).alias("_nulls")
        )
        for feed in schemas.FEEDS.values()
    ]
    per_file = reduce(DataFrame.unionByName, nulls).groupBy("file_name").agg(F.sum("_nulls").alias("null_values"))
    counts = file_counts(load.lines, load.parsed).join(per_file, "file_name", "left").na.fill(0, ["null_values"])
    return counts.select("file_name", "feed", "data_lines", "rows_loaded", "rows_rejected", "null_values")


def ingest_quarantine(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Every rejected data line with its reason, as written to the quarantine table."""
    load = DeliveryLoad(spark, lines, root)
    full_refresh(rejected_lines(load.parsed), load.quarantine_path())
    return load.quarantine().select("feed", "file_name", "received_at", "line_no", "line", "reason")


# -- monitoring -------------------------------------------------------------

def delivery_lateness(lines: DataFrame) -> DataFrame:
    """Files, receipts, data lines and arrival delay per feed and business day.

    Work is reduced per receipt and then per file before the per-day
    aggregate, so the shuffles carry a few rows per file, not per line.
    """
    per_receipt = lines.groupBy("feed", "file_name", "received_at").agg(
        F.count(F.when(F.col("line_no") > 1, 1)).alias("_data_lines")
    )
    per_file = per_receipt.groupBy("feed", "file_name").agg(
        F.min("received_at").alias("_first"),
        F.max("received_at").alias("_last"),
        F.count(F.lit(1)).alias("_receipts"),
        F.min_by("_data_lines", "received_at").alias("_data_lines"),
    )
    day = business_day(F.col("file_name"))
    end_of_day = F.date_add(day, 1).cast("timestamp_ntz")
    delay_sec = F.timestamp_diff("SECOND", end_of_day, F.col("_first"))
    per_file = per_file.withColumns(
        {"business_day": day, "_delay_hours": F.floor(delay_sec / F.lit(3600)).cast("long")}
    )
    return (
        per_file.groupBy("feed", "business_day")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.sum("_receipts").alias("receipts"),
            F.sum("_data_lines").alias("data_lines"),
            F.min("_first").alias("first_received_at"),
            F.max("_last").alias("last_received_at"),
            F.max("_delay_hours").alias("max_delay_hours"),
            F.count(F.when(F.col("_receipts") > 1, 1)).alias("redelivered_files"),
        )
        .withColumns({c: F.col(c).cast("long") for c in ("files", "receipts", "data_lines", "redelivered_files")})
        .orderBy("feed", "business_day")
    )


def delivered_sales(parsed: DataFrame) -> DataFrame:
    """Loaded sales lines with their file name and line number."""
    return typed_rows(parsed, schemas.SALES, keep=("file_name", "line_no"))


def late_sales_lines(parsed: DataFrame, lag_days: int = 7) -> DataFrame:
    """Per business day: delivered sales lines, those dated more than ``lag_days`` before it,
    and the largest gap in days."""
    rows = delivered_sales(parsed).withColumns(
        {"business_day": business_day(F.col("file_name")), "_order": int_to_date("sls_order_dt")}
    ).filter(F.col("_order").isNotNull())
    lag = F.datediff("business_day", "_order")
    return (
        rows.groupBy("business_day")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(lag > lag_days, 1)).alias("late_lines"),
            F.max(lag).alias("max_lag_days"),
        )
        .orderBy("business_day")
    )


def delivery_reconciliation(lines: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Per delivered sales file, the loaded lines against what they give in the sales fact.

    A line gives one fact row for each pair of dimension rows that match it, and one if none
    does. The dimensions are counted per key first, so no line is multiplied to find that out.
    """
    sales_lines = lines.filter(F.col("feed") == schemas.SALES.name)
    parsed = parse_lines(sales_lines)
    rows = typed_rows(parsed, schemas.SALES, keep=("file_name",))
    cleaned = silver.clean_sales_values(rows, keep=("file_name",)).select(
        "file_name", "sls_prd_key", "sls_cust_id", "sls_sales"
    )
    per_product = products.groupBy(F.col("product_number").alias("_number")).agg(F.count(F.lit(1)).alias("_products"))
    per_customer = customers.groupBy(F.col("customer_id").alias("_id")).agg(F.count(F.lit(1)).alias("_customers"))
    keyed = cleaned.join(per_product, F.col("sls_prd_key") == F.col("_number"), "left").join(
        per_customer, F.col("sls_cust_id") == F.col("_id"), "left"
    )
    fact_rows = F.coalesce("_products", F.lit(1)) * F.coalesce("_customers", F.lit(1))
    reached = keyed.groupBy("file_name").agg(
        F.count(F.when(F.col("_products").isNull(), 1)).alias("unknown_product"),
        F.count(F.when(F.col("_customers").isNull(), 1)).alias("unknown_customer"),
        F.count(F.col("_products") + F.col("_customers")).alias("matched_lines"),
        F.sum(fact_rows).alias("fact_rows"),
        F.sum("sls_sales").alias("cleaned_sales"),
        F.sum(F.col("sls_sales") * fact_rows).alias("fact_sales"),
    )
    counted = ["unknown_product", "unknown_customer", "matched_lines", "fact_rows"]
    return (
        file_counts(sales_lines, parsed)
        .drop("feed")
        .join(reached, "file_name", "left")
        .na.fill(0, counted)
        .orderBy("file_name")
    )


# -- merges into cleaned tables ---------------------------------------------

def _pending(lines: DataFrame, feed: schemas.Feed, table: SnapshotTable) -> DataFrame:
    """Parsed lines of the feed's files that the table has not processed yet, written once for all uses."""
    parsed = parse_lines(lines.filter(F.col("feed") == feed.name), {feed.name: feed})
    return table.stage("delivered", parsed.join(table.processed_files(), "file_name", "left_anti"))


RECEIPT_ORDER = ("received_at", "line_no")


def _latest_delivered(rows: DataFrame, key: str, order_by: tuple[str, ...] = RECEIPT_ORDER) -> DataFrame:
    """Per key, the row delivered last: by default the latest receipt, then the highest line number.

    A ``max_by`` aggregate is merged map-side, so a key delivered many times
    costs one partial row per partition rather than a window over all its rows.
    """
    cols = [c for c in rows.columns if c != key]
    order = F.struct(*order_by)
    latest = rows.groupBy(key).agg(F.max_by(F.struct(*cols), order).alias("_row"))
    return latest.select(key, *[F.col(f"_row.{c}").alias(c) for c in cols])


def customer_upsert(
    spark: SparkSession, lines: DataFrame, base: DataFrame, root: str, merge_time: dt.datetime | None = None
) -> DataFrame:
    """Merge delivered customer records into the silver customer table in place.

    Only ids present in the delivery are touched: their current rows and the
    delivered rows are ranked together and the rows at the latest create date
    survive (ties kept). Arrival order does not matter, only create dates.
    """
    table = SnapshotTable(spark, root)
    if table.version() is None:
        table.commit(base)
    parsed = _pending(lines, schemas.CUSTOMERS, table)
    delivered = typed_rows(parsed, schemas.CUSTOMERS)
    cleaned = stamp_load_time(silver.clean_customer_values(valid_ids(delivered, "cst_id")), merge_time)
    current = table.read()
    touched = cleaned.select("cst_id").distinct()
    candidates = current.join(touched, "cst_id", "left_semi").unionByName(cleaned)
    merged = keep_latest(candidates, "cst_id", "cst_create_date")
    table.commit(current.join(touched, "cst_id", "left_anti").unionByName(merged), parsed.select("file_name"))
    return table.read()


def demographics_upsert(
    spark: SparkSession,
    lines: DataFrame,
    base: DataFrame,
    root: str,
    as_of: dt.date,
    merge_time: dt.datetime | None = None,
) -> DataFrame:
    """Replace all rows of each delivered customer id with its latest delivered row."""
    table = SnapshotTable(spark, root)
    if table.version() is None:
        table.commit(base)
    parsed = _pending(lines, schemas.DEMOGRAPHICS, table)
    delivered = typed_rows(parsed, schemas.DEMOGRAPHICS, keep=("received_at", "line_no"))
    cleaned = silver.clean_demographic_values(delivered, as_of, keep=("received_at", "line_no"))
    latest = stamp_load_time(_latest_delivered(cleaned, "cid").drop("received_at", "line_no"), merge_time)
    current = table.read()
    kept = current.join(latest.select("cid"), "cid", "left_anti")
    table.commit(kept.unionByName(latest), parsed.select("file_name"))
    return table.read()


def location_merge(lines: DataFrame, current: DataFrame, merge_time: dt.datetime | None = None) -> DataFrame:
    """Replace all rows of each delivered customer number with its latest delivered country."""
    order = (*RECEIPT_ORDER, "file_name")
    delivered = typed_rows(parse_lines(lines), schemas.LOCATIONS, keep=order)
    latest = _latest_delivered(silver.clean_location_values(delivered, keep=order), "cid", order).drop(*order)
    kept = current.join(latest.select("cid"), "cid", "left_anti")
    return kept.unionByName(stamp_load_time(latest, merge_time))


def category_list_merge(lines: DataFrame, given: DataFrame) -> DataFrame:
    """Apply re-sent category lists: update known ids, add new ones, delete none."""
    parsed = parse_lines(lines)
    delivered = typed_rows(parsed, schemas.CATEGORIES, keep=("received_at", "line_no"))
    latest = _latest_delivered(delivered, "id").select("id", "cat", "subcat", "maintenance")
    kept = given.select("id", "cat", "subcat", "maintenance").join(latest.select("id"), "id", "left_anti")
    return kept.unionByName(latest)


def product_version_merge(
    spark: SparkSession,
    lines: DataFrame,
    bronze_base: DataFrame,
    root: str,
    merge_time: dt.datetime | None = None,
) -> DataFrame:
    """Add delivered product versions and re-derive the validity intervals of touched keys.

    A delivered row replaces the version with the same ``prd_id``. The bronze
    product table (given plus delivered rows) is kept beside the silver one so
    that end dates of a touched key can be rebuilt from all of its versions;
    untouched keys keep their silver rows as they are. Both tables come into
    force with one commit, so a merge that stops part-way can be run again.
    """
    table = SnapshotTable(spark, root)
    if table.version() is None:
        table.commit(silver.silver_products(table.stage("bronze", bronze_base), merge_time))
    parsed = _pending(lines, schemas.PRODUCTS, table)
    delivered = typed_rows(parsed, schemas.PRODUCTS, keep=("received_at", "line_no"))
    latest = _latest_delivered(delivered, "prd_id").drop("received_at", "line_no")
    bronze_now = table.read("bronze")
    replaced = bronze_now.join(latest.select("prd_id"), "prd_id", "left_semi").select("prd_key")
    touched_keys = latest.select("prd_key").unionByName(replaced).distinct()
    merged_bronze = table.stage(
        "bronze", bronze_now.join(latest.select("prd_id"), "prd_id", "left_anti").unionByName(latest)
    )
    touched_rows = merged_bronze.join(touched_keys, "prd_key", "left_semi")
    affected_ids = touched_rows.select("prd_id").unionByName(latest.select("prd_id")).distinct()
    rebuilt = silver.silver_products(touched_rows, merge_time)
    table.commit(table.read().join(affected_ids, "prd_id", "left_anti").unionByName(rebuilt), parsed.select("file_name"))
    return table.read()


def incremental_fact_refresh(
    spark: SparkSession,
    lines: DataFrame,
    base_fact: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    root: str,
) -> DataFrame:
    """Append delivered order lines to the sales fact without rebuilding it.

    Delivered lines are cleaned like silver sales and looked up in the
    existing dimensions, so surrogate keys already issued never change; lines
    whose product or customer is not in the dimensions keep a NULL key until
    the next full refresh. Each run appends one batch folder and records the
    files it included, so a rerun neither repeats nor loses a file.
    """
    table = SnapshotTable(spark, f"{root}/_progress")
    fact_root = f"{root}/fact"
    if table.version() is None:
        base_fact.write.mode("overwrite").parquet(f"{fact_root}/batch=0")
        table.commit(spark.range(1).select(F.lit(0).alias("batch")))
    parsed = _pending(lines, schemas.SALES, table)
    sales = silver.clean_sales_values(typed_rows(parsed, schemas.SALES))
    batch = (table.version() or 0) + 1
    appended = gold.fact_sales(sales, products, customers)
    appended.write.mode("overwrite").parquet(f"{fact_root}/batch={batch}")
    table.commit(spark.range(1).select(F.lit(batch).alias("batch")), parsed.select("file_name"))
    committed = F.col("batch") <= F.lit(table.version())
    return spark.read.parquet(fact_root).filter(committed)


def customer_history(bronze: DataFrame) -> DataFrame:
    """Validity intervals for every version of a CRM customer record.

    Exact repeats count once. A version is valid from its create date to the
    day before the id's next later create date; versions sharing a date share
    their interval. The per-id window runs over distinct dates only.
    """
    rows = valid_ids(bronze, "cst_id").filter(F.col("cst_create_date").isNotNull()).distinct()
    cleaned = silver.clean_customer_values(rows)
    dates = cleaned.select("cst_id", "cst_create_date").distinct()
    w = Window.partitionBy("cst_id").orderBy("cst_create_date")
    intervals = dates.withColumn("valid_to", F.date_sub(F.lead("cst_create_date").over(w), 1))
    out = cleaned.join(intervals, ["cst_id", "cst_create_date"])
    return out.select(
        "cst_id",
        "cst_key",
        "cst_firstname",
        "cst_lastname",
        "cst_marital_status",
        "cst_gndr",
        F.col("cst_create_date").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


__all__ = [
    "DeliveryLoad",
    "bronze_load",
    "category_list_merge",
    "csv_folder_load",
    "customer_history",
    "customer_upsert",
    "delivered_sales",
    "delivery_lateness",
    "delivery_reconciliation",
    "demographics_upsert",
    "incremental_fact_refresh",
    "ingest_quarantine",
    "late_sales_lines",
    "location_merge",
    "product_version_merge",
]
