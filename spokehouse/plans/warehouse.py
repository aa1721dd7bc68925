"""The warehouse: bronze feeds, silver tables and the gold star schema of one source folder.

Tables are built on first use and written once per load as Parquet under a
folder of the session's shared checkpoint location; every later query reads
the written table, so the gold layer is computed once and not re-derived per
query, and a lost executor never forces a rebuild of the whole lineage.

Every load writes its tables to new folders. Readers of the earlier ones go on
undisturbed, and the published names move to the new tables only after the
whole refresh has succeeded.
"""

from __future__ import annotations

import datetime as dt
import threading
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse import schemas
from spokehouse.operators.io import audited_load, full_refresh, publish_views, row_counts
from spokehouse.plans import deliveries, gold, reports, silver
from spokehouse.session import scratch_path
from spokehouse.sources.deliveries import parse_lines, rejected_lines, typed_rows

GOLD_TABLES = ["gold_dim_customers", "gold_dim_products", "gold_fact_sales"]
REPORT_TABLES = ["gold_report_customers", "gold_report_products"]

DEFAULT_AS_OF = dt.date(2027, 1, 1)
FEED_NAMES = list(schemas.FEEDS)


class Warehouse:
    """Lazily built, written-once layers over one folder of bronze Parquet tables."""

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        root: str | None = None,
        as_of: dt.date | None = None,
        load_time: dt.datetime | None = None,
    ) -> None:
        self.spark = spark
        self.source_dir = source_dir.rstrip("/")
        self.root = root or scratch_path(spark, "warehouse")
        self.as_of = as_of or dt.date.today()
        self.load_time = load_time or dt.datetime.now()
        self._tables: dict[str, DataFrame] = {}
        self._paths: dict[str, str] = {}
        self._counts: dict[str, int] = {}
        self._lock = threading.RLock()
        self._table_locks: dict[str, threading.Lock] = {}

    # -- bronze ------------------------------------------------------------
    def source(self, name: str) -> DataFrame:
        """A table of the source folder, read as given."""
        return self.spark.read.parquet(f"{self.source_dir}/{name}.parquet")

    def bronze(self, feed: str) -> DataFrame:
        """The bronze table of a feed: the typed extract, nothing cleaned.

        After a full refresh has landed the bronze layer, this is the landed
        copy; before that, the source table is read as given.
        """
        landed = self._tables.get(f"bronze_{feed}")
        return landed if landed is not None else self.source(feed)

    # -- materialisation ---------------------------------------------------
    def path(self, table: str) -> str:
        """Folder of the table's latest complete load."""
        return self._paths[table]

    def _new_path(self, table: str) -> str:
        return f"{self.root}/{table}/{uuid.uuid4().hex[:12]}"

    def _table_lock(self, table: str) -> threading.Lock:
        with self._lock:
            return self._table_locks.setdefault(table, threading.Lock())

    def _materialize(self, table: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Write a table once and read it back; concurrent callers of one table wait for the first."""
        with self._table_lock(table):
            if table not in self._tables:
                path = self._new_path(table)
                self._counts[table] = full_refresh(build(), path)
                self._paths[table] = path
                self._tables[table] = self.spark.read.parquet(path)
            return self._tables[table]

    def written_rows(self, table: str) -> int:
        return self._counts[table]

    # -- silver ------------------------------------------------------------
    def _silver_builders(self) -> dict[str, Callable[[], DataFrame]]:
        lt = self.load_time
        return {
            "silver_crm_cust_info": lambda: silver.silver_customers(self.bronze("crm_cust_info"), lt),
            "silver_crm_prd_info": lambda: silver.silver_products(self.bronze("crm_prd_info"), lt),
            "silver_crm_sales_details": lambda: silver.silver_sales(self.bronze("crm_sales_details"), lt),
            "silver_erp_cust_az12": lambda: silver.silver_demographics(self.bronze("erp_cust_az12"), self.as_of, lt),
            "silver_erp_loc_a101": lambda: silver.silver_locations(self.bronze("erp_loc_a101"), lt),
            "silver_erp_px_cat_g1v2": lambda: silver.silver_categories(self.bronze("erp_px_cat_g1v2"), lt),
        }

    def silver(self, feed: str) -> DataFrame:
        table = f"silver_{feed}"
        return self._materialize(table, self._silver_builders()[table])

    # -- gold --------------------------------------------------------------
    @property
    def dim_customers(self) -> DataFrame:
        return self._materialize(
            "gold_dim_customers",
            lambda: gold.dim_customers(self.silver("crm_cust_info"), self.silver("erp_cust_az12"), self.silver("erp_loc_a101")),
        )

    @property
    def dim_products(self) -> DataFrame:
        return self._materialize(
            "gold_dim_products",
            lambda: gold.dim_products(self.silver("crm_prd_info"), self.silver("erp_px_cat_g1v2")),
        )

    @property
    def fact_sales(self) -> DataFrame:
        return self._materialize(
            "gold_fact_sales",
            lambda: gold.fact_sales(self.silver("crm_sales_details"), self.dim_products, self.dim_customers),
        )

    @property
    def dim_customers_history(self) -> DataFrame:
        return self._materialize(
            "gold_dim_customers_history",
            lambda: gold.customer_dimension_history(
                deliveries.customer_history(self.bronze("crm_cust_info")), self.silver("erp_cust_az12"), self.silver("erp_loc_a101")
            ),
        )

    # -- layer loads -------------------------------------------------------
    def load_silver(self) -> DataFrame:
        """(Re)write the six silver tables, which are independent, and return the load audit."""
        steps = [(table, self._refresh_step(table, build)) for table, build in self._silver_builders().items()]
        return audited_load(self.spark, groups=[steps])

    def _refresh_step(self, table: str, build: Callable[[], DataFrame]) -> Callable[[], int]:
        def run() -> int:
            with self._table_lock(table):
                self._tables.pop(table, None)
            return self._materialize_count(table, build)

        return run

    def _materialize_count(self, table: str, build: Callable[[], DataFrame]) -> int:
        self._materialize(table, build)
        return self._counts[table]

    @property
    def report_customers(self) -> DataFrame:
        return self._materialize(
            "gold_report_customers",
            lambda: reports.report_customers(self.fact_sales, self.dim_customers, self.as_of),
        )

    @property
    def report_products(self) -> DataFrame:
        return self._materialize(
            "gold_report_products",
            lambda: reports.report_products(self.fact_sales, self.dim_products, self.as_of),
        )

    def build(self) -> None:
        """Write silver and gold now, running independent tables concurrently."""
        from concurrent.futures import ThreadPoolExecutor

        with ThreadPoolExecutor(max_workers=6) as pool:
            list(pool.map(self.silver, FEED_NAMES))
        with ThreadPoolExecutor(max_workers=2) as pool:
            list(pool.map(lambda get: get(), [lambda: self.dim_customers, lambda: self.dim_products]))
        self.fact_sales

    def publish(self) -> None:
        """Expose the gold tables and reports by name for SQL users."""
        built = [name for name in GOLD_TABLES + REPORT_TABLES if name in self._tables]
        publish_views(self.spark, {name: self.path(name) for name in built})

    def discard(self) -> None:
        """Delete the latest load of every table that this object wrote; it can't be read afterwards."""
        for path in self._paths.values():
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)
        with self._lock:
            self._paths.clear()
            self._tables.clear()

    def refresh(self) -> DataFrame:
        """Daily full refresh of every layer, in order, with an audit row per step.

        Bronze is landed from the source tables, then silver, gold and the
        reports are rebuilt; each table is replaced, never appended, so a
        rerun gives the same counts. The audit (with a ``TOTAL`` row) is kept
        as the ``_audit`` table; the result lists rows written per table.
        """
        with self._lock:
            self._tables.clear()
            self._counts.clear()
        bronze = [(f"bronze_{f}", self._refresh_step(f"bronze_{f}", lambda f=f: self.source(f))) for f in FEED_NAMES]
        silver_steps = [(t, self._refresh_step(t, b)) for t, b in self._silver_builders().items()]
        dims = [
            ("gold_dim_customers", self._counted("gold_dim_customers", lambda: self.dim_customers)),
            ("gold_dim_products", self._counted("gold_dim_products", lambda: self.dim_products)),
        ]
        fact = [("gold_fact_sales", self._counted("gold_fact_sales", lambda: self.fact_sales))]
        reports_steps = [
            ("gold_report_customers", self._counted("gold_report_customers", lambda: self.report_customers)),
            ("gold_report_products", self._counted("gold_report_products", lambda: self.report_products)),
        ]
        audit = audited_load(self.spark, groups=[bronze, silver_steps, dims, fact, reports_steps])
        self._refresh_step("_audit", lambda: audit)()
        self.publish()
        audit = self._tables["_audit"].filter(F.col("table_name") != "TOTAL")
        layer = F.when(F.col("table_name").startswith("bronze_"), "bronze").when(
            F.col("table_name").startswith("silver_"), "silver"
        ).otherwise("gold")
        return audit.orderBy("started_at", "table_name").select(
            layer.alias("layer"), "table_name", F.col("rows_written").alias("row_count")
        )

    def _counted(self, table: str, get: Callable[[], DataFrame]) -> Callable[[], int]:
        def run() -> int:
            get()
            return self._counts[table]

        return run


class DeliveredWarehouse(Warehouse):
    """The warehouse with every delivered file merged into its silver tables.

    Gold is built over the merged tables, so an order that was delivered before its customer
    still finds it. Each merge reads the lines of its own feed only.
    """

    def _lines(self, feed: str) -> DataFrame:
        return self.source("extract_lines").filter(F.col("feed") == feed)

    def _merge_root(self, feed: str) -> str:
        return scratch_path(self.spark, "merges", feed)

    def _all_sales(self) -> DataFrame:
        delivered = typed_rows(parse_lines(self._lines("crm_sales_details")), schemas.SALES)
        given = self.bronze("crm_sales_details").select(*delivered.columns)
        return silver.silver_sales(given.unionByName(delivered), self.load_time)

    def _silver_builders(self) -> dict[str, Callable[[], DataFrame]]:
        given = super()._silver_builders()
        spark, lt = self.spark, self.load_time
        return {
            "silver_crm_cust_info": lambda: deliveries.customer_upsert(
                spark, self._lines("crm_cust_info"), given["silver_crm_cust_info"](), self._merge_root("customers"), lt
            ),
            "silver_crm_prd_info": lambda: deliveries.product_version_merge(
                spark, self._lines("crm_prd_info"), self.bronze("crm_prd_info"), self._merge_root("products"), lt
            ),
            "silver_crm_sales_details": self._all_sales,
            "silver_erp_cust_az12": lambda: deliveries.demographics_upsert(
                spark,
                self._lines("erp_cust_az12"),
                given["silver_erp_cust_az12"](),
                self._merge_root("demographics"),
                self.as_of,
                lt,
            ),
            "silver_erp_loc_a101": lambda: deliveries.location_merge(
                self._lines("erp_loc_a101"), given["silver_erp_loc_a101"](), lt
            ),
            "silver_erp_px_cat_g1v2": lambda: silver.silver_categories(
                deliveries.category_list_merge(self._lines("erp_px_cat_g1v2"), self.bronze("erp_px_cat_g1v2")), lt
            ),
        }

    def refresh(self) -> DataFrame:
        """Keep the rejected lines, then refresh every layer; rows written per table."""
        full_refresh(rejected_lines(parse_lines(self.source("extract_lines"))), self._new_path("quarantine"))
        return super().refresh()

    def sales_summary(self) -> DataFrame:
        """Sales fact rows by customer country and gender, product category and order year."""
        customers = self.dim_customers.select("customer_key", "customer_id", "country", "gender")
        products = self.dim_products.select("product_key", "category")
        return (
            self.fact_sales.join(products, "product_key", "left")
            .join(customers, "customer_key", "left")
            .groupBy("country", "gender", "category", F.year("order_date").alias("order_year"))
            .agg(
                F.count(F.lit(1)).alias("lines"),
                F.sum("sales_amount").alias("total_sales"),
                F.sum("quantity").alias("total_quantity"),
                F.count_distinct("customer_id").alias("buyers"),
            )
        )


_CACHE: dict[tuple[str, str, dt.date], tuple[str, Warehouse]] = {}
_CACHE_LOCK = threading.Lock()


def source_state(spark: SparkSession, source_dir: str) -> str:
    """A fingerprint of the names, sizes and times of the source tables' files; no file is opened."""
    tables = f"{source_dir.rstrip('/')}/{{{','.join(FEED_NAMES)}}}.parquet"
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(tables)
    state = files.agg(
        F.count(F.lit(1)).alias("files"), F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("hash")
    ).first()
    return f"{state.files}:{state.hash}"


def warehouse_for(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> Warehouse:
    """The warehouse of a source folder for this Spark application, built again only when its files change."""
    key = (spark.sparkContext.applicationId, source_dir.rstrip("/"), as_of)
    with _CACHE_LOCK:
        state = source_state(spark, source_dir)
        known, wh = _CACHE.get(key, (None, None))
        if wh is None or known != state:
            wh = Warehouse(spark, source_dir, as_of=as_of)
            _CACHE[key] = (state, wh)
        return wh


def rerun_stability(spark: SparkSession, source_dir: str, root: str, as_of: dt.date) -> DataFrame:
    """Refresh the warehouse under ``root`` twice; rows each stored table holds after each run."""
    runs = []
    for run in ("first_run_rows", "second_run_rows"):
        warehouse = Warehouse(spark, source_dir, root, as_of)
        written = warehouse.refresh().select("layer", "table_name")
        names = [f"{layer}_{feed}" for layer in ("bronze", "silver") for feed in FEED_NAMES] + GOLD_TABLES + REPORT_TABLES
        stored = row_counts({name: spark.read.parquet(warehouse.path(name)) for name in names})
        counts_path = f"{root}/_{run}"
        full_refresh(written.join(stored.withColumnRenamed("row_count", run), "table_name"), counts_path)
        runs.append(spark.read.parquet(counts_path))
    return runs[0].join(runs[1].drop("layer"), "table_name").select(
        "layer", "table_name", "first_run_rows", "second_run_rows"
    )


def gold_data_catalog(session: SparkSession) -> DataFrame:
    """Columns of the published gold tables and reports with their fill and distinct counts.

    Reads the objects by name, so ``session`` can be any that shares the catalog. Every column is
    counted by itself, so a task holds the different values of one column only.
    """
    parts = []
    for name in GOLD_TABLES + REPORT_TABLES:
        table = session.table(name)
        for i, (column, kind) in enumerate(table.dtypes):
            values = table.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
            counted = values.agg(
                F.coalesce(F.sum("rows"), F.lit(0)).alias("row_count"),
                F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("rows"))), F.lit(0)).alias("filled_count"),
                F.count("value").alias("distinct_count"),
            )
            parts.append(
                counted.select(
                    F.lit(name).alias("object_name"),
                    F.lit(i + 1).alias("column_position"),
                    F.lit(column).alias("column_name"),
                    F.lit(kind).alias("data_type"),
                    "row_count",
                    "filled_count",
                    "distinct_count",
                )
            )
    return reduce(DataFrame.unionByName, parts)
