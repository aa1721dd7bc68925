"""Table-level sinks and bookkeeping: full refresh, load stamps, views, counts, audits."""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def timestamp_literal(ts: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal with microsecond precision."""
    return F.lit(ts.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def stamp_load_time(df: DataFrame, ts: dt.datetime | None = None, name: str = "dwh_create_date") -> DataFrame:
    """Add the load time, one value for the whole load, as the last column."""
    return df.withColumn(name, timestamp_literal(ts or dt.datetime.now()))


def full_refresh(df: DataFrame, path: str, fmt: str = "parquet") -> int:
    """Replace the table at ``path`` with ``df`` and return the number of rows written.

    The count is taken with an ``Observation`` during the write, so the data is
    not scanned a second time. Overwrite mode means a rerun never appends.
    """
    obs = Observation()
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").format(fmt).save(path)
    return int(obs.get["rows"])


def publish_views(spark: SparkSession, paths: Mapping[str, str]) -> None:
    """Give each stored table a catalog name that every session sharing the catalog can query.

    Publishing a name again points it at the new table in one step.
    """
    for name, path in paths.items():
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{path}`")


def row_counts(frames: Mapping[str, DataFrame], label: str = "table_name") -> DataFrame:
    """One row per table with its row count, all counted in one job."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias(label), "row_count") for name, df in frames.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def preview(df: DataFrame, columns: Sequence[str] | None = None, order_by: Sequence[Column | str] | None = None, n: int | None = None) -> DataFrame:
    """A projected, optionally sorted or limited look at a table."""
    out = df.select(*columns) if columns else df
    if order_by:
        out = out.orderBy(*order_by)
    return out.limit(n) if n is not None else out


@dataclass
class AuditRow:
    table_name: str
    started_at: dt.datetime
    ended_at: dt.datetime
    rows_written: int


AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("ended_at", T.TimestampNTZType()),
        T.StructField("duration_sec", T.DecimalType(12, 3)),
        T.StructField("rows_written", T.LongType()),
    ]
)


def audited_load(
    spark: SparkSession,
    steps: Sequence[tuple[str, Callable[[], int]]] | None = None,
    groups: Sequence[Sequence[tuple[str, Callable[[], int]]]] | None = None,
) -> DataFrame:
    """Run load steps and return one audit row per step, in start order, plus ``TOTAL``.

    A step is a table name and a callable that writes the table and returns
    the rows written. ``steps`` run one after another; ``groups`` run in order,
    and the steps inside a group, which must not depend on each other, run
    concurrently as separate Spark jobs. ``TOTAL`` spans the first start to the
    last end (wall time, not the sum of the steps) and sums the rows written.
    """
    from concurrent.futures import ThreadPoolExecutor
    from decimal import Decimal

    plan = [list(g) for g in groups] if groups is not None else [[s] for s in (steps or [])]
    rows: list[AuditRow] = []

    def timed(name: str, step: Callable[[], int]) -> AuditRow:
        start = dt.datetime.now()
        t0 = time.perf_counter()
        written = step()
        elapsed = time.perf_counter() - t0
        return AuditRow(name, start, start + dt.timedelta(seconds=elapsed), int(written))

    for group in plan:
        if len(group) == 1:
            rows.append(timed(*group[0]))
            continue
        with ThreadPoolExecutor(max_workers=len(group)) as pool:
            rows.extend(pool.map(lambda s: timed(*s), group))
    rows.sort(key=lambda r: r.started_at)
    if rows:
        end = max(r.ended_at for r in rows)
        rows.append(AuditRow("TOTAL", rows[0].started_at, end, sum(r.rows_written for r in rows)))

    def seconds(r: AuditRow) -> Decimal:
        return Decimal((r.ended_at - r.started_at).total_seconds()).quantize(Decimal("0.001"))

    data = [(r.table_name, r.started_at, r.ended_at, seconds(r), r.rows_written) for r in rows]
    return spark.createDataFrame(data, AUDIT_SCHEMA)
