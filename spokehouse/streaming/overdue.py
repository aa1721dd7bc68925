"""Alerts for daily files that have not arrived in time.

A series is a feed and the source that sends it. Each owes a file for every business day. The
time of receipt of the newest file, whatever its feed, is the clock: the stream's watermark
follows it, and every series keeps a timer for the next day it owes, so an alert is raised
without a new file of that series.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from spokehouse import schemas
from spokehouse.streaming.deliveries import MAX_FILE_AGE

DAY, HOUR = 86_400_000_000, 3_600_000_000  # microseconds
#: The event time runs ahead of the receipt by as much as the watermark lags behind, so the
#: watermark is the latest receipt, and files received a little before it still count.
TOLERANCE_DAYS = 400

ALERTS = "feed string, source string, business_day date, due_at timestamp_ntz, first_received_at timestamp_ntz"
#: The next day to check, overdue days without a file, and the first receipts of days not checked yet.
STATE = "next_day long, overdue array<long>, days array<long>, received array<long>"


def _micros(time: Column) -> Column:
    """Microseconds since 1970 of a time without zone, whatever the session's time zone."""
    seconds = F.unix_date(time.cast("date")).cast("long") * 86_400 + F.hour(time) * 3600 + F.minute(time) * 60
    return seconds * 1_000_000 + (F.date_part(F.lit("SECOND"), time) * 1_000_000).cast("long")


def _watch(first_day: int, grace: int, on_demand: Sequence[str]) -> Callable[[tuple, Iterator[pd.DataFrame], GroupState], Iterator[pd.DataFrame]]:
    def due(day: int) -> int:
        return (day + 1) * DAY + grace

    def watch(key: tuple, files: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if key[0] in on_demand:
            return
        next_day, overdue, days, received = state.get if state.exists else (first_day, [], [], [])
        overdue, waiting, alerts = set(overdue), dict(zip(days, received, strict=True)), []
        if not state.hasTimedOut:
            for batch in files:
                for day, at in batch.dropna().groupby("day")["received"].min().items():
                    if day >= next_day:
                        waiting[day] = min(at, waiting.get(day, at))
                    elif day in overdue:
                        # the rest of the group may hold an earlier receipt; the reader takes the first
                        alerts.append((day, at))
        overdue -= {day for day, _ in alerts}
        clock = state.getCurrentWatermarkMs() * 1000
        while due(next_day) < clock:
            at = waiting.pop(next_day, None)
            if at is None:
                overdue.add(next_day)
            if at is None or at > due(next_day):
                alerts.append((next_day, at))
            next_day += 1
        state.update((int(next_day), sorted(map(int, overdue)), list(map(int, waiting)), list(map(int, waiting.values()))))
        state.setTimeoutTimestamp(due(next_day) // 1000)
        if alerts:
            yield pd.DataFrame(
                {
                    "feed": key[0],
                    "source": key[1],
                    "business_day": [dt.date(1970, 1, 1) + dt.timedelta(int(day)) for day, _ in alerts],
                    "due_at": pd.to_datetime([due(day) for day, _ in alerts], unit="us"),
                    "first_received_at": pd.to_datetime(pd.Series([at for _, at in alerts], dtype="Int64"), unit="us"),
                }
            )

    return watch


def overdue_file_alerts(
    spark: SparkSession,
    landing_dir: str,
    root: str,
    first_day: dt.date,
    grace_hours: int = 24,
    on_demand: Sequence[str] = ("erp_px_cat_g1v2",),
    max_files_per_trigger: int = 400,
) -> DataFrame:
    """Every missed due time so far, with the first receipt if the file came after all.

    A file is due ``grace_hours`` after the end of its business day. Feeds ``on_demand`` owe
    nothing. A series that first shows up late is checked from ``first_day`` on. The stream
    writes a row when an alert is raised and another when the file arrives; both are joined
    here. Calling this again with the same ``root`` goes on where the last call stopped.
    """
    received, parts = F.col("received_at"), F.split("file_name", "/")
    files = (
        spark.readStream.schema(schemas.DELIVERED_LINES)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("maxFileAge", MAX_FILE_AGE)
        .parquet(landing_dir)
        .where("line_no = 1")
        .select(
            "feed",
            F.regexp_extract("file_name", "([^/_]*)_[^/]*$", 1).alias("source"),
            F.unix_date(F.try_to_date(F.try_element_at(parts, F.lit(-2)), "yyyyMMdd")).cast("long").alias("day"),
            _micros(received).alias("received"),
        )
        .withColumn("clock", F.timestamp_micros(F.col("received") + TOLERANCE_DAYS * DAY))
        .withWatermark("clock", f"{TOLERANCE_DAYS} days")
    )
    watch = _watch((first_day - dt.date(1970, 1, 1)).days, grace_hours * HOUR, tuple(on_demand))
    alerts = files.groupBy("feed", "source").applyInPandasWithState(watch, ALERTS, STATE, "append", GroupStateTimeout.EventTimeTimeout)
    query = (
        alerts.writeStream.format("parquet")
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start(f"{root}/alerts")
    )
    query.awaitTermination()
    raised = spark.read.schema(ALERTS).parquet(f"{root}/alerts")
    return raised.groupBy("feed", "source", "business_day", "due_at").agg(F.min("first_received_at").alias("first_received_at"))
