"""Parse delivered CSV lines into typed bronze rows and rejected lines.

A delivery is a CSV file of one feed: a header line, then comma-separated
rows in the feed's column order with no quoting. Files arrive as rows of
(feed, file_name, received_at, line_no, line). A file name received more than
once counts only at its earliest receipt. Parsing is one projection per line
built from Spark expressions: the line is split on every comma, every field is
checked against its declared bronze type, and the line is either loaded or
rejected with a reason.

Field rules: ``\\N`` is NULL; an empty integer is 0, an empty string stays
empty, an empty date is NULL; integers are an optional minus and digits that
fit the column type; dates are valid ``yyyy-MM-dd`` days; strings keep their
padding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.schemas import FEEDS, Feed

NULL_MARK = "\\N"
_INT = r"^-?[0-9]+$"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

LOADED = "loaded"
EMPTY = "empty"
FIELD_COUNT = "field_count"
TYPE = "type"


def first_receipts(lines: DataFrame) -> DataFrame:
    """Lines of each file name's earliest receipt; later re-deliveries are ignored."""
    first = lines.groupBy("file_name").agg(F.min("received_at").alias("_first_received"))
    cond = (lines["file_name"] == first["file_name"]) & (lines["received_at"] == first["_first_received"])
    return lines.join(first, cond, "left_semi")


def strip_cr(line: Column) -> Column:
    """Drop one trailing carriage return."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def evaluated(df: DataFrame) -> DataFrame:
    """``df`` with its columns worked out before any later filter.

    Spark moves a filter below the columns that it reads and repeats their expressions in it, once for
    every use. For parsed text that costs far more than the parsing. The rows pass a one-row
    generator here, which filters don't move below.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def classify_lines(lines: DataFrame, feeds: dict[str, Feed] = FEEDS) -> DataFrame:
    """Drop each data line's trailing carriage return and add its ``fields`` and ``status``."""
    text = lines.withColumn("line", strip_cr(F.col("line")))
    split = text.withColumn("fields", F.split("line", ",", -1))
    return evaluated(split.withColumn("status", line_status(feeds)))


def _field_ok(f: Column, kind: str) -> Column:
    if kind == "string":
        return F.lit(True)
    if kind in ("int", "bigint"):
        fits = f.try_cast("int" if kind == "int" else "long").isNotNull()
        return (f == NULL_MARK) | (f == "") | (f.rlike(_INT) & fits)
    if kind == "date":
        return (f == NULL_MARK) | (f == "") | (f.rlike(_DATE) & F.try_to_date(f, "yyyy-MM-dd").isNotNull())
    raise ValueError(kind)


def _field_value(f: Column, kind: str) -> Column:
    if kind == "string":
        return F.when(f != NULL_MARK, f)
    if kind in ("int", "bigint"):
        spark_type = "int" if kind == "int" else "long"
        return F.when(f == "", F.lit(0).cast(spark_type)).when(f != NULL_MARK, f.try_cast(spark_type))
    if kind == "date":
        return F.when((f != NULL_MARK) & (f != ""), F.try_to_date(f, "yyyy-MM-dd"))
    raise ValueError(kind)


def _feed_valid(feed: Feed) -> Column:
    ok = F.lit(True)
    for i, (_, kind) in enumerate(feed.columns):
        ok = ok & _field_ok(F.col("fields")[i], kind)
    return ok


def line_status(feeds: dict[str, Feed] = FEEDS) -> Column:
    """Status of a split data line (columns ``feed``, ``line``, ``fields``): ``loaded`` or
    the first reason that applies among ``empty``, ``field_count`` and ``type``."""
    expected = None
    valid = None
    for name, feed in feeds.items():
        is_feed = F.col("feed") == name
        expected = F.when(is_feed, len(feed.columns)) if expected is None else expected.when(is_feed, len(feed.columns))
        valid = F.when(is_feed, _feed_valid(feed)) if valid is None else valid.when(is_feed, _feed_valid(feed))
    return (
        F.when(F.col("line") == "", EMPTY)
        .when(F.size("fields") != expected, FIELD_COUNT)
        .when(~F.coalesce(valid, F.lit(False)), TYPE)
        .otherwise(LOADED)
    )


def parse_lines(lines: DataFrame, feeds: dict[str, Feed] = FEEDS) -> DataFrame:
    """Classify every data line (line_no > 1) of every counted file.

    Returns feed, file_name, received_at, line_no, line (carriage return
    dropped), fields (the split line) and status: ``loaded`` or the first
    reason that applies among ``empty``, ``field_count`` and ``type``.
    """
    counted = first_receipts(lines).filter(F.col("line_no") > 1)
    return classify_lines(counted, feeds).select(
        "feed", "file_name", "received_at", "line_no", "line", "fields", "status"
    )


def typed_rows(parsed: DataFrame, feed: Feed, keep: tuple[str, ...] = ()) -> DataFrame:
    """Loaded lines of one feed as typed bronze columns, plus any ``keep`` columns."""
    loaded = parsed.filter((F.col("feed") == feed.name) & (F.col("status") == LOADED))
    cols = [_field_value(F.col("fields")[i], kind).alias(name) for i, (name, kind) in enumerate(feed.columns)]
    return loaded.select(*keep, *cols)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Rejected data lines with their reason, for correction and re-sending."""
    return parsed.filter(F.col("status") != LOADED).select(
        "feed", "file_name", "received_at", "line_no", "line", F.col("status").alias("reason")
    )


def file_counts(lines: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per received file name: data lines, loaded and rejected lines; 0 for a header alone."""
    files = lines.select("feed", "file_name").distinct()
    per_file = parsed.groupBy("feed", "file_name").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count(F.when(F.col("status") == LOADED, 1)).alias("rows_loaded"),
        F.count(F.when(F.col("status") != LOADED, 1)).alias("rows_rejected"),
    )
    return files.join(per_file, ["feed", "file_name"], "left").na.fill(0)


def load_counts(lines: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per feed: counted files, data lines, loaded and rejected lines."""
    return (
        file_counts(lines, parsed)
        .groupBy("feed")
        .agg(
            F.count(F.lit(1)).alias("files"),
            *[F.sum(c).alias(c) for c in ("data_lines", "rows_loaded", "rows_rejected")],
        )
        .orderBy("feed")
    )


def business_day(file_name: Column) -> Column:
    """The ``yyyyMMdd`` folder of a delivered file's name, as a date."""
    return F.try_to_date(F.regexp_extract(file_name, r"/([0-9]{8})/", 1), "yyyyMMdd")
