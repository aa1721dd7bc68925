"""Dimensional-modelling operators: surrogate keys, source preference, current rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.expressions import ColumnLike, _col
from spokehouse.session import checkpoint_dir

BYTES_PER_KEY = 16  # a natural and a surrogate key
_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def surrogate_key(df: DataFrame, order_by: Sequence[Column], name: str) -> DataFrame:
    """Number the rows 1 to N in the global order ``order_by``, without a one-task window.

    A global ``row_number()`` moves every row into one partition. Instead:

    1. sort globally (range partitioning plus a per-partition sort), and write
       the result as a reliable checkpoint, because the range bounds come from a
       sample and the layout must not change if a stage is recomputed;
    2. take each row's partition and position from ``monotonically_increasing_id``;
    3. count rows per partition (one row per partition), turn the counts into
       running offsets, and broadcast that small table back.

    The broadcast side has one row per partition, so its size is bounded by the
    partition count, not by the data. Rows that tie on ``order_by`` get distinct
    keys in an unspecified order.
    """
    checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*order_by).checkpoint(eager=True)
    tagged = ordered.withColumn("_sk_pos", F.monotonically_increasing_id())
    part = F.shiftright(F.col("_sk_pos"), _LOCAL_BITS)
    counts = tagged.groupBy(part.alias("_sk_part")).agg(F.count(F.lit(1)).alias("_sk_n"))
    before = Window.orderBy("_sk_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_sk_part", F.coalesce(F.sum("_sk_n").over(before), F.lit(0)).alias("_sk_offset"))
    local = F.col("_sk_pos").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    keyed = tagged.withColumn("_sk_part", part).join(F.broadcast(offsets), "_sk_part")
    return keyed.withColumn(name, (F.col("_sk_offset") + local + 1).cast("long")).drop(
        "_sk_part", "_sk_pos", "_sk_offset"
    )


def key_lookup(keys: DataFrame) -> DataFrame:
    """``keys`` of a dimension, to be joined to a much larger table.

    If they are too many to broadcast, each task hashes its share of them. The larger table is then
    shuffled but not sorted, so none of its rows are spilled to disk. Below 1 MB the planner decides.
    """
    conf = keys.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    limit = 0 if conf.startswith("-") else keys.sparkSession._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(conf)
    return keys.hint("shuffle_hash") if keys.count() * BYTES_PER_KEY > max(limit, 1 << 20) else keys


def prefer_source(primary: ColumnLike, fallback: ColumnLike, missing: str = "n/a") -> Column:
    """The primary value unless it is ``missing`` or NULL; then the fallback; then ``missing``."""
    return F.coalesce(F.nullif(_col(primary), F.lit(missing)), _col(fallback), F.lit(missing))


def current_rows(df: DataFrame, end_col: str) -> DataFrame:
    """Keep only open-ended versions (NULL end date)."""
    return df.filter(F.col(end_col).isNull())
