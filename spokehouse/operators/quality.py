"""Generic data-quality operators. A check returns offending rows; a profile returns values.

Multi-column checks unpivot the checked columns inside one scan of the table
(an in-stage ``Expand``) instead of scanning once per column.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.expressions import space_trim


def key_as_text(c: Column) -> Column:
    """A key as text: integers in plain decimal, strings exactly as stored."""
    return c.cast("string")


def repeated_keys(df: DataFrame, key: str, include_null: bool = True) -> DataFrame:
    """Key values that occur more than once, plus the NULL group if any key is NULL.

    Returns ``key_value`` (text) and ``occurrences``. The count is partially
    aggregated before the shuffle, so a hot key costs no more than any other.
    """
    counted = df.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("occurrences"))
    cond = F.col("occurrences") > 1
    if include_null:
        cond = cond | F.col("_k").isNull()
    else:
        cond = cond & F.col("_k").isNotNull()
    return counted.filter(cond).select(key_as_text(F.col("_k")).alias("key_value"), "occurrences")


def melt(df: DataFrame, ids: Sequence[str], columns: Sequence[str], cast: str = "string") -> DataFrame:
    """One row per input row and listed column: ``ids..., column_name, value``."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast(cast).alias("value")) for c in columns])
    return df.select(*ids, F.inline(pairs))


def _count_values(melted: DataFrame, table_name: str) -> DataFrame:
    return (
        melted.groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .select(F.lit(table_name).alias("table_name"), "column_name", "value", "occurrences")
    )


def value_profile(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """Distinct raw values per column with their row counts; NULL is one value."""
    return _count_values(melt(df, [], columns), table_name)


def untrimmed_values(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """Distinct values with leading or trailing spaces, per column, with row counts.

    Only U+0020 counts as padding; NULL never counts. Rows are filtered
    before the aggregation, so only offending values are shuffled.
    """
    melted = melt(df, [], columns).filter(F.col("value") != space_trim("value"))
    return _count_values(melted, table_name)


def failing_columns(
    df: DataFrame, ids: Sequence[str], columns: Sequence[str], failing: Callable[[Column, str], Column], cast: str = "long"
) -> DataFrame:
    """One row per input row and column whose value fails ``failing(value, column_name)``."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast(cast).alias("raw_value")) for c in columns])
    melted = df.select(*ids, F.inline(pairs))
    checks = None
    for c in columns:
        cond = (F.col("column_name") == c) & failing(F.col("raw_value"), c)
        checks = cond if checks is None else checks | cond
    return melted.filter(checks)


def orphans(df: DataFrame, key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Rows whose non-NULL ``key`` matches no ``parent_key`` (a NULL parent hides nothing).

    Adaptive execution splits the child side where a few keys dominate it.
    """
    keys = parent.select(F.col(parent_key).alias("_parent_key"))
    return df.filter(F.col(key).isNotNull()).join(keys, F.col(key) == F.col("_parent_key"), "left_anti")
