"""Row-level and per-key cleansing operators for raw CRM and ERP extracts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions import codes
from spokehouse.functions.expressions import ColumnLike, _col, int_to_date, map_code, space_trim


def valid_ids(df: DataFrame, key: str) -> DataFrame:
    """Drop junk rows whose id is NULL or 0."""
    return df.filter(F.col(key).isNotNull() & (F.col(key) != 0))


def keep_latest(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Keep, per key, every row at the key's latest ``order_col`` value (ties all survive).

    NULL values rank last, so a key whose values are all NULL keeps all its rows.
    Spark drops rows behind a task's own latest one before the shuffle, so a key with
    a large share of all rows shrinks early.
    """
    latest_first = Window.partitionBy(key).orderBy(F.col(order_col).desc_nulls_last())
    return df.withColumn("_rank", F.rank().over(latest_first)).filter("_rank = 1").drop("_rank")


def split_product_key(key: ColumnLike) -> tuple[Column, Column]:
    """Split ``CC-SS-number``: characters 1-5 with ``-`` as ``_`` are the category id,
    character 7 onward is the product number."""
    k = _col(key)
    return F.replace(F.substring(k, 1, 5), F.lit("-"), F.lit("_")), F.substring(k, 7, 1 << 30)


def derive_end_dates(df: DataFrame, key: str, start: str, tiebreak: str, out: str) -> DataFrame:
    """Rebuild validity intervals: a version ends the day before the next version starts.

    Versions of one key are ordered by start date (NULL first) then ``tiebreak``;
    the last version, or one followed by a NULL start, stays open (NULL end).
    """
    w = Window.partitionBy(key).orderBy(F.col(start).asc_nulls_first(), F.col(tiebreak).asc())
    return df.withColumn(out, F.date_sub(F.lead(start).over(w), 1))


def prefixed_id(c: ColumnLike, prefix: str) -> Column:
    """Drop a leading ``prefix`` in any letter case; other ids are unchanged."""
    k = _col(c)
    n = len(prefix)
    return F.when(F.upper(F.substring(k, 1, n)) == prefix.upper(), F.substring(k, n + 1, 1 << 30)).otherwise(k)


def remove_separator(c: ColumnLike, sep: str = "-") -> Column:
    """Remove every occurrence of ``sep``."""
    return F.replace(_col(c), F.lit(sep), F.lit(""))


def null_future_dates(c: ColumnLike, as_of: dt.date) -> Column:
    """NULL for dates after ``as_of``; implausibly old dates are kept."""
    d = _col(c)
    return F.when(d <= F.lit(as_of), d)


def normalize_country(c: ColumnLike, aliases: Mapping[str, str] = codes.COUNTRY_ALIASES) -> Column:
    """Country names: known codes expand, empty or NULL gives ``n/a``, the rest is trimmed.

    A value of only spaces is not empty, so it comes out as the empty string.
    """
    raw = _col(c)
    trimmed = space_trim(raw)
    expr = None
    for code, name in aliases.items():
        cond = F.upper(trimmed) == code
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    expr = expr.when(raw.isNull() | (raw == ""), codes.MISSING) if expr is not None else F.when(
        raw.isNull() | (raw == ""), codes.MISSING
    )
    return expr.otherwise(trimmed)


def repaired_price(sales: ColumnLike, quantity: ColumnLike, price: ColumnLike) -> Column:
    """Unrounded repaired unit price P as an exact decimal.

    A NULL or 0 price is derived as sales / quantity (NULL when quantity is 0
    or NULL); a negative price becomes its absolute value.
    """
    s, q, p = _col(sales), _col(quantity), _col(price)
    derived = F.try_divide(s.cast("decimal(20,0)"), F.nullif(q, F.lit(0)).cast("decimal(20,0)"))
    return (
        F.when(p.isNull() | (p == 0), derived)
        .when(p < 0, F.abs(p).cast("decimal(20,0)"))
        .otherwise(p.cast("decimal(20,0)"))
    )


def recomputed_sales(sales: ColumnLike, quantity: ColumnLike, price: ColumnLike) -> Column:
    """quantity * |P| computed exactly as a long.

    When P is derived from sales / quantity, quantity * |P| equals
    sign(quantity) * |sales|, so no division is needed.
    """
    s, q, p = _col(sales), _col(quantity), _col(price)
    ql = q.cast("long")
    return (
        F.when(p.isNull() | (p == 0), F.when(q != 0, F.when(q < 0, -F.abs(s.cast("long"))).otherwise(F.abs(s.cast("long")))))
        .otherwise(ql * F.abs(p.cast("long")))
    )


def repaired_sales(sales: ColumnLike, quantity: ColumnLike, price: ColumnLike) -> Column:
    """Sales that are NULL, <= 0 or unequal to quantity * |P| become that product.

    A comparison with a NULL operand keeps the original sales, following SQL's
    three-valued logic.
    """
    s = _col(sales)
    rec = recomputed_sales(sales, quantity, price)
    return F.when(s.isNull() | (s <= 0) | (s.cast("long") != rec), rec).otherwise(s.cast("long"))


def zero_to_null(c: ColumnLike) -> Column:
    """0 becomes NULL; other values, negatives included, stay."""
    return F.nullif(_col(c), F.lit(0))


def standardize_code(c: ColumnLike, mapping: Mapping[str, str]) -> Column:
    """Map a coded column with a code table; unknown and NULL give ``n/a``."""
    return map_code(c, mapping, codes.MISSING)


__all__ = [
    "derive_end_dates",
    "int_to_date",
    "keep_latest",
    "normalize_country",
    "null_future_dates",
    "prefixed_id",
    "remove_separator",
    "repaired_price",
    "repaired_sales",
    "recomputed_sales",
    "split_product_key",
    "standardize_code",
    "valid_ids",
    "zero_to_null",
]
