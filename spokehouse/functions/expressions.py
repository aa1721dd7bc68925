"""Column expressions shared by the cleansing, modelling and analytics jobs.

All of them are built-in Spark expressions, so they run inside whole-stage
codegen on the executors; none needs a Python worker.
"""

from __future__ import annotations

from decimal import Decimal
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num: ColumnLike, den: ColumnLike, scale: int = 4, precision: int = 20) -> Column:
    """Exact ``num / den`` of two integer-valued columns, rounded half away from zero.

    Spark and most engines return a double or a decimal whose scale depends on
    the operand precision, which can round twice. Here the quotient is taken as
    an integer division of the scaled numerator, so the only rounding is the
    final one: ``sign * ((2*|num|*10^scale + |den|) div (2*|den|)) / 10^scale``.
    NULL when either side is NULL or the divisor is 0.
    """
    n = _col(num).cast("decimal(38,0)")
    d = F.nullif(_col(den).cast("decimal(38,0)"), F.lit(0).cast("decimal(38,0)"))
    scaled = F.abs(n) * F.lit(10**scale).cast("decimal(38,0)")
    two = F.lit(2).cast("decimal(38,0)")
    q = F.call_function("div", two * scaled + F.abs(d), two * F.abs(d))
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    # Size the integer so that (37 - scale) + scale + 1 digits fit Spark's 38-digit limit;
    # a wider operand would make Spark drop fractional digits of the product.
    unit = F.lit(Decimal(1).scaleb(-scale)) if scale > 0 else F.lit(1).cast("decimal(1,0)")
    return (signed.cast(f"decimal({37 - scale},0)") * unit).cast(f"decimal({precision},{scale})")


def percent(part: ColumnLike, total: ColumnLike, scale: int = 4, precision: int = 20) -> Column:
    """``part / total`` rounded to ``scale`` places, then multiplied by 100 (1/3 gives 33.3300)."""
    return (ratio(part, total, scale, 38) * F.lit(100)).cast(f"decimal({precision},{scale})")


def as_scaled_integer(dec: ColumnLike, scale: int) -> Column:
    """A decimal with at most ``scale`` places as the integer ``dec * 10^scale``."""
    return (_col(dec) * F.lit(10**scale)).cast("decimal(38,0)")


def scaled_quotient(num: ColumnLike, den: ColumnLike, scale: int) -> Column:
    """``num / den * 10^scale`` of two ``int`` columns as a long, rounded half away from zero.

    The same value as :func:`ratio` times ``10^scale``, up to 6 places, but many times faster, as no
    decimals are involved. NULL when either side is NULL or the divisor is 0.
    """
    n, d = _col(num).cast("long"), F.nullif(_col(den).cast("long"), F.lit(0).cast("long"))
    q = F.call_function("div", F.abs(n) * F.lit(2 * 10**scale).cast("long") + F.abs(d), F.abs(d) * 2)
    return F.when((n < 0) != (d < 0), -q).otherwise(q)


def complete_months(start: ColumnLike, end: ColumnLike) -> Column:
    """Whole calendar months from ``start`` to ``end`` (31 Jan to 29 Feb is 0)."""
    return F.timestamp_diff("MONTH", _col(start).cast("timestamp_ntz"), _col(end).cast("timestamp_ntz"))


def complete_years(start: ColumnLike, end: ColumnLike) -> Column:
    """Whole years from ``start`` to ``end``, counted like :func:`complete_months`."""
    return F.timestamp_diff("YEAR", _col(start).cast("timestamp_ntz"), _col(end).cast("timestamp_ntz"))


def calendar_month_offset(start: ColumnLike, end: ColumnLike) -> Column:
    """Calendar months between the months of two dates, ignoring the day."""
    s, e = _col(start), _col(end)
    return ((F.year(e) - F.year(s)) * 12 + F.month(e) - F.month(s)).cast("int")


def int_to_date(c: ColumnLike) -> Column:
    """A ``yyyyMMdd`` integer as a date; NULL for 0, any other length, or no such day.

    Works on the integer's digits with arithmetic instead of parsing text with a
    pattern: eight digits means 10000000 to 99999999, and the day must exist in
    its month (leap years included), so invalid values never reach ``make_date``.
    """
    v = _col(c).cast("int")
    year, month, day = F.floor(v / 10000).cast("int"), (F.floor(v / 100) % 100).cast("int"), (v % 100).cast("int")
    month_ok = v.between(10000000, 99999999) & month.between(1, 12) & (day >= 1)
    first = F.make_date(year, F.when(month_ok, month).otherwise(F.lit(1)), F.lit(1))
    return F.when(month_ok & (day <= F.dayofmonth(F.last_day(first))), F.make_date(year, month, day))


def space_trim(c: ColumnLike) -> Column:
    """Strip leading and trailing U+0020 spaces only; tabs and other white space stay."""
    return F.trim(_col(c))


def full_name(first: ColumnLike, last: ColumnLike) -> Column:
    """First name, a space and last name; NULL when either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def year_bucket(d: ColumnLike) -> Column:
    """The text ``yyyy-01-01`` of a date's year."""
    return F.date_format(F.trunc(_col(d), "year"), "yyyy-MM-dd")


def month_bucket(d: ColumnLike) -> Column:
    """The text ``yyyy-MM-01`` of a date's month."""
    return F.date_format(F.trunc(_col(d), "month"), "yyyy-MM-dd")


def map_code(c: ColumnLike, mapping: Mapping[str, str], default: str = "n/a") -> Column:
    """Look up the upper-cased, space-trimmed code; NULL and unknown codes give ``default``."""
    key = F.upper(space_trim(c))
    expr = None
    for code, label in mapping.items():
        expr = (F.when(key == code, label) if expr is None else expr.when(key == code, label))
    return F.lit(default) if expr is None else expr.otherwise(default)


def first_match(cases: list[tuple[Column, str]], default: str | Column | None) -> Column:
    """An ordered band or label chain: the first true condition wins."""
    expr = None
    for cond, label in cases:
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    fallback = default if isinstance(default, Column) else F.lit(default)
    return fallback if expr is None else expr.otherwise(fallback)
