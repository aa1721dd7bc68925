"""One-pass frequency sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, column: str, share: float = 0.01, tracked: int = 10_000, limit: int = 100) -> DataFrame:
    """Values holding at least about ``share`` of all rows, with estimated counts, best first.

    One aggregate counts all rows and keeps a mergeable summary of ``tracked`` values, so
    each task sends one small row. The cut-off is 3/4 of ``share`` on the estimate. NULL
    values are not reported but count towards the total.
    """
    value = F.col(column).cast("string")
    top = F.expr(f"approx_top_k(_value, {limit}, {tracked}) filter (where _value is not null)")
    summary = df.select(value.alias("_value")).agg(F.count("*").alias("_n"), top.alias("_top"))
    hits = summary.select("_n", F.inline("_top")).filter(F.col("count") >= F.col("_n") * F.lit(share * 0.75))
    return hits.select(F.col("item").alias("product"), F.col("count").cast("long").alias("est_lines")).orderBy(F.col("est_lines").desc(), "product")
