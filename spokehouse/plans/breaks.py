"""Lasting shifts in daily revenue."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def level_runs(values: np.ndarray, shortest: int) -> list[int]:
    """Where the runs of different level start.

    The cut has the lowest total of squared differences from the runs' means plus a penalty
    for every run after the first, and of equal totals the one with the fewest runs. The
    penalty grows with the noise, measured between successive days.
    """
    n = len(values)
    x = values - np.round(values.mean())
    noise = float(np.mean(np.diff(x) ** 2)) / 2 if n > 1 else 0.0
    penalty = 3 * noise * math.log(n)
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (x, x * x))
    best, runs, back = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
    best[0] = -penalty
    slack = 1e-9 * max(1.0, squares[-1])
    for end in range(min(shortest, n), n + 1):
        start = np.arange(0, max(end - shortest, 0) + 1)
        spread = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
        total = best[start] + np.maximum(spread, 0.0) + penalty
        near = np.flatnonzero(total <= total.min() + slack)
        back[end] = near[np.argmin(runs[near])]
        best[end], runs[end] = total[back[end]], runs[back[end]] + 1
    starts = [int(back[n])]
    while starts[-1]:
        starts.append(int(back[starts[-1]]))
    return starts[::-1]


def revenue_break_points(fact: DataFrame, products: DataFrame, first_day: dt.date, last_day: dt.date, min_days: int = 14) -> DataFrame:
    """Each category's daily revenue as runs of days at one level.

    Revenue is summed per category and day by Spark, so a task gets one number per day of
    its category, however many sales there are.
    """
    in_range = fact.filter(F.col("order_date").between(F.lit(first_day), F.lit(last_day)))
    per_key = in_range.groupBy("product_key", "order_date").agg(F.sum("sales_amount").alias("_amount"))
    daily = (
        per_key.join(products.select("product_key", "category"), "product_key", "left")
        .groupBy("category", "order_date")
        .agg(F.coalesce(F.sum("_amount"), F.lit(0)).cast("double").alias("revenue"))
    )
    days = pd.date_range(first_day, last_day)

    def cut(category: pd.DataFrame) -> pd.DataFrame:
        revenue = category.set_index(pd.to_datetime(category["order_date"]))["revenue"].reindex(days, fill_value=0.0).to_numpy()
        starts = level_runs(revenue, min_days)
        ends = [*starts[1:], len(days)]
        means = pd.Series([revenue[a:b].mean() for a, b in zip(starts, ends, strict=True)])
        return pd.DataFrame(
            {
                "category": category["category"].iloc[0],
                "start_date": days[starts].date,
                "end_date": [days[b - 1].date() for b in ends],
                "days": [b - a for a, b in zip(starts, ends, strict=True)],
                "mean_revenue": means,
                "change": means.diff(),
            }
        )

    # NULL is one group, and a change of NULL is NULL and not NaN
    runs = daily.groupBy("category").applyInPandas(cut, "category string, start_date date, end_date date, days int, mean_revenue double, change double")
    return runs.withColumn("change", F.when(~F.isnan("change"), F.col("change")))
