"""What customers do next: the time to their next order, their value in the coming year, and the order in which they buy."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.session import checkpoint_dir


def _order_days(sales: DataFrame) -> DataFrame:
    """Distinct customer ids and order dates."""
    return sales.select(F.col("sls_cust_id").alias("customer_id"), F.col("sls_order_dt").alias("day")).dropna().distinct()


def time_to_next_order(sales: DataFrame, end_date: dt.date) -> DataFrame:
    """The share of waits for a next order that last longer than each number of days.

    Every order day starts a wait, which ends with the customer's next order day or is still
    open at ``end_date``. Open waits count as at risk for as long as they have lasted, so
    customers who may still come back are neither lost nor taken for lost (the Kaplan-Meier
    estimate). Waits are counted by length before they are put in order, which leaves one
    row per number of days at most.
    """
    by_customer = Window.partitionBy("customer_id").orderBy("day")
    waits = _order_days(sales).filter(F.col("day") <= F.lit(end_date)).withColumn("next", F.lead("day").over(by_customer))
    days = F.datediff(F.coalesce("next", F.lit(end_date)), "day").alias("days")
    lengths = waits.groupBy(days).agg(F.count(F.lit(1)).alias("_waits"), F.count("next").alias("orders"))
    at_least = Window.orderBy(F.col("days").desc())
    ended = lengths.withColumn("at_risk", F.sum("_waits").over(at_least)).filter(F.col("orders") > 0)
    lasting = F.product(1 - F.col("orders") / F.col("at_risk")).over(Window.orderBy("days"))
    return ended.select("days", "at_risk", "orders", lasting.alias("share_waiting"))


#: What is known of a customer at a cutoff, for predicting the time after it.
VALUE_FEATURES = ["orders_last", "value_last", "orders_rate", "value_rate", "orders_recent", "value_recent", "idle"]


def _customers_at(sales: DataFrame, cutoff: dt.date, horizon: int) -> DataFrame:
    """Per customer with an order before ``cutoff``: features from before it, and orders and value in the ``horizon`` days from it on."""
    day, amount = F.col("sls_order_dt"), F.col("sls_sales")
    age = F.datediff(F.lit(cutoff), day)
    periods = {
        "before": age > 0,
        "last": (age > 0) & (age <= horizon),
        "recent": (age > 0) & (age <= horizon / 4),
        "ahead": (age <= 0) & (age > -horizon),
    }
    # one row per order number first, so that orders can be counted without gathering their numbers
    per_order = (
        sales.filter(day.isNotNull() & F.col("sls_cust_id").isNotNull() & (age > -horizon))
        .select(F.col("sls_cust_id").alias("customer_id"), "sls_ord_num", "sls_order_dt", "sls_sales")
        .repartition("customer_id", "sls_ord_num")
        .groupBy("customer_id", "sls_ord_num")
        .agg(
            *[F.count(F.when(when, F.col("sls_ord_num"))).alias(f"_lines_{name}") for name, when in periods.items()],
            *[F.sum(F.when(when, amount)).alias(f"_value_{name}") for name, when in periods.items()],
            F.max(F.when(age > 0, age)).alias("_oldest"),
            F.min(F.when(age > 0, age)).alias("_newest"),
        )
    )
    orders = lambda name: F.count(F.when(F.col(f"_lines_{name}") > 0, 1))
    value = lambda name: F.coalesce(F.sum(f"_value_{name}"), F.lit(0)).cast("long")
    per_customer = (
        per_order.groupBy("customer_id")
        .agg(
            orders("before").alias("orders_before"),
            orders("last").alias("orders_last"),
            orders("recent").alias("orders_recent"),
            F.sum("_value_before").cast("double").alias("_value_before"),
            value("last").alias("value_last"),
            value("recent").alias("value_recent"),
            F.max("_oldest").alias("_tenure"),
            F.min("_newest").alias("_idle"),
            orders("ahead").alias("actual_orders"),
            value("ahead").alias("actual_value"),
        )
        .filter(F.col("orders_before") > 0)
    )
    years = F.greatest(F.col("_tenure") / horizon, F.lit(0.25))
    return per_customer.withColumns(
        {
            "orders_rate": F.col("orders_before") / years,
            "value_rate": F.coalesce("_value_before", F.lit(0.0)) / years,
            "idle": F.log1p("_idle"),
        }
    )


def customer_lifetime_value(sales: DataFrame, cutoff: dt.date, horizon: int = 365) -> DataFrame:
    """Expected orders and revenue of each customer in the ``horizon`` days from ``cutoff`` on, beside the actual revenue.

    What customers did in the last full period before the cutoff, given what was known of
    them when it began, teaches how past orders carry over. Lines from the cutoff on only
    enter ``actual_value``. Without customers in that earlier period the past year is
    expected to repeat itself.
    """
    checkpoint_dir(sales.sparkSession)
    vectors = VectorAssembler(inputCols=VALUE_FEATURES, outputCol="_features")
    earlier = cutoff - dt.timedelta(days=horizon)
    known = vectors.transform(_customers_at(sales.filter(F.col("sls_order_dt") < F.lit(cutoff)), earlier, horizon)).checkpoint()
    now = vectors.transform(_customers_at(sales, cutoff, horizon))
    if known.isEmpty():
        now = now.withColumns({"expected_orders": F.col("orders_last").cast("double"), "expected_value": F.col("value_last").cast("double")})
    else:
        for target in ("orders", "value"):
            fit = LinearRegression(featuresCol="_features", labelCol=f"actual_{target}", predictionCol=f"expected_{target}", regParam=0.01)
            now = fit.fit(known).transform(now)
    expected = [F.greatest(F.col(c), F.lit(0.0)).alias(c) for c in ("expected_orders", "expected_value")]
    return now.select("customer_id", "orders_before", "actual_value", *expected)


#: Customers whose days a task lays out at once when it follows sequences.
CUSTOMERS_AT_ONCE = 5_000

Sequence = tuple[int, ...]


def _next_days(histories: pa.RecordBatch, categories: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The place where each customer's history begins, and from every place that of the next day with each category.

    A history begins one place before its first day. Place 0 stands for no such day.
    """
    days = histories["days"]
    sizes = days.value_lengths().to_numpy()
    ends = np.cumsum(sizes + 1)
    starts = ends - sizes
    bought = np.zeros((int(ends[-1]) + 1, len(categories)), bool)
    places = np.delete(np.arange(1, len(bought)), starts - 1)
    per_day = days.flatten()
    codes = pc.fill_null(pc.index_in(per_day.flatten(), pa.array(categories, pa.string())), -1).to_numpy()
    bought[np.repeat(places, per_day.value_lengths().to_numpy())[codes >= 0], codes[codes >= 0]] = True
    following = np.zeros(bought.shape, np.int32)
    # from the last day to the first, those of all customers side by side
    for back in range(int(sizes.max())):
        at = (ends - back)[sizes > back]
        following[at - 1] = np.where(bought[at], at[:, None], following[at])
    return starts, following


def _count_longer(histories: DataFrame, categories: list[str], steps: dict[Sequence, list[int]], length: int) -> dict[Sequence, int]:
    """How many customers follow each sequence of one step more than ``length``, the longest known to be frequent.

    ``steps`` holds what may come next after each frequent sequence. Only sequences that stay
    frequent without their first step are counted, as no others can be frequent.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[Sequence, np.ndarray] = {}

        def follow(sequence: Sequence, places: np.ndarray, following: np.ndarray) -> None:
            if len(sequence) == length:
                last = steps.get(sequence[1:], [])
                counts[sequence] = counts.get(sequence, 0) + np.count_nonzero(following[places][:, last], axis=0)
                return
            for step in steps.get(sequence, []):
                after = following[places, step]
                follow((*sequence, step), after[after > 0], following)

        for batch in batches:
            for start in range(0, batch.num_rows, CUSTOMERS_AT_ONCE):
                follow((), *_next_days(batch.slice(start, CUSTOMERS_AT_ONCE), categories))
        longer = [([*s, step], int(n)) for s, found in counts.items() for step, n in zip(steps.get(s[1:], []), found, strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array([s for s, _ in longer], pa.list_(pa.int32())), pa.array([n for _, n in longer], pa.int64())], ["steps", "n"])

    counted = histories.mapInArrow(count, "steps array<int>, n long").groupBy("steps").agg(F.sum("n").alias("n"))
    return {tuple(r.steps): r.n for r in counted.collect()}


def buying_sequences(sales: DataFrame, products: DataFrame, min_share: float = 0.2) -> DataFrame:
    """Sequences of product categories that at least ``min_share`` of all customers follow over time.

    A customer follows a sequence by buying its categories in that order, each on a later day
    than the one before. Sequences are found from short to long in one pass over the customers
    per length. A sequence's customers are followed from day to day inside a task, and only
    counts leave it, so what is stored is one list of days per customer.
    """
    categories = products.select(F.col("prd_key").alias("_number"), "cat_id").dropna().distinct()
    lines = sales.select("sls_cust_id", "sls_order_dt", "sls_prd_key").dropna(subset=["sls_cust_id", "sls_order_dt"])
    days = (
        lines.join(categories, F.col("sls_prd_key") == F.col("_number"))
        .groupBy("sls_cust_id", "sls_order_dt")
        .agg(F.collect_set("cat_id").alias("bought"))
    )
    histories = days.groupBy("sls_cust_id").agg(F.sort_array(F.collect_list(F.struct("sls_order_dt", "bought"))).alias("_days"))
    checkpoint_dir(sales.sparkSession)
    histories = histories.select(F.col("_days.bought").alias("days")).checkpoint()
    customers = histories.count()
    buyers = histories.select(F.explode(F.array_distinct(F.flatten("days"))).alias("cat_id")).groupBy("cat_id").count()
    first = {r.cat_id: r["count"] for r in buyers.where(F.col("count") / F.lit(max(customers, 1)) >= min_share).collect()}
    names = sorted(first)
    frequent: dict[Sequence, int] = {(i,): first[name] for i, name in enumerate(names)}
    newest, steps, length = frequent, {}, 0
    while newest:
        for *before, last in newest:
            steps.setdefault(tuple(before), []).append(last)
        length += 1
        longer = _count_longer(histories, names, steps, length)
        newest = {s: n for s, n in longer.items() if n / customers >= min_share}
        frequent = frequent | newest
    rows = [(" > ".join(names[i] for i in s), len(s), n, n / customers) for s, n in frequent.items()]
    return sales.sparkSession.createDataFrame(rows, "sequence string, steps int, customers long, share double")
