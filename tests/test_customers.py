"""Waits, buying sequences, revenue levels and undeclared keys against brute force on small made-up tables."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations, product

import numpy as np
import pytest

from spokehouse.plans import breaks, customers, profiling

DAY = dt.date(2025, 1, 1)


def _sales(spark, rows):
    """``(customer, days after DAY, product)`` as cleaned sales lines."""
    lines = [(f"SO{i}", p, c, None if d is None else DAY + dt.timedelta(days=d), 10 * (i % 7)) for i, (c, d, p) in enumerate(rows)]
    return spark.createDataFrame(lines, "sls_ord_num string, sls_prd_key string, sls_cust_id long, sls_order_dt date, sls_sales int")


def test_open_waits_count_as_at_risk(spark):
    rows = [(1, 0, "a"), (1, 0, "b"), (1, 10, "a"), (2, 5, "a"), (3, 0, "a"), (3, 4, "a"), (3, 14, "a"), (None, 1, "a"), (4, None, "a"), (5, 40, "a")]
    got = [tuple(r) for r in customers.time_to_next_order(_sales(spark, rows), DAY + dt.timedelta(days=20)).orderBy("days").collect()]
    # waits: 10 and 10 and 4 ended; 10, 15 and 6 still open
    assert [r[:3] for r in got] == [(4, 6, 1), (10, 4, 2)]
    assert [r[3] for r in got] == pytest.approx([5 / 6, 5 / 12])


def test_sequences_equal_brute_force(spark):
    pick = random.Random(4)
    rows = [(c, pick.randrange(9), pick.choice("abcx")) for c in range(40) for _ in range(pick.randrange(1, 9))]
    products = spark.createDataFrame([("a", "A"), ("b", "B"), ("b", "B2"), ("c", "C"), ("c", None)], "prd_key string, cat_id string")
    number = {"a": {"A"}, "b": {"B", "B2"}, "c": {"C"}}
    days = {}
    for c, d, p in rows:
        if p in number:
            days.setdefault(c, {}).setdefault(d, set()).update(number[p])

    def follows(history, steps):
        left = list(steps)
        for d in sorted(history):
            if left and left[0] in history[d]:
                left.pop(0)
        return not left

    want = {}
    for size in range(1, 6):
        for steps in product(["A", "B", "B2", "C"], repeat=size):
            n = sum(follows(h, steps) for h in days.values())
            if n >= 0.2 * len(days):
                want[" > ".join(steps)] = (size, n, n / len(days))
    assert {r[0]: tuple(r)[1:] for r in customers.buying_sequences(_sales(spark, rows), products).collect()} == want


def test_many_categories_on_one_day_are_single_steps(spark):
    """Every subset of these 40 made-up categories is bought on one day; only sequences over time may be searched."""
    names = [f"c{i:02}" for i in range(40)]
    products = spark.createDataFrame([(n, n.upper()) for n in names], "prd_key string, cat_id string")
    rows = [(c, 0, n) for c in range(5) for n in names] + [(c, 1, "c07") for c in range(5)]
    found = customers.buying_sequences(_sales(spark, rows), products).collect()
    assert {r.sequence for r in found} == {n.upper() for n in names} | {f"{n.upper()} > C07" for n in names}
    assert {(r.customers, r.share) for r in found} == {(5, 1.0)}
    assert customers.buying_sequences(_sales(spark, rows).limit(0), products).count() == 0


def test_later_sales_change_no_estimate(spark):
    pick = random.Random(5)
    rows = [(c, pick.randrange(-900, 300), "a") for c in range(60) for _ in range(1 + c % 9)]
    sales = _sales(spark, rows)
    before = sales.filter(sales.sls_order_dt < DAY)
    expected = lambda df: sorted((r.customer_id, r.orders_before, r.expected_orders, r.expected_value) for r in df.collect())
    full, cut = customers.customer_lifetime_value(sales, DAY), customers.customer_lifetime_value(before, DAY)
    assert [r[:2] for r in expected(full)] == [r[:2] for r in expected(cut)]
    assert np.allclose(np.array(expected(full)), np.array(expected(cut)))
    assert all(r.expected_value >= 0 and r.actual_value == 0 for r in cut.collect())


def test_runs_find_planted_levels_and_none_in_flat_revenue():
    noise = np.random.default_rng(1).normal(0, 5, 300)
    assert breaks.level_runs(np.repeat([100.0, 160.0, 90.0], 100) + noise, 14) == [0, 100, 200]
    assert breaks.level_runs(np.full(300, 123456789.0), 14) == [0]
    assert breaks.level_runs(np.array([5.0]), 14) == [0]
    values, n = np.round(noise[:24] + np.repeat([0, 30], 12)), 24
    penalty = 3 * np.mean(np.diff(values) ** 2) / 2 * np.log(n)
    cuts = [c for k in range(5) for c in combinations(range(4, n - 3), k) if all(b - a >= 4 for a, b in zip((0, *c), (*c, n), strict=True))]
    total = lambda c: sum(((values[a:b] - values[a:b].mean()) ** 2).sum() for a, b in zip((0, *c), (*c, n), strict=True)) + penalty * len(c)
    assert breaks.level_runs(values, 4) == [0, *min(cuts, key=total)]


@pytest.mark.parametrize("sample", [5, 20_000])
def test_keys_and_dependencies_equal_brute_force(spark, monkeypatch, sample):
    monkeypatch.setattr(profiling, "SAMPLE_ROWS", sample)
    pick = random.Random(6)
    columns = ["a", "b", "c", "d"]
    rows = [(i, None if i % 4 == 0 else i % 4, str(pick.randrange(5)) if i % 9 else None, 7) for i in range(60)]
    for data in (rows, [r[1:] + r[1:2] for r in rows]):
        values = lambda s, data=data: len({tuple(r[columns.index(c)] for c in s) for r in data})
        sets = [s for k in range(5) for s in combinations(columns, k)]
        smaller = lambda s: [t for k in range(len(s)) for t in combinations(s, k)]
        keys = {s for s in sets if values(s) == len(data) and not any(values(t) == len(data) for t in smaller(s))}
        holds = lambda s, c: values(s) == values((*s, c))
        want = {("key", s, None) for s in keys}
        want |= {("dependency", s, c) for s in sets for c in columns if c not in s and holds(s, c) and not any(holds(t, c) for t in smaller(s)) and values(s) < len(data)}
        got = profiling.keys_and_dependencies(spark.createDataFrame(data, "a int, b int, c string, d int" if data is rows else "a int, b string, c int, d int"))
        assert {(k, tuple(c for c in columns if c in s), d) for k, s, d in got} == want
    assert profiling.keys_and_dependencies(spark.createDataFrame([(1, 2)], "a int, b int")) == [("key", frozenset(), None)]


def test_tables_without_dependencies_are_asked_once(spark, monkeypatch):
    """Each of these made-up columns varies alone, so one look at the largest sets settles all."""
    monkeypatch.setattr(profiling, "SAMPLE_ROWS", 1)
    asked, search = [], profiling._contradicted
    monkeypatch.setattr(profiling, "_contradicted", lambda df, claims, *slices: asked.append(claims) or search(df, claims, *slices))
    rows = [(0,) * 6, (0,) * 6] + [tuple(int(i == c) for i in range(6)) for c in range(6)]
    assert profiling.keys_and_dependencies(spark.createDataFrame(rows, [f"c{i}" for i in range(6)])) == []
    assert [len(claims) for claims in asked] == [7]


def test_slices_of_a_table_contradict_nothing_that_holds(spark, monkeypatch):
    rows = [(i, i // 2, i // 2 % 5, i % 3) for i in range(60)]
    table = spark.createDataFrame(rows, "a int, b int, c int, d int")
    whole = profiling.keys_and_dependencies(table)
    monkeypatch.setattr(profiling, "SLICE_ROWS", 9)
    assert profiling.keys_and_dependencies(table) == whole
    assert ("key", frozenset("a"), None) in whole and ("dependency", frozenset("b"), "c") in whole
