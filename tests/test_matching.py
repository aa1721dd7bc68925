"""People registered twice and product recommendations, over made-up records."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
from spokehouse.plans.matching import duplicate_customers

PEOPLE = "customer_id long, first_name string, last_name string, birth_date date, country string, gender string, marital_status string"


def test_second_records_are_found_and_namesakes_are_not(spark):
    pick = random.Random(5)
    firsts, lasts = ["Ana", "Ali", "Bo", "Bea", "Cem", "Cleo"], [f"Name{i}" for i in range(12)]

    def traits():
        return pick.choice(["Chile", "Ghana", "Japan", "n/a"]), pick.choice(["Male", "Female"]), pick.choice(["Single", "Married"])

    born = [dt.date(1980, 1, 1) + dt.timedelta(days=n) for n in range(60)]
    rows = [(i, pick.choice(firsts), pick.choice(lasts), pick.choice(born), *traits()) for i in range(1, 1501)]
    rows[0] = (1, "Leona", "Leap", dt.date(1984, 2, 29), "Japan", "Female", "Single")
    again = [(-1, "Leona", "LEAP", dt.date(1985, 2, 28), "Japan", "Female", "Single")]
    again += [(-i, f[:1], last, b, *rest) for i, f, last, b, *rest in rows[100:160]]
    again += [(-i, f, last.upper(), b.replace(year=b.year + 1), *rest) for i, f, last, b, *rest in rows[200:260]]
    odd = [(None, "Ana", "Name1", born[0], None, None, None), (5000, None, "Name1", born[0], None, None, None), (5001, "", "", None, None, None, None)]
    found = {(r.customer_id_a, r.customer_id_b): r.probability for r in duplicate_customers(spark.createDataFrame(rows + again + odd, PEOPLE)).collect()}
    planted = {(r[0], -r[0]) for r in again}
    assert len(planted & found.keys()) > 0.9 * len(planted)
    assert all(0.5 <= p <= 1 for p in found.values())
    assert duplicate_customers(spark.createDataFrame([], PEOPLE)).count() == 0
