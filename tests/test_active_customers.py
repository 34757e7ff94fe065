"""Active customers per day against a count over every customer and day."""

from __future__ import annotations

import datetime as dt
import random

from retailhouse.operators import behaviour


def test_customer_flow_equals_a_day_by_day_count(spark):
    rng, start = random.Random(4), dt.date(2020, 1, 1)
    orders = [(c, rng.randrange(60)) for c in range(12) for _ in range(rng.randint(1, 5))]
    # gaps of exactly the window and of a day more, and a repeated row
    orders += [(20, 3), (20, 10), (21, 3), (21, 11), (21, 11)]
    dates = spark.createDataFrame([(n, start + dt.timedelta(n)) for n in range(60)], "DateKey int, FullDate date")
    fact = spark.createDataFrame(orders + [(30, None)], "CustomerKey long, DateKey int")
    found = [tuple(r) for r in behaviour.active_customer_flow(fact, dates, window=7).orderBy("Day").collect()]

    expected, before, ever = [], set(), set()
    for day in range(min(d for _, d in orders), max(d for _, d in orders) + 1):
        active = {c for c, d in orders if day - 7 < d <= day}
        expected.append((start + dt.timedelta(day), len(active), len(active - ever), len((active & ever) - before), len(before - active)))
        before, ever = active, ever | active
    assert found == expected


def test_customer_flow_without_orders_is_empty(spark):
    fact = spark.createDataFrame([], "CustomerKey long, DateKey int")
    dates = spark.createDataFrame([], "DateKey int, FullDate date")
    assert behaviour.active_customer_flow(fact, dates).isEmpty()
