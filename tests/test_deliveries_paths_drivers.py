"""Delivery versions, interest paths and drivers of the average, worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from audiencelens.operators import paths, trends
from audiencelens.plans import jobs
from audiencelens.sources.schemas import CLIENT_ACCOUNTS, EVENTS, INTEREST_METRICS_TYPED, METRIC_DELIVERIES

JULY, AUGUST, OCTOBER = dt.date(2018, 7, 1), dt.date(2018, 8, 1), dt.date(2018, 10, 1)


def day(n: int) -> dt.datetime:
    return dt.datetime(2018, 8, n)


def delivery(n: int, customers: int | None, month: str = "07-2018", client: int = 1):
    return client, month, 5, customers, 1.0, 1.0, 1, 50.0, day(n)


def versions(table):
    return sorted((r["month_year"], r["version"], r["customers"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day) for r in table.collect())


def test_versions_do_not_depend_on_the_split_into_loads(spark, scratch):
    accounts = spark.createDataFrame([(1, "One", None, None, day(1))], CLIENT_ACCOUNTS)
    # Day 2 repeats day 1, day 3 has two rows, day 5 brings the first figures back.
    rows = [delivery(1, 10), delivery(2, 10), delivery(3, None), delivery(3, 12), delivery(5, 10), delivery(4, None, "08-2018")]
    bad = [delivery(1, 1, "7-2018"), delivery(1, 1, "13-2018"), delivery(1, 1, "07-2018\n"), delivery(1, 1, client=2)]
    want = [(JULY, 1, 10, 1, 3), (JULY, 2, 12, 3, 5), (JULY, 3, 10, 5, None), (AUGUST, 1, None, 4, None)]
    load = lambda out, part, name: jobs.load_deliveries(spark.createDataFrame(part, METRIC_DELIVERIES), accounts, f"{scratch}/{out}", name)
    assert versions(load("whole", rows + bad + rows, "a")) == want
    reasons = [r["reason"] for r in spark.read.parquet(f"{scratch}/whole/quarantine").collect()]
    assert sorted(reasons) == ["bad_month"] * 3 + ["unknown_client"]
    load("parts", rows[2:4] + bad, "b")
    load("parts", rows[4:], "c")
    assert versions(load("parts", rows[:2], "a")) == want
    assert versions(load("parts", rows[4:], "c")) == want  # a repeated load
    assert versions(load("none", [], "a")) == []


def arrived(spark, orders):
    """Each customer comes to the interests in the given order, and to the first again at the end."""
    rows = []
    for customer, interests in orders.items():
        for n, interest in enumerate([*interests, interests[0]]):
            rows.append((len(rows), 1, customer, interest, day(n + 1), day(n + 1), "web", AUGUST))
    return spark.createDataFrame(rows, EVENTS)


def test_paths_by_hand(spark):
    came = arrived(spark, {1: [1, 2, 3], 2: [1, 4, 2, 3], 3: [2, 1], 4: [3, 1, 2], 5: [9]})
    found = {r["path"]: (r["length"], r["customers"], r["confidence"]) for r in paths.interest_paths(came, lambda df, _: df).collect()}
    # Interest 1 has four customers, 2 has four, and 1 then 2 has three.
    assert found == {
        "1>2": (2, 3, 0.75),
        "1>3": (2, 2, 0.5),
        "2>3": (2, 2, 0.5),
        "1>2>3": (3, 2, pytest.approx(2 / 3)),
    }
    some = paths.interest_paths(came, lambda df, _: df, min_support=0.6, max_length=2).collect()
    assert [r["path"] for r in some] == ["1>2"]
    assert paths.interest_paths(came.limit(0), lambda df, _: df).count() == 0


def test_drivers_add_up_to_the_change_of_the_mean(spark):
    facts = [(JULY, 1, 4.0), (JULY, 2, 2.0), (JULY, 3, 9.0), (OCTOBER, 1, 5.0), (OCTOBER, 2, 3.0), (OCTOBER, 4, 1.0)]
    rows = [(m.month, m.year, m, i, value, 1.0, 1, 1.0) for m, i, value in facts]
    clean = spark.createDataFrame(rows + rows[:1], INTEREST_METRICS_TYPED)
    found = {r["interest_id"]: tuple(r)[2:] for r in trends.average_composition_drivers(clean).collect()}
    assert found == {
        1: ("kept", 4.0, 5.0, 0.5),
        2: ("kept", 2.0, 3.0, 0.5),
        3: ("left", 9.0, None, -2.0),  # (3 - 9) / 3
        4: ("entered", None, 1.0, -1.0),  # (1 - 4) / 3
    }
    assert sum(row[3] for row in found.values()) == 9 / 3 - 15 / 3
    apart = clean.where("month_year = '2018-07-01' AND interest_id = 1 OR interest_id = 4")
    assert trends.average_composition_drivers(apart).count() == 0
