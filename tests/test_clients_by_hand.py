"""Per-client results worked out by hand, and loads that go on after a first delivery."""

from __future__ import annotations

import datetime as dt

import pytest

from audiencelens.operators import audience
from audiencelens.plans import jobs
from audiencelens.sources.schemas import AUDIENCE_MEMBERS, CLIENT_ACCOUNTS, EVENTS, INTEREST_MAP, METRIC_DELIVERIES
from tests.fixtures import raw_metrics

JULY, NOON = dt.date(2018, 7, 1), dt.datetime(2018, 7, 5, 12)


def events(spark, rows):
    found = [(i, client, customer, interest, NOON, NOON, "web", JULY) for i, (client, customer, interest) in enumerate(rows)]
    return spark.createDataFrame(found, EVENTS)


def clients(spark, industries):
    return spark.createDataFrame([(i, f"Client {i}", x, "NL", NOON) for i, x in industries.items()], CLIENT_ACCOUNTS)


def test_large_lists_keep_every_row(spark):
    """One customer of 30,000 rounds to composition 0.00, which leaves no index."""
    members = spark.range(30_000).selectExpr("1L AS client_id", "id AS customer_id", "timestamp_ntz'2018-01-01' AS joined_at")
    reached = [(1, 1, 10)] + [(1, i, 11) for i in range(600)] + [(1, i, 12) for i in range(300)]
    composition = audience.composition_index(events(spark, reached), members, clients(spark, {1: "Food"}))
    rows = {r["interest_id"]: r for r in audience.client_metrics_rebuild(composition).collect()}
    found = {i: (r["composition"], r["index_value"], r["ranking"], r["percentile_ranking"]) for i, r in rows.items()}
    assert found == {11: (2.0, 1.0, 1, 66.67), 12: (1.0, 1.0, 1, 66.67), 10: (0.0, None, 3, 0.0)}


@pytest.fixture()
def composition(spark):
    """Client 1 lists customers 1 to 4, client 2 customers 1 and 2, client 3 customer 9."""
    pairs = [(1, 1), (1, 2), (1, 3), (1, 4), (2, 1), (2, 2), (3, 9)]
    members = spark.createDataFrame([(*p, NOON) for p in pairs], AUDIENCE_MEMBERS)
    seen = [(1, 1, 10), (1, 2, 10), (1, 1, 11), (2, 1, 10), (3, 9, 11)]
    return audience.composition_index(events(spark, seen), members, clients(spark, {1: "Food", 2: "Food", 3: None}))


def test_industry_benchmark(spark, composition):
    found = audience.industry_benchmark(composition, clients(spark, {1: "Food", 2: "Food", 3: None})).collect()
    rows = {r["interest_id"]: (r["industry"], r["clients"], r["composition"], r["all_composition"], r["index_value"]) for r in found}
    assert rows[10] == ("Food", 2, 50.0, pytest.approx(100 / 3), pytest.approx(1.5))
    assert rows[11] == ("Food", 2, 12.5, pytest.approx(125 / 3), pytest.approx(0.3))


def test_delivery_comparison(spark, composition):
    late = NOON + dt.timedelta(days=9)
    rows = [
        (1, "07-2018", 10, 9, 90.0, 9.0, 9, 1.0, NOON),
        (1, "07-2018", 10, 2, 50.5, None, 1, 50.0, late),
        (1, "7-2018", 99, 1, 25.0, 1.0, 2, 0.0, NOON),
    ]
    found = audience.client_delivery_comparison(composition, spark.createDataFrame([*rows, rows[0]], METRIC_DELIVERIES)).collect()
    columns = ("found_in", "delivered_customers", "rebuilt_customers", "composition_diff", "index_diff", "rebuilt_ranking")
    assert {(r["client_id"], r["interest_id"]): tuple(r[c] for c in columns) for r in found} == {
        (1, 10): ("both", 2, 2, 0.5, None, 1),
        (1, 11): ("rebuilt", None, 1, None, None, 2),
        (1, 99): ("delivered", 1, None, None, None, None),
    }


def test_a_second_delivery_adds_and_corrects_months(spark, scratch):
    july, august = ("7", "2018", "07-2018", "1", 6.0, 2.0, 1, 90.0), ("8", "2018", "08-2018", "1", 4.0, 2.0, 2, 70.0)
    raw_metrics(spark, [july]).write.parquet(f"{scratch}/first/interest_metrics.parquet")
    corrected = (*july[:4], 7.0, *july[5:])
    raw_metrics(spark, [corrected, august]).write.parquet(f"{scratch}/second/interest_metrics.parquet")
    compositions = lambda df: sorted((str(r["month_year"]), r["composition"]) for r in df.collect())
    assert compositions(jobs.append_metrics_by_month(spark, f"{scratch}/first", f"{scratch}/out")) == [("2018-07-01", 6.0)]
    for _ in range(2):
        second = jobs.append_metrics_by_month(spark, f"{scratch}/second", f"{scratch}/out")
        assert compositions(second) == [("2018-07-01", 7.0), ("2018-08-01", 4.0)]


def test_a_half_written_merge_is_ignored(spark, scratch):
    batch = lambda ids: spark.createDataFrame([(i, f"Interest {i}", None, NOON, None) for i in ids], INTEREST_MAP)
    jobs.upsert_interest_map(spark, batch(range(60)), scratch)
    # What a merge leaves that stopped before its commit.
    batch([1, 2]).write.parquet(f"{scratch}/version=1")
    assert jobs.current_interest_map(spark, scratch).count() == 60
    assert jobs.upsert_interest_map(spark, batch([70]), scratch).count() == 61
