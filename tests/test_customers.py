"""Analyses of customers and their interests, worked out by hand or by plain code."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

import pytest

from audiencelens.operators import audience, interactions, members, overlap, reach, trends
from audiencelens.plans import jobs
from audiencelens.sources.schemas import AUDIENCE_MEMBERS, EVENTS, INTEREST_MAP, INTEREST_METRICS_TYPED
from tests.conftest import data_dir

JULY, NOON = dt.date(2018, 7, 1), dt.datetime(2018, 7, 5, 12)


def at(day: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2018, 7, day, hour)


def had(spark, pairs):
    return spark.createDataFrame(sorted(set(pairs)), "customer_id long, interest_id long")


def events(spark, rows):
    """Rows of client, customer, interest, time and channel; ids count from 0."""
    found = [(i, *row[:4], row[3], row[4], row[3].date().replace(day=1)) for i, row in enumerate(rows)]
    return spark.createDataFrame(found, EVENTS)


# ------------------------------------------------------------ interest overlap


def test_overlap_by_hand(spark):
    """Interest 1 has customers 1-4, interest 2 has 3-5 and interest 3 has 5 only."""
    pairs = [(1, 1), (2, 1), (3, 1), (4, 1), (3, 2), (4, 2), (5, 2), (5, 3)]
    found = {(r["interest_a"], r["interest_b"]): r for r in overlap.interest_overlap(had(spark, pairs)).collect()}
    assert set(found) == {(1, 2), (2, 3)}
    assert tuple(found[1, 2])[2:] == (4, 3, 2, 0.4, pytest.approx(2 * 5 / 12))
    assert tuple(found[2, 3])[2:] == (3, 1, 1, 0.333333, pytest.approx(5 / 3))
    some = overlap.interest_overlap(had(spark, pairs), min_support=0.4).collect()
    assert [(r["interest_a"], r["interest_b"]) for r in some] == [(1, 2)]


@pytest.mark.parametrize("block", [1, 3, 128])
def test_long_lists_lose_no_pair(spark, block):
    pick = random.Random(block)
    lists = {c: pick.sample(range(40), pick.randint(1, 5)) for c in range(30)} | {99: range(40), 98: range(3, 40)}
    shared = overlap.shared_counts(had(spark, [(c, i) for c, ids in lists.items() for i in ids]), block).collect()
    found = {(r["interest_a"], r["interest_b"]): r["shared_customers"] for r in shared}
    assert len(found) == len(shared)
    assert found == {(a, b): sum(a in ids and b in ids for ids in lists.values()) for a, b in combinations(range(40), 2)}


def test_next_interests_by_hand(spark):
    pairs = [(1, 1), (1, 2), (2, 1), (2, 3), (3, 4)]
    links = [(1, 2, 0.5), (1, 3, 0.25), (2, 3, 0.25), (2, 5, 0.25), (3, 5, 0.25)]
    linked = spark.createDataFrame(links, "interest_a long, interest_b long, jaccard double")
    names = spark.createDataFrame([(3, "Tea", None, NOON, NOON)], INTEREST_MAP)
    rows = overlap.customer_next_interests(had(spark, pairs), linked, names, k=1).collect()
    # Customer 1 scores interest 3 twice; customer 3's interest is in no pair.
    assert sorted(map(tuple, rows)) == [(1, 1, 3, "Tea", 0.5), (2, 1, 2, None, 0.75)]
    all_rows = overlap.customer_next_interests(had(spark, pairs), linked, names).collect()
    assert not {(r["customer_id"], r["interest_id"]) for r in all_rows} & set(pairs)
    assert [r["interest_id"] for r in sorted(all_rows, key=lambda r: r["rank_num"]) if r["customer_id"] == 1] == [3, 5]


# ------------------------------------------------------------------ reach plan


def plain_plan(customers: dict[int, set], k: int) -> list[tuple]:
    left, found = dict(customers), []
    for _ in range(k):
        counts = {i: sum(i in ids for ids in left.values()) for ids in left.values() for i in ids}
        if not counts:
            break
        best = max(counts, key=lambda i: (counts[i], -i))
        found.append((best, counts[best]))
        left = {c: ids for c, ids in left.items() if best not in ids}
    return found


def test_reach_plan_is_greedy(spark):
    pick = random.Random(6)
    lists = {client: {c: set(pick.sample(range(12), pick.randint(1, 4))) for c in range(size)} for client, size in ((1, 40), (2, 3), (3, 90))}
    rows = [(client, c, i, NOON, "web") for client, people in lists.items() for c, ids in people.items() for i in ids]
    rows += [(1, 777, 5, NOON, "web"), *rows[:4]]  # not on the list; repeated
    listed = spark.createDataFrame([(client, c, NOON) for client, people in lists.items() for c in people], AUDIENCE_MEMBERS)
    sizes = spark.createDataFrame([(1, 80), (2, 3), (3, 90), (4, 0)], "client_id long, list_size long")
    customers = reach.reached_interests(events(spark, rows), listed)
    found = [tuple(r) for r in reach.client_reach_plan(customers, sizes, k=4).orderBy("client_id", "step").collect()]
    for client, people in lists.items():
        mine = [row for row in found if row[0] == client]
        assert [(row[2], row[3]) for row in mine] == plain_plan(people, 4)
        assert [row[4] for row in mine] == [sum(row[3] for row in mine[: i + 1]) for i in range(len(mine))]
    assert found[0][5] == round(100 * found[0][4] / 80, 2)
    assert reach.client_reach_plan(customers.where("client_id = 9"), sizes).count() == 0


# --------------------------------------------------------------------- members


def test_last_touch_by_hand(spark):
    joined = [(1, 1, at(10)), (1, 1, at(20)), (1, 2, at(10)), (2, 1, at(10)), (1, 3, at(10))]
    rows = [
        (1, 1, 7, at(8), "web"),
        (1, 1, 8, at(9), None),
        (1, 1, 9, at(9), "app"),  # same time, greater event id
        (1, 1, 5, at(10), "web"),  # not before joining
        (1, 1, 5, at(15), "web"),  # before the second joining only
        (1, 2, 5, at(11), "web"),
        (2, 1, 6, at(1), None),
        (3, 3, 6, at(1), "web"),  # another client
    ]
    found = members.joining_last_touch(events(spark, rows), spark.createDataFrame(joined, AUDIENCE_MEMBERS)).collect()
    assert sorted(tuple(r)[:2] + tuple(r)[3:] for r in found) == [
        (1, 1, 2, at(9), 9, "app"), (1, 2, None, None, None, None), (1, 3, None, None, None, None), (2, 1, 6, at(1), 6, None),
    ]
    assert all(r["joined_at"] == at(10) for r in found)


def test_activity_by_hand(spark):
    listed = spark.createDataFrame([(1, 1, at(10)), (1, 1, at(3)), (1, 2, at(10))], AUDIENCE_MEMBERS)
    august = dt.datetime(2018, 8, 2)
    rows = [(1, 1, 9, at(1), "web"), (1, 1, 4, at(2), "app"), (1, 1, 9, august, None), (1, 1, 4, at(5), None), (2, 1, 9, at(1), "web")]
    found = members.member_activity_profile(events(spark, rows), listed).collect()
    assert sorted(map(tuple, found)) == [
        (1, 1, at(3), 4, 2, 2, august, 4, "app"),
        (1, 2, at(10), 0, 0, 0, None, None, None),
    ]


def test_tasks_stay_small_when_events_grow(spark, monkeypatch):
    """More events get more tasks, whatever Spark's setting is, and the same results."""
    pick = random.Random(2)
    rows = [(pick.randint(1, 3), pick.randint(1, 9), pick.randint(1, 4), at(pick.randint(1, 28)), pick.choice(["web", "app"])) for _ in range(200)]
    seen = events(spark, rows)
    assert interactions.event_partitions(seen) is None
    monkeypatch.setattr(interactions, "TASK_EVENTS", 20)
    n = interactions.event_partitions(seen)
    assert n == 11 and interactions.first_delivery(seen.drop("month_year"), n).rdd.getNumPartitions() == n
    found = interactions.monthly_interest_reach(seen, n).collect()
    of = lambda i: [row for row in rows if row[2] == i]
    assert sorted(map(tuple, found)) == [
        (i, JULY, len(of(i)), len({row[1] for row in of(i)}), len({row[0] for row in of(i)})) for i in range(1, 5)
    ]


def test_profiles_use_the_partitions_given(spark, capsys):
    seen = events(spark, [(1, 1, i % 3, at(1 + i), "web") for i in range(9)] + [(1, 2, 7, at(3), None)])
    listed = spark.createDataFrame([(1, c, NOON) for c in (1, 2, 3)], AUDIENCE_MEMBERS)
    found = members.member_activity_profile(seen, listed, 11)
    found.explain()
    # Once by what is counted and once by customer.
    assert capsys.readouterr().out.count(", 11), REPARTITION_BY_NUM") == 2
    assert sorted(map(tuple, found.collect())) == [
        (1, 1, NOON, 9, 1, 3, at(9), 0, "web"), (1, 2, NOON, 1, 1, 1, at(3), 7, None), (1, 3, NOON, 0, 0, 0, None, None, None)
    ]


def test_lookalike_scores_are_not_shuffled_to_the_lists(spark, capsys):
    """A score for each customer and client is far more than the customers' interests."""
    listed = spark.createDataFrame([(1, 1, NOON), (2, 2, NOON)], AUDIENCE_MEMBERS)
    members.lookalike_customers(had(spark, [(1, 1), (2, 2), (3, 1), (3, 2)]), listed).explain()
    plan = capsys.readouterr().out
    assert "WindowGroupLimit" in plan and "LeftAnti" not in plan


def test_lookalikes_are_found(spark):
    """Client 1's customers like interests 1-4 and client 2's like 5-8; of the others, 900-909 resemble client 1's."""
    pick = random.Random(4)
    pairs = []
    for customer in range(400):
        own = range(1, 5) if customer < 100 else range(5, 9) if customer < 200 else range(9, 40)
        pairs += [(customer, i) for i in pick.sample(own, 3)] + [(customer, 50)]
    pairs += [(900 + n, i) for n in range(10) for i in pick.sample(range(1, 5), 3)]
    listed = spark.createDataFrame([(1 + c // 100, c, NOON) for c in range(200)], AUDIENCE_MEMBERS)
    rows = members.lookalike_customers(had(spark, pairs), listed, k=10).collect()
    first = sorted((r["rank_num"], r["customer_id"]) for r in rows if r["client_id"] == 1)
    assert [rank for rank, _ in first] == list(range(1, 11)) and {c for _, c in first} == set(range(900, 910))
    assert not any(r["client_id"] == 1 + r["customer_id"] // 100 for r in rows)
    assert members.lookalike_customers(had(spark, pairs), listed.limit(0)).count() == 0


# ---------------------------------------------------------------------- trends


def test_trends_by_hand(spark):
    month = lambda m: dt.date(2018, m, 1)
    facts = [(1, 7, 2.0), (1, 8, 4.0), (1, 8, 3.0), (1, 8, 4.0), (2, 7, 5.0), (2, 10, 8.0), (3, 7, 0.3), (3, 8, 0.3), (3, 10, 0.3), (4, 7, 1.0)]
    rows = [(m, 2018, month(m), i, y, 1.0, 1, 1.0) for i, m, y in facts]
    found = trends.interest_trends(spark.createDataFrame(rows, INTEREST_METRICS_TYPED))
    # Interest 2 skips two months; the forecast is for November throughout.
    assert sorted(map(tuple, found.collect())) == [(1, 2, 2.0, 10.0), (2, 2, 1.0, 9.0), (3, 3, 0.0, 0.3)]
    three = trends.interest_trends(spark.createDataFrame(rows, INTEREST_METRICS_TYPED), min_months=3)
    assert [r["interest_id"] for r in three.collect()] == [3]


# -------------------------------------------------------------- monthly report


def test_scorecard_by_hand(spark):
    august = dt.date(2018, 8, 1)
    seen = events(spark, [(1, 1, 5, NOON, "web"), (1, 1, 5, dt.datetime(2018, 8, 3), "web")])
    sizes = spark.createDataFrame([(1, "One", 4), (2, "Two", 0)], "client_id long, client_name string, list_size long")
    share = spark.createDataFrame([(1, JULY, 3, 75.0)], "client_id long, month_year date, active_customers long, reach_pct double")
    metrics = spark.createDataFrame(
        [(1, JULY, 5, None, 9.0), (1, JULY, 6, 1.5, 2.0), (1, JULY, 8, 1.5, 3.0), (1, JULY, 7, 1.5, 3.0)],
        "client_id long, month_year date, interest_id long, index_value double, composition double",
    )
    assert sorted(map(tuple, audience.client_scorecard(seen, sizes, share, metrics).collect())) == [
        (1, "One", JULY, 4, 3, 75.0, 4, 7), (1, "One", august, 4, 0, 0.0, 0, None),
        (2, "Two", JULY, 0, 0, 0.0, 0, None), (2, "Two", august, 0, 0, 0.0, 0, None),
    ]


def test_a_rerun_of_the_client_report_changes_nothing(spark, scratch):
    names = ["interactions/events", "interactions/quarantine", "interest_map"] + [
        f"analyses/{name}"
        for name in (
            "audience_list_sizes client_metrics_rebuild client_top_interests client_volatile_interests "
            "client_leader_rolling_average client_interest_reach_share non_member_interactions"
        ).split()
    ]
    read = lambda: {name: sorted(map(repr, spark.read.parquet(f"{scratch}/{name}").collect())) for name in names}
    first = sorted(map(repr, jobs.client_monthly_report(spark, data_dir("sf0.001"), scratch).collect()))
    tables = read()
    assert sorted(map(repr, jobs.client_monthly_report(spark, data_dir("sf0.001"), scratch).collect())) == first
    assert read() == tables and all(tables.values())
