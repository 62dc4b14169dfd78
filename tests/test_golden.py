"""Results on the hand-checkable fixture, worked out from the definitions."""

from __future__ import annotations

import datetime as dt

import pytest

from audiencelens.operators import cleansing, coverage, leaderboard, quality
from tests.fixtures import raw_map, raw_metrics

D = dt.date


@pytest.fixture()
def tables(spark):
    typed = cleansing.typed_metrics(raw_metrics(spark))
    clean = cleansing.drop_incomplete(typed)
    dim = cleansing.clean_interest_map(raw_map(spark))
    return typed, clean, dim


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_clean_dimension(tables):
    _, _, dim = tables
    summaries = {r["id"]: r["interest_summary"] for r in dim.collect()}
    assert len(summaries) == 4 and summaries[2] is None and summaries[3] == "Third"


def test_part_a(tables):
    typed, clean, dim = tables
    assert rows(quality.records_per_month(typed)) == [
        (None, 2), (D(2018, 7, 1), 2), (D(2018, 8, 1), 2), (D(2018, 9, 1), 2), (D(2018, 10, 1), 2), (D(2018, 12, 1), 1)
    ]
    assert quality.undated_rows(typed).count() == 2
    assert rows(quality.cleansing_counts(typed)) == [(11, 9)]
    assert rows(quality.key_reconciliation(clean, dim)) == [(4, 4, 1, 1)]
    assert rows(quality.records_per_interest(clean, dim)) == [(1, 5), (2, 2), (3, 1), (4, 0)]
    detail = quality.interest_detail(clean, dim, 2).collect()
    assert sorted(r["month_year"] for r in detail) == [D(2018, 7, 1), D(2018, 8, 1)]
    assert rows(quality.facts_before_creation(clean, dim)) == [(2,)]
    assert rows(quality.facts_before_creation_month(clean, dim)) == [(1,)]


def test_part_b(tables):
    _, clean, _ = tables
    assert rows(coverage.calendar_coverage(clean)) == [(5, D(2018, 7, 1), D(2018, 12, 1), 5)]
    assert rows(coverage.always_present(clean)) == [(1, 5)]
    assert rows(coverage.coverage_distribution(clean)) == [(5, 1, 25.0), (2, 1, 50.0), (1, 2, 100.0)]
    assert rows(coverage.sparse_row_count(clean)) == [(4,)]
    assert sorted(rows(coverage.interests_per_month(clean))) == [
        (D(2018, 7, 1), 2), (D(2018, 8, 1), 2), (D(2018, 9, 1), 2), (D(2018, 10, 1), 2), (D(2018, 12, 1), 1)
    ]


def test_part_d(tables):
    _, clean, dim = tables
    top = leaderboard.monthly_top_interests(clean, dim)
    assert top.count() == 8 and top.where("interest_id = 9").count() == 0
    assert sorted(rows(leaderboard.top_appearances(top))) == [("Alpha", 5), ("Beta", 3)]
    assert rows(leaderboard.monthly_top_average(top)) == [
        (D(2018, 7, 1), 2.01), (D(2018, 8, 1), 3.0), (D(2018, 9, 1), 3.0), (D(2018, 10, 1), 8.0), (D(2018, 12, 1), 1.01)
    ]


def test_leader_rolling_average(tables):
    _, clean, dim = tables
    assert rows(leaderboard.leader_rolling_average(clean, dim)) == [
        (D(2018, 9, 1), "Alpha", 5.0, 4.0, "Beta: 4.00", "Alpha: 3.00"),
        (D(2018, 10, 1), "Alpha", 8.0, 5.0, "Alpha: 5.00", "Beta: 4.00"),
        (D(2018, 12, 1), "Alpha", 1.01, 4.67, "Alpha: 8.00", "Alpha: 5.00"),
    ]
    narrow = leaderboard.leader_rolling_average(clean, dim, preceding_months=2)
    assert [r["3_months_mov_avg"] for r in narrow.collect()] == [4.0, 5.67, 4.51]


def test_top_interest_churn(spark):
    # A hand-built leaderboard: interests 1 and 2 tie at rank 2 in July, one
    # row is repeated, and October follows August with no September board.
    top = spark.createDataFrame(
        [
            (1, "a", D(2018, 7, 1), 5.0, 1),
            (2, "b", D(2018, 7, 1), 4.0, 2),
            (3, "c", D(2018, 7, 1), 4.0, 2),
            (1, "a", D(2018, 8, 1), 6.0, 1),
            (1, "a", D(2018, 8, 1), 6.0, 1),
            (4, "d", D(2018, 8, 1), 3.0, 2),
            (4, "d", D(2018, 10, 1), 2.0, 1),
        ],
        "interest_id bigint, interest_name string, month_year date, index_compo double, rank_num int",
    )
    assert sorted(rows(leaderboard.top_interest_churn(top))) == [
        (D(2018, 8, 1), D(2018, 7, 1), 2, "left"),
        (D(2018, 8, 1), D(2018, 7, 1), 3, "left"),
        (D(2018, 8, 1), D(2018, 7, 1), 4, "entered"),
        (D(2018, 10, 1), D(2018, 8, 1), 1, "left"),
    ]


def test_coverage_threshold_and_pruning(tables):
    """Interest 1 has five months, 2 has two, 3 and 9 have one each."""
    _, facts, _ = tables
    assert [coverage.coverage_threshold(facts, p).first()[0] for p in (25, 26, 50, 51, 90)] == [5, 2, 2, 1, 1]
    assert sorted(r["interest_id"] for r in coverage.prune_sparse(facts, 2).collect()) == [1, 1, 1, 1, 1, 2, 2]
