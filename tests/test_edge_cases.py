"""One change to the hand-checkable fixture per case: ties, repeats, nulls
and errors."""

from __future__ import annotations

import datetime as dt

import pytest

from audiencelens.operators import cleansing, coverage, leaderboard, quality
from tests.fixtures import GOLDEN_MAP, GOLDEN_METRICS, raw_map, raw_metrics

D = dt.date


def clean_of(spark, metric_rows):
    return cleansing.clean_metrics(raw_metrics(spark, metric_rows))


def dim_of(spark, map_rows=None):
    return cleansing.clean_interest_map(raw_map(spark, map_rows))


def test_null_ranking_is_dropped_but_not_undated(spark):
    rows = GOLDEN_METRICS + [("7", "2018", "07-2018", "3", 1.0, 1.0, None, 1.0)]
    typed = cleansing.typed_metrics(raw_metrics(spark, rows))
    assert cleansing.drop_incomplete(typed).count() == 9
    assert quality.undated_rows(typed).count() == 2


def test_nan_composition_is_kept(spark):
    rows = GOLDEN_METRICS + [("7", "2018", "07-2018", "3", float("nan"), 1.0, 3, 1.0)]
    assert clean_of(spark, rows).count() == 10


def test_orphan_rows_count_per_row_but_ids_once(spark):
    rows = GOLDEN_METRICS + [("12", "2018", "12-2018", "9", 3.0, 1.0, 2, 5.0)]
    clean, dim = clean_of(spark, rows), dim_of(spark)
    assert quality.key_reconciliation(clean, dim).first()["not_in_imap"] == 2
    unmatched = [tuple(r) for r in quality.unmatched_keys(clean, dim).collect()]
    assert sorted(unmatched) == [(4, "interest_metrics"), (9, "interest_map")]


def test_repeated_dimension_row(spark):
    clean = clean_of(spark, GOLDEN_METRICS)
    dim = dim_of(spark, GOLDEN_MAP + [GOLDEN_MAP[0]])
    per_interest = dict(tuple(r) for r in quality.records_per_interest(clean, dim).collect())
    assert per_interest[1] == 10
    assert dict(tuple(r) for r in quality.dimension_key_counts(dim).collect())[1] == 2


def test_repeated_fact_leaves_part_d_unchanged(spark):
    dim = dim_of(spark)
    once = leaderboard.ranked_composition(clean_of(spark, GOLDEN_METRICS), dim)
    twice = leaderboard.ranked_composition(clean_of(spark, GOLDEN_METRICS + [GOLDEN_METRICS[0]]), dim)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_close_ratios_share_a_value_not_a_rank(spark):
    rows = [
        ("1", "2019", "01-2019", "1", 3.001, 1.0, 1, 1.0),
        ("1", "2019", "01-2019", "2", 3.004, 1.0, 1, 1.0),
    ]
    ranked = leaderboard.ranked_composition(clean_of(spark, rows), dim_of(spark))
    assert sorted((r["interest_id"], r["index_compo"], r["rank_num"]) for r in ranked.collect()) == [
        (1, 3.0, 2), (2, 3.0, 1)
    ]


def test_tied_leaders_enter_the_lags_in_id_order(spark):
    rows = [
        ("1", "2019", "01-2019", "1", 4.0, 1.0, 1, 1.0),
        ("1", "2019", "01-2019", "2", 4.0, 1.0, 1, 1.0),
        ("2", "2019", "02-2019", "1", 6.0, 1.0, 1, 1.0),
        ("3", "2019", "03-2019", "2", 8.0, 1.0, 1, 1.0),
    ]
    rolled = leaderboard.leader_rolling_average(clean_of(spark, rows), dim_of(spark))
    got = [tuple(r) for r in rolled.collect()]
    assert got == [
        (D(2019, 2, 1), "Alpha", 6.0, 4.67, "Beta: 4.00", "Alpha: 4.00"),
        (D(2019, 3, 1), "Beta", 8.0, 5.5, "Alpha: 6.00", "Beta: 4.00"),
    ]


def test_zero_index_is_an_error(spark):
    rows = GOLDEN_METRICS + [("7", "2018", "07-2018", "1", 1.0, 0.0, 3, 1.0)]
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO|divide"):
        leaderboard.ranked_composition(clean_of(spark, rows), dim_of(spark)).collect()


def test_month_text(spark):
    ok = cleansing.typed_metrics(raw_metrics(spark, [("7", "2018", "7-2018", "1", 1.0, 1.0, 1, 1.0)]))
    assert ok.first()["month_year"] == D(2018, 7, 1)
    bad = cleansing.typed_metrics(raw_metrics(spark, [("13", "2018", "13-2018", "1", 1.0, 1.0, 1, 1.0)]))
    with pytest.raises(Exception, match="invalid month text"):
        bad.collect()


def test_bad_id_text_is_an_error(spark):
    bad = cleansing.typed_metrics(raw_metrics(spark, [("7", "2018", "07-2018", "x1", 1.0, 1.0, 1, 1.0)]))
    with pytest.raises(Exception, match="invalid interest_id"):
        bad.collect()


def test_no_facts(spark):
    clean, dim = clean_of(spark, []), dim_of(spark)
    counts = quality.cleansing_counts(cleansing.typed_metrics(raw_metrics(spark, [])))
    assert [tuple(r) for r in counts.collect()] == [(0, 0)]
    assert [tuple(r) for r in coverage.calendar_coverage(clean).collect()] == [(0, None, None, None)]
    assert [tuple(r) for r in coverage.coverage_threshold(clean).collect()] == [(None,)]
    assert quality.facts_before_creation(clean, dim).first()[0] == 0
    assert leaderboard.monthly_top_interests(clean, dim).count() == 0


def test_month_consistency(spark):
    rows = [
        ("7", "2018", "07-2018", "1", 1.0, 1.0, 1, 1.0),
        ("8", "2018", "07-2018", "1", 1.0, 1.0, 1, 1.0),
        ("7", "NULL", "07-2018", "1", 1.0, 1.0, 1, 1.0),
        ("NULL", "NULL", "NULL", "1", 1.0, 1.0, 1, 1.0),
        ("7", "2019", "7-2018", "1", 1.0, 1.0, 1, 1.0),
    ]
    flagged = cleansing.month_consistency_check(raw_metrics(spark, rows))
    assert sorted((r["_month"], r["_year"], r["reason"]) for r in flagged.collect()) == [
        ("7", "2019", "mismatch"), ("7", "NULL", "partial"), ("8", "2018", "mismatch")
    ]
