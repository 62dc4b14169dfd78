"""Laws that hold on any data."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from audiencelens.operators import coverage, leaderboard, quality
from audiencelens.plans import entrypoints
from tests.conftest import data_dir


def test_monthly_counts_sum_to_typed_rows(spark):
    typed = entrypoints.typed(spark, data_dir("odd"))
    total = quality.records_per_month(typed).agg(F.sum("record_count")).first()[0]
    assert total == typed.count()


def test_cumulative_percentage_ends_at_100(spark):
    dist = coverage.coverage_distribution(entrypoints.clean(spark, data_dir("odd"))).collect()
    assert dist[-1]["cumm_percentage"] == 100.0
    assert [r["cumm_percentage"] for r in dist] == sorted(r["cumm_percentage"] for r in dist)


def test_sparse_and_kept_rows_sum_to_clean(spark):
    clean = entrypoints.clean(spark, data_dir("odd"))
    for months in (1, 6, 14):
        sparse = coverage.sparse_row_count(clean, months).first()[0]
        assert sparse + coverage.prune_sparse(clean, months).count() == clean.count()


def test_repartitioning_changes_nothing(spark):
    tables = data_dir("odd")
    clean, dim = entrypoints.clean(spark, tables), entrypoints.dim(spark, tables)
    once = Counter(map(tuple, leaderboard.ranked_composition(clean, dim).collect()))
    shuffled = clean.repartition(7, "composition")
    again = Counter(map(tuple, leaderboard.ranked_composition(shuffled, dim.repartition(3)).collect()))
    assert once == again


def test_list_sizes_never_fall(spark):
    sizes = entrypoints.list_size_by_month(spark, data_dir("odd")).collect()
    by_client = {}
    for r in sorted(sizes, key=lambda r: (r["client_id"], r["month_year"])):
        by_client.setdefault(r["client_id"], []).append(r["list_size"])
    assert all(v == sorted(v) for v in by_client.values())


def test_composition_never_exceeds_reach(spark):
    tables = data_dir("sf0.01")
    comp = entrypoints.composition_index(spark, tables)
    reach = entrypoints.client_interest_reach_share(spark, tables)
    over = comp.join(reach, ["client_id", "month_year"]).where(F.col("composition") > F.col("reach_pct"))
    assert over.count() == 0
