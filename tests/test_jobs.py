"""Jobs that write tables: counts, restarts, reruns and batch merges."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from audiencelens.operators import cleansing
from audiencelens.plans import entrypoints, jobs
from audiencelens.sources.tables import read_raw
from tests.conftest import data_dir


def multiset(df):
    return Counter(tuple(r) for r in df.collect())


def test_cleanse_counts_and_laws(spark, scratch):
    tables = data_dir("odd")
    result = jobs.cleanse_interest_metrics(spark, tables, scratch)
    raw_rows = read_raw(spark, tables, "interest_metrics").count()
    assert result.rows_before == raw_rows == result.typed.count()
    assert result.rows_after == result.clean.count()
    incomplete = result.typed.where(~cleansing.is_complete()).count()
    assert result.rows_after + incomplete == raw_rows
    assert result.clean.where(F.col("month_year").isNull()).count() == 0


def test_monthly_append_restarts_without_loss_or_doubles(spark, scratch):
    tables = data_dir("sf0.01")
    expected = multiset(entrypoints.clean(spark, tables))
    clean = entrypoints.clean(spark, tables)
    # State left by a load stopped half-way through a month: some rows of
    # that month are in the target, but the month was never recorded.
    month = clean.agg(F.min("month_year")).first()[0]
    partial = clean.where(F.col("month_year") == month).limit(10)
    partial.write.partitionBy("month_year").parquet(f"{scratch}/clean")
    assert multiset(jobs.append_metrics_by_month(spark, tables, scratch)) == expected
    # A rerun of a finished load changes nothing.
    assert multiset(jobs.append_metrics_by_month(spark, tables, scratch)) == expected


def test_report_rerun_is_identical(spark, scratch):
    tables = data_dir("sf0.001")
    first = multiset(jobs.monthly_interest_report(spark, tables, scratch))
    second = multiset(jobs.monthly_interest_report(spark, tables, scratch))
    assert first == second == multiset(entrypoints.monthly_top_interests(spark, tables))
    written = spark.read.parquet(f"{scratch}/analyses/leader_rolling_average")
    assert multiset(written) == multiset(entrypoints.leader_rolling_average(spark, tables))
