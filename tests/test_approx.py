"""Approximate measures stay within their stated error of the exact ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from audiencelens.operators import approx
from audiencelens.plans import entrypoints
from tests.conftest import data_dir


def test_distinct_reach_within_five_percent(spark):
    tables = data_dir("sf0.01")
    events = entrypoints.events(spark, tables)
    exact = entrypoints.monthly_interest_reach(spark, tables)
    estimate = approx.approx_interest_reach(events).withColumnRenamed("interactions", "interactions_approx")
    joined = exact.join(estimate, ["interest_id", "month_year"], "full")
    assert joined.where(F.col("customers_approx").isNull() | F.col("customers").isNull()).count() == 0
    assert joined.where(F.col("interactions") != F.col("interactions_approx")).count() == 0
    off = joined.where(F.abs(F.col("customers_approx") - F.col("customers")) > 0.05 * F.col("customers"))
    assert off.count() == 0


def test_quantiles_within_rank_error(spark):
    tables = data_dir("sf0.01")
    clean = entrypoints.clean(spark, tables)
    result = {r["month_year"]: r for r in approx.approx_composition_quantiles(clean).collect()}
    by_month = {}
    for r in clean.select("month_year", "composition").collect():
        by_month.setdefault(r[0], []).append(r[1])
    for month, values in by_month.items():
        values.sort()
        n = len(values)
        row = result[month]
        assert row["rows"] == n
        for q, name in zip(approx.QUANTILES, ["p25", "p50", "p75", "p90"]):
            v = row[name]
            assert v in values
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_heavy_interests_bounds(spark):
    tables = data_dir("sf0.01")
    events = entrypoints.events(spark, tables)
    totals = events.groupBy("month_year").agg(F.count(F.lit(1)).alias("total"))
    exact = events.groupBy("month_year", "interest_id").agg(F.count(F.lit(1)).alias("n")).join(totals, "month_year")
    exact = exact.select("month_year", "interest_id", (100 * F.col("n") / F.col("total")).alias("share"))
    got = approx.approx_heavy_interests(events)
    both = exact.join(got, ["month_year", "interest_id"], "left")
    assert both.where((F.col("share") >= 1.1) & F.col("share_approx").isNull()).count() == 0
    assert both.where((F.col("share") < 0.9) & F.col("share_approx").isNotNull()).count() == 0
    assert both.where(F.abs(F.col("share") - F.col("share_approx")) > 0.1).count() == 0
