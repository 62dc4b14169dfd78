"""Loads that repeat, start from nothing or meet text that only looks like a number; ranks within ranges."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from audiencelens.functions.expressions import month_from_text, strict_cast
from audiencelens.operators.ranking import rank_by_ranges
from audiencelens.plans import entrypoints, jobs
from audiencelens.sources.schemas import RAW_SCHEMAS
from tests.fixtures import raw_metrics


@pytest.mark.parametrize("text", ["7\n", " 7", "7 ", "7.0", "", "٧", "1e2"])
def test_only_digits_are_whole_numbers(spark, text):
    row = spark.createDataFrame([(text,)], "c string")
    with pytest.raises(Exception, match="invalid id"):
        row.select(strict_cast("c", "bigint", "id")).collect()


def test_month_text_with_a_line_break_is_an_error(spark):
    with pytest.raises(Exception, match="invalid month text"):
        spark.createDataFrame([("07-2018\n",)], "c string").select(month_from_text("c")).collect()


def test_the_last_delivery_wins_even_if_it_came_before(spark, scratch):
    for name, composition in (("a", 6.0), ("b", 7.0)):
        row = ("7", "2018", "07-2018", "1", composition, 2.0, 1, 90.0)
        raw_metrics(spark, [row]).write.parquet(f"{scratch}/{name}/interest_metrics.parquet")
    found = [jobs.append_metrics_by_month(spark, f"{scratch}/{name}", f"{scratch}/out").first()["composition"] for name in "aba"]
    assert found == [6.0, 7.0, 6.0]


def test_a_stopped_load_goes_on(spark, scratch, monkeypatch):
    rows = [(str(m), "2018", f"{m:02}-2018", "1", float(m), 2.0, 1, 90.0) for m in (7, 8, 9)]
    raw_metrics(spark, rows).write.parquet(f"{scratch}/in/interest_metrics.parquet")
    load = lambda: jobs.append_metrics_by_month(spark, f"{scratch}/in", f"{scratch}/out")
    create, calls = type(spark).createDataFrame, []

    def stops(self, data, schema=None, **more):
        if schema == "month_year date":
            calls.append(data)
            if len(calls) == 2:
                raise RuntimeError("stopped")
        return create(self, data, schema, **more)

    monkeypatch.setattr(type(spark), "createDataFrame", stops)
    with pytest.raises(RuntimeError):
        load()
    assert sorted(r["composition"] for r in load().collect()) == [7.0, 8.0, 9.0]
    assert [data[0][0].month for data in calls] == [7, 8, 8, 9]  # July isn't loaded again


def test_empty_tables_give_empty_results(spark, scratch):
    for name, schema in RAW_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{scratch}/{name}.parquet")
    for name in (
        "monthly_metrics_append interaction_dedup_stream monthly_reach_stream composition_stream ranked_composition interest_trends "
        "interest_overlap customer_next_interests client_reach_plan joining_last_touch member_activity_profile lookalike_customers "
        "client_monthly_report"
    ).split():
        assert getattr(entrypoints, name)(spark, scratch).collect() == [], name


def test_ranks_agree_across_ranges(spark):
    pick = random.Random(3)
    rows = [(dt.date(2018, pick.randint(7, 8), 1), pick.choice([0.0, 0.5, 0.4999, 3.25, pick.uniform(0, 4)])) for _ in range(400)]
    found = rank_by_ranges(spark.createDataFrame(rows, "m date, v double").withColumn("v", F.col("v").cast("decimal(20,9)")), ["m"], "v", 0.5, "r")
    values = [(r["m"], r["v"], r["r"]) for r in found.collect()]
    assert len(values) == 400
    assert all(rank == 1 + sum(m == month and v > value for m, v, _ in values) for month, value, rank in values)
