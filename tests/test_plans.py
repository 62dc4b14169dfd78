"""Physical plans: no Python in the row path, rank filters trimmed before
the shuffle, and scans that read only the columns they need."""

from __future__ import annotations

import pytest

from audiencelens.plans import entrypoints
from tests.conftest import data_dir

ANALYSES = [
    "monthly_top_interests",
    "ranked_composition",
    "leader_rolling_average",
    "key_reconciliation",
    "composition_index",
    "client_metrics_rebuild",
    "monthly_interest_reach",
    "peak_composition_extremes",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ANALYSES)
def test_no_python_in_the_plan(spark, name):
    text = plan_text(getattr(entrypoints, name)(spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_top_k_is_limited_before_the_shuffle(spark):
    df = entrypoints.monthly_top_interests(spark, data_dir("sf0.001"))
    assert "WindowGroupLimit" in plan_text(df)


def test_dimension_scan_reads_one_column(spark):
    df = entrypoints.dimension_key_counts(spark, data_dir("sf0.001"))
    assert "ReadSchema: struct<id:bigint>" in plan_text(df)
