"""Validation, redelivery merge and audits of the interaction feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from audiencelens.operators import audience, interactions
from audiencelens.plans import entrypoints, jobs
from audiencelens.sources.schemas import CLIENT_ACCOUNTS, INTEREST_MAP, INTERACTIONS
from tests.conftest import data_dir

T = dt.datetime


def small_tables(spark):
    # Made-up interactions for the test: event 1 is redelivered with a later
    # and an earlier ingestion, event 2 has copies in two months, and rows
    # 10-14 each fail one check.
    rows = [
        (1, 100, 7, 5, T(2018, 7, 3), T(2018, 7, 4), " Web"),
        (1, 100, 7, 5, T(2018, 7, 3), T(2018, 7, 9), "web"),
        (1, 100, 7, 5, T(2018, 7, 3), T(2018, 7, 3, 12), "WEB "),
        (2, 100, 8, 5, T(2018, 8, 31, 23), T(2018, 9, 2), "app"),
        (2, 100, 8, 5, T(2018, 9, 1, 1), T(2018, 9, 1, 2), None),
        (10, 100, 7, None, T(2018, 7, 3), T(2018, 7, 4), "web"),
        (11, 100, 7, 5, T(2018, 7, 3), None, "web"),
        (12, 100, 7, 5, T(1970, 1, 1), T(2018, 7, 4), "web"),
        (13, 100, 7, 6, T(2018, 7, 3), T(2018, 7, 4), "web"),
        (14, 101, 7, 5, T(2018, 7, 3), T(2018, 7, 4), "web"),
    ]
    raw = spark.createDataFrame(rows, INTERACTIONS)
    imap = spark.createDataFrame([(5, "Five", None, T(2016, 1, 1), None)], INTEREST_MAP)
    accounts = spark.createDataFrame([(100, "Client", None, "GB", T(2015, 1, 1))], CLIENT_ACCOUNTS)
    return raw, imap, accounts


def test_reject_reasons_in_order(spark):
    raw, imap, accounts = small_tables(spark)
    reasons = {
        r["event_id"]: r["reason"] for r in interactions.quarantine(raw, imap, accounts).collect()
    }
    assert reasons == {
        10: "null_interest",
        11: "null_ingested",
        12: "out_of_span",
        13: "unknown_interest",
        14: "unknown_client",
    }


def test_first_delivery_wins(spark):
    raw, imap, accounts = small_tables(spark)
    got = {r["event_id"]: r for r in interactions.clean_events(raw, imap, accounts).collect()}
    assert set(got) == {1, 2}
    assert got[1]["ingested_at"] == T(2018, 7, 3, 12) and got[1]["channel"] == "web"
    assert got[2]["month_year"] == dt.date(2018, 9, 1) and got[2]["channel"] is None


def test_repeating_input_changes_nothing(spark):
    raw, imap, accounts = small_tables(spark)
    once = interactions.clean_events(raw, imap, accounts)
    twice = interactions.clean_events(raw.unionByName(raw), imap, accounts)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_load_job_partitions_and_balances(spark, scratch):
    tables = data_dir("odd")
    loaded = jobs.load_interactions(spark, tables, scratch)
    raw_rows = spark.read.parquet(f"{tables}/interactions.parquet").count()
    passing = interactions.with_reject_reason(
        spark.read.parquet(f"{tables}/interactions.parquet"),
        spark.read.parquet(f"{tables}/interest_map.parquet"),
        spark.read.parquet(f"{tables}/client_accounts.parquet"),
    ).where(F.col("reason").isNull()).count()
    assert passing + loaded.quarantine.count() == raw_rows
    assert loaded.events.select("event_id").distinct().count() == loaded.events.count()
    months = {p.name for p in __import__("pathlib").Path(f"{scratch}/events").iterdir() if p.is_dir()}
    assert months and all(m.startswith("month_year=") for m in months)


def test_redelivery_audit_counts_content(spark):
    raw, _, _ = small_tables(spark)
    audit = {r["event_id"]: r for r in interactions.redelivery_audit(raw).collect()}
    # The raw channel texts differ, so the three copies are three contents.
    assert audit[1]["copies"] == 3 and audit[1]["distinct_content"] == 3
    assert audit[1]["first_ingested"] == T(2018, 7, 3, 12) and audit[1]["last_ingested"] == T(2018, 7, 9)
    assert audit[2]["distinct_content"] == 2


def test_heavy_interest_counts_are_exact(spark):
    tables = data_dir("sf0.01")
    reach = entrypoints.monthly_interest_reach(spark, tables)
    events = entrypoints.events(spark, tables)
    hot = reach.groupBy("interest_id").agg(F.sum("interactions").alias("n")).orderBy(F.desc("n")).first()
    assert hot["n"] == events.where(F.col("interest_id") == hot["interest_id"]).count()


def test_list_retention_by_cohort(spark):
    # Made-up members: customer 11 joined twice (the earlier joining sets the
    # cohort), customer 13 has no joining time, customer 12 joined in August.
    members = spark.createDataFrame(
        [
            (1, 10, dt.datetime(2018, 7, 3)),
            (1, 11, dt.datetime(2018, 8, 20)),
            (1, 11, dt.datetime(2018, 7, 30)),
            (1, 12, dt.datetime(2018, 8, 1)),
            (1, 13, None),
        ],
        "client_id bigint, customer_id bigint, joined_at timestamp_ntz",
    )
    # Made-up events: 10 twice in August (one customer), 12 in July before
    # joining (no cohort month yet), 13 without a cohort, 99 not listed.
    events = spark.createDataFrame(
        [
            (1, 10, dt.date(2018, 7, 1)),
            (1, 10, dt.date(2018, 8, 1)),
            (1, 10, dt.date(2018, 8, 1)),
            (1, 11, dt.date(2018, 9, 1)),
            (1, 12, dt.date(2018, 7, 1)),
            (1, 12, dt.date(2018, 9, 1)),
            (1, 13, dt.date(2018, 9, 1)),
            (1, 99, dt.date(2018, 9, 1)),
        ],
        "client_id bigint, customer_id bigint, month_year date",
    )
    got = sorted(tuple(r) for r in audience.list_retention(events, members).collect())
    assert got == [
        (1, dt.date(2018, 7, 1), dt.date(2018, 7, 1), 0, 2, 1, 50.0),
        (1, dt.date(2018, 7, 1), dt.date(2018, 8, 1), 1, 2, 1, 50.0),
        (1, dt.date(2018, 7, 1), dt.date(2018, 9, 1), 2, 2, 1, 50.0),
        (1, dt.date(2018, 8, 1), dt.date(2018, 9, 1), 1, 1, 1, 100.0),
    ]
