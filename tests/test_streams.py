"""The interaction streams end equal to the batch results, across restarts
and replayed micro-batches."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from audiencelens.plans import entrypoints
from audiencelens.sources.schemas import EVENTS, INTERACTIONS
from audiencelens.streaming import interactions as streams
from tests.conftest import data_dir

REACH = ["interest_id", "month_year", "interactions", "customers", "clients"]
COMPOSITION = ["client_id", "interest_id", "month_year", "customers", "composition", "index_value"]


def split_feed(tables_dir: str, folder: str, parts: int) -> list[str]:
    """Cut the stored feed into ``parts`` files in stored order."""
    table = pq.read_table(f"{tables_dir}/interactions.parquet")
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = f"{folder}/chunk-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def multiset(df):
    return Counter(tuple(r) for r in df.collect())


def run(spark, source, tables, out, views):
    queries = streams.start_interaction_stream(
        spark, source, tables, out, f"{out}/_checkpoint", views, max_files_per_trigger=1
    )
    for query in queries:
        query.awaitTermination()


def test_stream_restart_matches_batch(spark, scratch):
    tables = data_dir("odd")
    staged, holding = f"{scratch}/source", f"{scratch}/holding"
    os.makedirs(staged)
    os.makedirs(holding)
    chunks = split_feed(tables, holding, 5)
    out = f"{scratch}/out"
    views = ["events", "monthly_reach", "composition"]
    for chunk in chunks[:2]:
        os.link(chunk, f"{staged}/{os.path.basename(chunk)}")
    run(spark, f"{staged}/*.parquet", tables, out, views)
    # Restart from the checkpoint after more files arrived.
    for chunk in chunks[2:]:
        os.link(chunk, f"{staged}/{os.path.basename(chunk)}")
    run(spark, f"{staged}/*.parquet", tables, out, views)

    events = streams.read_maintained(spark, out, "events", EVENTS.fieldNames())
    assert multiset(events) == multiset(entrypoints.interaction_load(spark, tables))
    reach = streams.read_maintained(spark, out, "monthly_reach", REACH)
    assert multiset(reach) == multiset(entrypoints.monthly_interest_reach(spark, tables))
    composition = streams.read_maintained(spark, out, "composition", COMPOSITION)
    assert multiset(composition) == multiset(entrypoints.composition_index(spark, tables))
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert multiset(quarantine) == multiset(entrypoints.interaction_quarantine(spark, tables))


def test_replayed_batch_is_not_counted_twice(spark, scratch, monkeypatch):
    tables = data_dir("sf0.001")
    os.makedirs(f"{scratch}/source")
    split_feed(tables, f"{scratch}/source", 3)
    out = f"{scratch}/out"
    refresh = streams.MonthRefresher.__call__

    def stop_after_second(self, states, batch_id):
        refresh(self, states, batch_id)
        if batch_id == 1:
            raise RuntimeError("stopped between a batch's output and its commit")

    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(streams.MonthRefresher, "__call__", stop_after_second)
        run(spark, f"{scratch}/source/*.parquet", tables, out, ["events", "monthly_reach"])
    run(spark, f"{scratch}/source/*.parquet", tables, out, ["events", "monthly_reach"])
    reach = streams.read_maintained(spark, out, "monthly_reach", REACH)
    assert multiset(reach) == multiset(entrypoints.monthly_interest_reach(spark, tables))


def test_event_moving_out_of_its_only_month_leaves_no_stale_row(spark, scratch):
    tables = data_dir("sf0.001")
    static = streams.static_tables(spark, tables)
    interest = static["interest_map"].where("id IS NOT NULL").agg({"id": "min"}).first()[0]
    client = static["client_accounts"].where("client_id IS NOT NULL").agg({"client_id": "min"}).first()[0]
    out = f"{scratch}/out"

    def deliver(event_time, ingested_at):
        # One made-up delivery of event 1 for a known client and interest.
        row = (1, client, 7, interest, event_time, ingested_at, "web")
        spark.createDataFrame([row], INTERACTIONS).write.mode("append").parquet(f"{scratch}/source")
        run(spark, f"{scratch}/source/*.parquet", tables, out, ["events", "monthly_reach"])
        events = streams.read_maintained(spark, out, "events", EVENTS.fieldNames()).collect()
        reach = streams.read_maintained(spark, out, "monthly_reach", REACH).collect()
        assert [(r["month_year"], r["interactions"]) for r in reach] == [(r["month_year"], 1) for r in events]
        return [(r["event_id"], r["month_year"]) for r in events]

    T = dt.datetime
    july, august = [(1, dt.date(2018, 7, 1))], [(1, dt.date(2018, 8, 1))]
    assert deliver(T(2018, 7, 15), T(2018, 8, 3)) == july
    # A copy ingested earlier arrives later and places the event in August.
    assert deliver(T(2018, 8, 2), T(2018, 8, 2)) == august
    assert deliver(T(2018, 7, 15), T(2018, 8, 4)) == august  # too late to count
    assert deliver(T(2018, 7, 15), T(2018, 8, 1)) == july
