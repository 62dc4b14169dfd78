"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

from tests.conftest import TABLE_NAMES


def normalise(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else round(value, 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{tables_dir}/{name}.parquet'")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], [tuple(normalise(v) for v in r) for r in cur.fetchall()]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(normalise(v) for v in r) for r in df.collect()]


def assert_same_rows(df, tables_dir: str, sql: str) -> None:
    columns, rows = spark_rows(df)
    expected_columns, expected = duckdb_rows(tables_dir, sql)
    assert columns == expected_columns
    missing = Counter(expected) - Counter(rows)
    extra = Counter(rows) - Counter(expected)
    assert not missing and not extra, f"missing {list(missing)[:3]}, extra {list(extra)[:3]}"
