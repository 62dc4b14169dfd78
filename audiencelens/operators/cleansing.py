"""Cleansing of the raw fact and dimension tables, and month validation.

Stages of the fact table:

* raw   - text columns with the sentinel 'NULL'
* typed - sentinels nulled, month/year/id integers, month text a date;
          incomplete rows kept for profiling
* clean - typed rows with no null in any column (NaN is not null)

All three are projections and filters fused into the scan's stage: no
shuffle, and filters on clean columns sit directly above the Parquet scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencelens.functions.expressions import (
    month_from_text,
    null_sentinel,
    strict_cast,
)

FACT_COLUMNS = [
    "_month",
    "_year",
    "month_year",
    "interest_id",
    "composition",
    "index_value",
    "ranking",
    "percentile_ranking",
]
DIMENSION_COLUMNS = ["id", "interest_name", "interest_summary", "created_at", "last_modified"]
NULL_TEXT = "NULL"


def typed_metrics(raw: DataFrame) -> DataFrame:
    """Null the 'NULL' sentinels and type the month, year, month text and id."""
    return raw.select(
        strict_cast(null_sentinel("_month", NULL_TEXT), "int", "_month").alias("_month"),
        strict_cast(null_sentinel("_year", NULL_TEXT), "int", "_year").alias("_year"),
        month_from_text(null_sentinel("month_year", NULL_TEXT)).alias("month_year"),
        strict_cast(null_sentinel("interest_id", NULL_TEXT), "bigint", "interest_id").alias(
            "interest_id"
        ),
        F.col("composition"),
        F.col("index_value"),
        F.col("ranking"),
        F.col("percentile_ranking"),
    )


def is_complete(columns: list[str] = FACT_COLUMNS):
    """True when none of the columns is null; tested column by column, since
    a whole-row struct is never null and NaN must count as a value."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])


def drop_incomplete(typed: DataFrame, columns: list[str] = FACT_COLUMNS) -> DataFrame:
    return typed.where(is_complete(columns))


def clean_metrics(raw: DataFrame) -> DataFrame:
    """The clean fact table from the raw one."""
    return drop_incomplete(typed_metrics(raw))


def clean_interest_map(raw_dim: DataFrame) -> DataFrame:
    """An empty summary (exactly '') means no summary; all else is unchanged."""
    return raw_dim.select(
        "id",
        "interest_name",
        null_sentinel("interest_summary", "").alias("interest_summary"),
        "created_at",
        "last_modified",
    )


def month_consistency_check(raw: DataFrame) -> DataFrame:
    """Raw rows whose month fields are partly missing ('partial') or disagree
    ('mismatch'). A field is missing when it is null or the text 'NULL'."""
    fields = ["_month", "_year", "month_year"]
    missing = [F.col(c).isNull() | (F.col(c) == F.lit(NULL_TEXT)) for c in fields]
    n_missing = reduce(lambda a, b: a + b, [m.cast("int") for m in missing])
    text_month = F.split_part(F.col("month_year"), F.lit("-"), F.lit(1)).try_cast("int")
    text_year = F.split_part(F.col("month_year"), F.lit("-"), F.lit(2)).try_cast("int")
    disagree = (text_month != F.col("_month").try_cast("int")) | (
        text_year != F.col("_year").try_cast("int")
    )
    reason = (
        F.when((n_missing > 0) & (n_missing < 3), F.lit("partial"))
        .when((n_missing == 0) & disagree, F.lit("mismatch"))
    )
    return (
        raw.select("_month", "_year", "month_year", "interest_id", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


# Independent SQL statements (DuckDB dialect) over the raw tables.

TYPED_METRICS_SQL = """
SELECT CAST(NULLIF(_month, 'NULL') AS INTEGER) AS _month,
       CAST(NULLIF(_year, 'NULL') AS INTEGER) AS _year,
       CAST(strptime(NULLIF(month_year, 'NULL'), '%m-%Y') AS DATE) AS month_year,
       CAST(NULLIF(interest_id, 'NULL') AS BIGINT) AS interest_id,
       composition, index_value, ranking, percentile_ranking
FROM interest_metrics
"""

CLEAN_METRICS_SQL = f"""
SELECT * FROM ({TYPED_METRICS_SQL}) t
WHERE _month IS NOT NULL AND _year IS NOT NULL AND month_year IS NOT NULL
  AND interest_id IS NOT NULL AND composition IS NOT NULL AND index_value IS NOT NULL
  AND ranking IS NOT NULL AND percentile_ranking IS NOT NULL
"""

CLEAN_INTEREST_MAP_SQL = """
SELECT id, interest_name, NULLIF(interest_summary, '') AS interest_summary,
       created_at, last_modified
FROM interest_map
"""

# The common prefix of statements over typed facts, clean facts and the dimension.
FACT_VIEWS_SQL = f"""
WITH typed AS ({TYPED_METRICS_SQL}),
clean AS ({CLEAN_METRICS_SQL}),
dim AS ({CLEAN_INTEREST_MAP_SQL}),
joined AS (
  SELECT d.interest_name, d.interest_summary, d.created_at, d.last_modified, m.*
  FROM clean m JOIN dim d ON m.interest_id = d.id
)
"""

MONTH_CONSISTENCY_CHECK_SQL = """
WITH f AS (
  SELECT *,
    (CASE WHEN _month IS NULL OR _month = 'NULL' THEN 1 ELSE 0 END)
    + (CASE WHEN _year IS NULL OR _year = 'NULL' THEN 1 ELSE 0 END)
    + (CASE WHEN month_year IS NULL OR month_year = 'NULL' THEN 1 ELSE 0 END) AS n_missing
  FROM interest_metrics
)
SELECT _month, _year, month_year, interest_id,
  CASE WHEN n_missing BETWEEN 1 AND 2 THEN 'partial' ELSE 'mismatch' END AS reason
FROM f
WHERE n_missing BETWEEN 1 AND 2
   OR (n_missing = 0 AND (
        TRY_CAST(split_part(month_year, '-', 1) AS INTEGER) <> TRY_CAST(_month AS INTEGER)
     OR TRY_CAST(split_part(month_year, '-', 2) AS INTEGER) <> TRY_CAST(_year AS INTEGER)))
"""
