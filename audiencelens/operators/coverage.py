"""How consistently each interest appears over the months (part B).

An interest's ``total_months`` is the number of distinct months among its
clean rows. Every measure here is one or two grouped aggregations with
map-side combine; the only windows run over the distribution of month
counts, which has at most one row per calendar month of the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from audiencelens.functions.expressions import month_span, percent
from audiencelens.operators.cleansing import FACT_COLUMNS, FACT_VIEWS_SQL


def interest_months(clean: DataFrame) -> DataFrame:
    """interest_id, total_months (distinct months) and record_count (rows)."""
    return clean.groupBy("interest_id").agg(
        F.count_distinct("month_year").alias("total_months"),
        F.count(F.lit(1)).alias("record_count"),
    )


def distinct_month_count(clean: DataFrame) -> Column:
    """The number of distinct months in the table, as a scalar subquery."""
    return clean.select(F.count_distinct("month_year")).scalar()


def calendar_coverage(clean: DataFrame) -> DataFrame:
    """Months present and their span; no month is missing when
    month_count = range + 1."""
    return clean.agg(
        F.count_distinct("month_year").alias("month_count"),
        F.min("month_year").alias("first_month"),
        F.max("month_year").alias("last_month"),
    ).withColumn("range", month_span("first_month", "last_month").cast("int"))


def always_present(clean: DataFrame, months: int | None = None) -> DataFrame:
    """Interests seen in exactly ``months`` distinct months (default: every
    month of the data)."""
    target = distinct_month_count(clean) if months is None else F.lit(months)
    return (
        interest_months(clean)
        .where(F.col("total_months") == target)
        .select("interest_id", "total_months")
    )


def coverage_distribution(clean: DataFrame) -> DataFrame:
    """Interests per month count, with the cumulative percentage of interests
    counted from the longest-present down (rounded to 2 places)."""
    per_count = (
        interest_months(clean)
        .groupBy("total_months")
        .agg(F.count(F.lit(1)).alias("count_interest_id"))
    )
    # At most one row per distinct month count: an unpartitioned window is tiny.
    running = Window.orderBy(F.col("total_months").desc())
    everything = Window.partitionBy()
    return per_count.select(
        "total_months",
        "count_interest_id",
        percent(
            F.sum("count_interest_id").over(running), F.sum("count_interest_id").over(everything)
        ).alias("cumm_percentage"),
    ).orderBy(F.col("total_months").desc())


def coverage_threshold(clean: DataFrame, percent_: float = 90) -> DataFrame:
    """The largest month count t such that interests present at least t months
    make up at least ``percent_`` percent of all interests (unrounded)."""
    per_count = interest_months(clean).groupBy("total_months").agg(F.count(F.lit(1)).alias("n"))
    running = Window.orderBy(F.col("total_months").desc())
    everything = Window.partitionBy()
    shares = per_count.select(
        "total_months",
        (F.sum("n").over(running) * 100).alias("cum_x100"),
        F.sum("n").over(everything).alias("total"),
    )
    reached = F.col("cum_x100").cast("decimal(30,6)") >= (
        F.lit(percent_).cast("decimal(12,6)") * F.col("total")
    )
    return shares.agg(F.max(F.when(reached, F.col("total_months"))).alias("total_months"))


def _min_months_default(clean: DataFrame, min_months: int | None, default: str) -> Column:
    if min_months is not None:
        return F.lit(min_months)
    if default == "threshold":
        return coverage_threshold(clean).scalar()
    return distinct_month_count(clean)


def sparse_row_count(clean: DataFrame, min_months: int | None = None) -> DataFrame:
    """Clean rows of interests seen in fewer than ``min_months`` months
    (default: every month of the data). Nothing is deleted."""
    bound = _min_months_default(clean, min_months, "all")
    return interest_months(clean).agg(
        F.coalesce(
            F.sum(F.when(F.col("total_months") < bound, F.col("record_count"))), F.lit(0)
        ).cast("bigint").alias("record_count")
    )


def prune_sparse(clean: DataFrame, min_months: int | None = None) -> DataFrame:
    """Clean rows of interests seen in at least ``min_months`` months
    (default: the 90 percent coverage threshold)."""
    bound = _min_months_default(clean, min_months, "threshold")
    kept = interest_months(clean).where(F.col("total_months") >= bound).select("interest_id")
    return clean.join(kept, "interest_id", "left_semi").select(*FACT_COLUMNS)


def interests_per_month(clean: DataFrame) -> DataFrame:
    return clean.groupBy("month_year").agg(F.count_distinct("interest_id").alias("interest_per_month"))


def interest_coverage(clean: DataFrame) -> DataFrame:
    """Per interest: months present, first and last month, months skipped
    inside its own span, and rows."""
    return clean.groupBy("interest_id").agg(
        F.count_distinct("month_year").alias("total_months"),
        F.min("month_year").alias("first_month"),
        F.max("month_year").alias("last_month"),
        (
            month_span(F.min("month_year"), F.max("month_year")) + 1 - F.count_distinct("month_year")
        ).cast("bigint").alias("gap_months"),
        F.count(F.lit(1)).alias("record_count"),
    )


# Independent SQL statements (DuckDB dialect) over the raw tables.

_MONTHS_SQL = """, months AS (
  SELECT interest_id, COUNT(DISTINCT month_year) AS total_months, COUNT(*) AS record_count
  FROM clean GROUP BY 1
), dist AS (
  SELECT total_months, COUNT(*) AS n FROM months GROUP BY 1
), cum AS (
  SELECT total_months, n,
         SUM(n) OVER (ORDER BY total_months DESC) AS cum_n,
         SUM(n) OVER () AS total_n
  FROM dist
)
"""

CALENDAR_COVERAGE_SQL = FACT_VIEWS_SQL + """
SELECT COUNT(DISTINCT month_year) AS month_count, MIN(month_year) AS first_month,
       MAX(month_year) AS last_month,
       CAST(date_diff('month', MIN(month_year), MAX(month_year)) AS INTEGER) AS range
FROM clean
"""

ALWAYS_PRESENT_SQL = FACT_VIEWS_SQL + _MONTHS_SQL + """
SELECT interest_id, total_months FROM months
WHERE total_months = (SELECT COUNT(DISTINCT month_year) FROM clean)
"""

COVERAGE_DISTRIBUTION_SQL = FACT_VIEWS_SQL + _MONTHS_SQL + """
SELECT total_months, n AS count_interest_id,
       CAST((20000 * cum_n + total_n) // (2 * total_n) AS DOUBLE) / 100 AS cumm_percentage
FROM cum ORDER BY total_months DESC
"""

COVERAGE_THRESHOLD_SQL = FACT_VIEWS_SQL + _MONTHS_SQL + """
SELECT MAX(CASE WHEN 100 * cum_n >= 90 * total_n THEN total_months END) AS total_months FROM cum
"""

SPARSE_ROW_COUNT_SQL = FACT_VIEWS_SQL + _MONTHS_SQL + """
SELECT CAST(COALESCE(SUM(record_count), 0) AS BIGINT) AS record_count FROM months
WHERE total_months < (SELECT COUNT(DISTINCT month_year) FROM clean)
"""

PRUNE_SPARSE_SQL = FACT_VIEWS_SQL + _MONTHS_SQL + """
SELECT * FROM clean WHERE interest_id IN (
  SELECT interest_id FROM months WHERE total_months >= (
    SELECT MAX(CASE WHEN 100 * cum_n >= 90 * total_n THEN total_months END) FROM cum))
"""

INTERESTS_PER_MONTH_SQL = FACT_VIEWS_SQL + """
SELECT month_year, COUNT(DISTINCT interest_id) AS interest_per_month FROM clean GROUP BY 1
"""

INTEREST_COVERAGE_SQL = FACT_VIEWS_SQL + """
SELECT interest_id, COUNT(DISTINCT month_year) AS total_months,
       MIN(month_year) AS first_month, MAX(month_year) AS last_month,
       CAST(date_diff('month', MIN(month_year), MAX(month_year)) + 1 - COUNT(DISTINCT month_year) AS BIGINT)
         AS gap_months,
       COUNT(*) AS record_count
FROM clean GROUP BY 1
"""
