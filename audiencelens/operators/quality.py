"""Profiles and audits of the typed and clean fact tables (part A).

Joins between facts and the dimension are audited, not assumed: a fact id
may be missing from the dimension and a dimension id may repeat. Where only
counts are needed, both sides are aggregated per key before they are
joined, so the join sees one row per key instead of every fact row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencelens.operators.cleansing import FACT_COLUMNS, FACT_VIEWS_SQL, is_complete
from audiencelens.operators.ranking import rank_by_counting


def records_per_month(typed: DataFrame) -> DataFrame:
    """Typed rows per month; the missing month is its own group, listed first."""
    return (
        typed.groupBy("month_year")
        .agg(F.count(F.lit(1)).alias("record_count"))
        .orderBy(F.col("month_year").asc_nulls_first())
    )


def undated_rows(typed: DataFrame) -> DataFrame:
    return typed.where(F.col("month_year").isNull())


def cleansing_counts(typed: DataFrame) -> DataFrame:
    """Rows before and after incomplete rows are dropped, in one pass."""
    return typed.agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(is_complete(FACT_COLUMNS)).alias("rows_after"),
    )


def _fact_key_counts(clean: DataFrame) -> DataFrame:
    return clean.groupBy("interest_id").agg(F.count(F.lit(1)).alias("fact_rows"))


def _dimension_key_counts(dim: DataFrame) -> DataFrame:
    return dim.groupBy("id").agg(F.count(F.lit(1)).alias("dim_rows"))


def key_reconciliation(clean: DataFrame, dim: DataFrame) -> DataFrame:
    """Distinct keys on each side and rows left unmatched by a full outer join
    of facts and dimension (an orphan id counts once per fact row)."""
    facts = _fact_key_counts(clean)
    dims = _dimension_key_counts(dim)
    joined = facts.join(dims, facts.interest_id == dims.id, "full")
    return joined.agg(
        F.count("interest_id").alias("count_id_imetrics"),
        F.count("id").alias("count_id_imap"),
        F.coalesce(F.sum(F.when(F.col("interest_id").isNull(), F.col("dim_rows"))), F.lit(0))
        .cast("bigint")
        .alias("not_in_imetrics"),
        F.coalesce(F.sum(F.when(F.col("id").isNull(), F.col("fact_rows"))), F.lit(0))
        .cast("bigint")
        .alias("not_in_imap"),
    )


def records_per_interest(clean: DataFrame, dim: DataFrame) -> DataFrame:
    """Joined fact rows for every dimension id (dimension rows x fact rows),
    0 when the id has no facts, in id order."""
    facts = _fact_key_counts(clean)
    dims = _dimension_key_counts(dim)
    return (
        dims.join(facts, dims.id == facts.interest_id, "left")
        .select(
            "id",
            (F.col("dim_rows") * F.coalesce(F.col("fact_rows"), F.lit(0))).alias("total_record"),
        )
        .orderBy("id")
    )


def interest_detail(clean: DataFrame, dim: DataFrame, interest_id: int = 101) -> DataFrame:
    """Joined rows of one interest: its dimension attributes, then the facts."""
    facts = clean.where(F.col("interest_id") == interest_id)
    names = dim.where(F.col("id") == interest_id)
    return facts.join(names, facts.interest_id == names.id).select(
        "interest_name", "interest_summary", "created_at", "last_modified", *[facts[c] for c in FACT_COLUMNS]
    )


def _facts_before(clean: DataFrame, dim: DataFrame, creation_bound) -> DataFrame:
    # Both sides are first reduced to (key, date, rows), so the join and the
    # inequality see one row per interest and month, not every fact row.
    facts = clean.groupBy("interest_id", "month_year").agg(F.count(F.lit(1)).alias("fact_rows"))
    created = dim.groupBy("id", creation_bound.alias("created")).agg(F.count(F.lit(1)).alias("dim_rows"))
    joined = facts.join(
        created, (facts.interest_id == created.id) & (facts.month_year < created.created)
    )
    return joined.agg(
        F.coalesce(F.sum(F.col("fact_rows") * F.col("dim_rows")), F.lit(0)).cast("bigint").alias("record_count")
    )


def facts_before_creation(clean: DataFrame, dim: DataFrame) -> DataFrame:
    """Joined rows dated before the calendar date their interest was created."""
    return _facts_before(clean, dim, F.to_date("created_at"))


def facts_before_creation_month(clean: DataFrame, dim: DataFrame) -> DataFrame:
    """Joined rows dated before their interest's creation month."""
    return _facts_before(clean, dim, F.trunc(F.to_date("created_at"), "month"))


def unmatched_keys(clean: DataFrame, dim: DataFrame) -> DataFrame:
    """Distinct ids found on only one side of the fact-to-dimension link."""
    fact_ids = clean.select("interest_id").distinct()
    dim_ids = dim.select(F.col("id").alias("dim_id")).distinct()
    joined = fact_ids.join(dim_ids, fact_ids.interest_id == dim_ids.dim_id, "full")
    return joined.where(F.col("interest_id").isNull() | F.col("dim_id").isNull()).select(
        F.coalesce("interest_id", "dim_id").alias("interest_id"),
        F.when(F.col("dim_id").isNull(), F.lit("interest_map"))
        .otherwise(F.lit("interest_metrics"))
        .alias("missing_from"),
    )


def dimension_key_counts(dim: DataFrame) -> DataFrame:
    return _dimension_key_counts(dim).withColumnRenamed("dim_rows", "record_count")


def duplicate_fact_keys(clean: DataFrame) -> DataFrame:
    """Interest-month pairs with more than one clean row, and how many
    distinct full rows they hold (1 means exact repeats only)."""
    return (
        clean.groupBy("interest_id", "month_year")
        .agg(
            F.count(F.lit(1)).alias("record_count"),
            F.count_distinct(F.struct(*FACT_COLUMNS)).alias("distinct_rows"),
        )
        .where(F.col("record_count") > 1)
    )


def interest_name_collisions(dim: DataFrame) -> DataFrame:
    """Names (exact text) held by two or more distinct ids."""
    return (
        dim.where(F.col("interest_name").isNotNull())
        .groupBy("interest_name")
        .agg(F.count_distinct("id").alias("id_count"))
        .where(F.col("id_count") >= 2)
    )


def ranking_audit(clean: DataFrame) -> DataFrame:
    """Clean rows whose supplied ranking differs from 1 + the rows of the
    month with a strictly larger index_value."""
    ranked = rank_by_counting(clean, ["month_year"], "index_value", "expected_rank")
    return ranked.where(F.col("ranking") != F.col("expected_rank")).select(
        "interest_id",
        "month_year",
        "index_value",
        "ranking",
        F.col("expected_rank").cast("bigint").alias("expected_rank"),
    )


# Independent SQL statements (DuckDB dialect) over the raw tables.

RECORDS_PER_MONTH_SQL = FACT_VIEWS_SQL + """
SELECT month_year, COUNT(*) AS record_count FROM typed GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

UNDATED_ROWS_SQL = FACT_VIEWS_SQL + "SELECT * FROM typed WHERE month_year IS NULL"

CLEANSING_COUNTS_SQL = FACT_VIEWS_SQL + """
SELECT (SELECT COUNT(*) FROM typed) AS rows_before, (SELECT COUNT(*) FROM clean) AS rows_after
"""

RECORDS_PER_INTEREST_SQL = FACT_VIEWS_SQL + """
SELECT d.id, COUNT(m.interest_id) AS total_record
FROM dim d LEFT JOIN clean m ON d.id = m.interest_id
GROUP BY 1 ORDER BY 1
"""

INTEREST_DETAIL_SQL = FACT_VIEWS_SQL + "SELECT * FROM joined WHERE interest_id = 101"

FACTS_BEFORE_CREATION_SQL = FACT_VIEWS_SQL + """
SELECT COUNT(*) AS record_count FROM joined WHERE month_year < CAST(created_at AS DATE)
"""

FACTS_BEFORE_CREATION_MONTH_SQL = FACT_VIEWS_SQL + """
SELECT COUNT(*) AS record_count FROM joined
WHERE month_year < CAST(date_trunc('month', created_at) AS DATE)
"""

UNMATCHED_KEYS_SQL = FACT_VIEWS_SQL + """
SELECT DISTINCT interest_id, 'interest_map' AS missing_from FROM clean
WHERE interest_id NOT IN (SELECT id FROM dim)
UNION ALL
SELECT DISTINCT id, 'interest_metrics' FROM dim
WHERE id NOT IN (SELECT interest_id FROM clean)
"""

DIMENSION_KEY_COUNTS_SQL = FACT_VIEWS_SQL + "SELECT id, COUNT(*) AS record_count FROM dim GROUP BY 1"

DUPLICATE_FACT_KEYS_SQL = FACT_VIEWS_SQL + """
SELECT interest_id, month_year, COUNT(*) AS record_count,
       COUNT(DISTINCT (_month, _year, month_year, interest_id, composition, index_value,
                       ranking, percentile_ranking)) AS distinct_rows
FROM clean GROUP BY 1, 2 HAVING COUNT(*) > 1
"""

INTEREST_NAME_COLLISIONS_SQL = FACT_VIEWS_SQL + """
SELECT interest_name, COUNT(DISTINCT id) AS id_count FROM dim
WHERE interest_name IS NOT NULL GROUP BY 1 HAVING COUNT(DISTINCT id) >= 2
"""

RANKING_AUDIT_SQL = FACT_VIEWS_SQL + """
SELECT interest_id, month_year, index_value, ranking, expected_rank FROM (
  SELECT *, CAST(RANK() OVER (PARTITION BY month_year ORDER BY index_value DESC) AS BIGINT) AS expected_rank
  FROM clean
) WHERE ranking <> expected_rank
"""
