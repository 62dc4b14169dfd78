"""Monthly leaderboards on the recovered average composition (part D).

``composition / index_value`` recovers the average composition of an
interest over all clients in a month. Both are read as exact decimals, so
equal ratios tie exactly; ranks use the unrounded ratio while reported
values, averages and labels use the ratio rounded to 2 places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audiencelens.functions.expressions import exact, exact_mean, measure_ratio, round_half_up
from audiencelens.operators.cleansing import (
    CLEAN_INTEREST_MAP_SQL,
    CLEAN_METRICS_SQL,
    FACT_VIEWS_SQL,
    TYPED_METRICS_SQL,
)
from audiencelens.operators.coverage import prune_sparse
from audiencelens.operators.ranking import leader_window_columns, rank_at_most, rank_by_ranges

OUTPUT = ["interest_id", "interest_name", "month_year", "index_compo", "rank_num"]


def named_ratios(clean: DataFrame, dim: DataFrame) -> DataFrame:
    """Distinct (interest_id, interest_name, month_year, composition,
    index_value) with the exact ratio and its rounded value.

    Facts and names are made distinct before the join: distinct fact tuples
    joined with distinct (id, name) pairs are already distinct, so no
    shuffle of the joined rows is needed.
    """
    facts = clean.select("interest_id", "month_year", "composition", "index_value").distinct()
    names = dim.select(F.col("id").alias("interest_id"), "interest_name").distinct()
    return facts.join(names, "interest_id").select(
        "interest_id",
        "interest_name",
        "month_year",
        measure_ratio("composition", "index_value").alias("ratio"),
        round_half_up(measure_ratio("composition", "index_value"), 2).alias("index_compo"),
    )


def ranked_composition(clean: DataFrame, dim: DataFrame) -> DataFrame:
    """Every distinct named fact ranked within its month on the unrounded ratio.

    Ratios are sorted within ranges of a hundredth, so no task holds a whole
    month. The facts are read twice, but shuffled once."""
    return rank_by_ranges(named_ratios(clean, dim), ["month_year"], "ratio", 0.01, "rank_num").select(*OUTPUT)


def monthly_top_interests(clean: DataFrame, dim: DataFrame, k: int = 10) -> DataFrame:
    """Ranks 1 to k of each month, ties included."""
    return rank_at_most(named_ratios(clean, dim), ["month_year"], "ratio", k, "rank_num").select(*OUTPUT)


def monthly_bottom_interests(clean: DataFrame, dim: DataFrame, k: int = 10) -> DataFrame:
    """The k lowest ratios of each month (rank counted from the bottom)."""
    return rank_at_most(
        named_ratios(clean, dim), ["month_year"], "ratio", k, "rank_num", descending=False
    ).select(*OUTPUT)


def pruned_monthly_top_interests(
    clean: DataFrame, dim: DataFrame, k: int = 10, min_months: int | None = None
) -> DataFrame:
    """Monthly top interests over the rows of interests with enough months."""
    return monthly_top_interests(prune_sparse(clean, min_months), dim, k)


def top_appearances(top: DataFrame) -> DataFrame:
    """Rows per interest name in the monthly top lists, most frequent first."""
    return (
        top.groupBy("interest_name")
        .agg(F.count(F.lit(1)).alias("total_appearance"))
        .orderBy(F.col("total_appearance").desc())
    )


def top_appearances_by_id(top: DataFrame) -> DataFrame:
    return (
        top.groupBy("interest_id")
        .agg(F.count_distinct("month_year").alias("months_in_top"))
        .orderBy(F.col("months_in_top").desc(), "interest_id")
    )


def monthly_top_average(top: DataFrame) -> DataFrame:
    """Mean of the rounded index_compo of each month's top rows, rounded."""
    return (
        top.groupBy("month_year")
        .agg(round_half_up(exact_mean("index_compo"), 2).alias("avg_avg"))
        .orderBy("month_year")
    )


def monthly_leaders(clean: DataFrame, dim: DataFrame) -> DataFrame:
    """The rank-1 rows of each month (several on a tie)."""
    return (
        rank_at_most(named_ratios(clean, dim), ["month_year"], "ratio", 1, "rank_num")
        .select("month_year", "interest_id", "interest_name", "index_compo")
        .orderBy("month_year", "interest_id")
    )


def leader_rolling_average(clean: DataFrame, dim: DataFrame, preceding_months: int = 3) -> DataFrame:
    """Each month's leaders with the moving average of leading values over
    ``preceding_months`` months before and the current one, and labels for
    the two previous leaders. The leader list has about one row per month,
    so its unpartitioned windows run on a tiny input."""
    leaders = monthly_leaders(clean, dim)
    rolled = leader_window_columns(
        leaders, [], "index_compo", "interest_name", preceding_months, "3_months_mov_avg"
    )
    return rolled.select(
        "month_year",
        "interest_name",
        F.col("index_compo").alias("month_max_index_compo"),
        "3_months_mov_avg",
        "last_month",
        "2_months_ago",
    ).orderBy("month_year", "interest_id")


def top_interest_churn(top: DataFrame) -> DataFrame:
    """Leaderboard turnover: for each month with a leaderboard after the
    first, the interest ids that entered it ('entered') and those that fell
    out of it ('left') compared with the previous month that has one.

    ``top`` is a monthly leaderboard (``monthly_top_interests``). The
    leaderboards hold k rows per month (more with ties), so every join here
    runs on a small input; the month order is one window over one row per
    month.
    """
    members = top.select("month_year", "interest_id").distinct()
    months = members.select("month_year").distinct()
    pairs = months.select(
        "month_year", F.lag("month_year").over(Window.orderBy("month_year")).alias("previous_month")
    ).where(F.col("previous_month").isNotNull())
    previous = members.select(F.col("month_year").alias("previous_month"), "interest_id")
    current = pairs.join(members, "month_year")
    entered = current.join(previous, ["previous_month", "interest_id"], "left_anti").withColumn(
        "change", F.lit("entered")
    )
    left = (
        pairs.join(previous, "previous_month")
        .join(members, ["month_year", "interest_id"], "left_anti")
        .withColumn("change", F.lit("left"))
    )
    columns = ["month_year", "previous_month", "interest_id", "change"]
    return entered.select(*columns).unionByName(left.select(*columns))


# Independent SQL statements (DuckDB dialect) over the raw tables. Measures are
# scaled to integers (millionths) so that ratios compare and round exactly:
# the rounded ratio in hundredths is (200a + b) // 2b for a >= 0 and b > 0.

_RATIOS_SQL = """, tuples AS (
  SELECT DISTINCT interest_id, interest_name, month_year, composition, index_value FROM joined
), ratios AS (
  SELECT *, CAST(ROUND(composition * 1000000) AS HUGEINT) AS a,
            CAST(ROUND(index_value * 1000000) AS HUGEINT) AS b
  FROM tuples
), ranked AS (
  SELECT interest_id, interest_name, month_year,
         CAST((200 * a + b) // (2 * b) AS DOUBLE) / 100 AS index_compo,
         (200 * a + b) // (2 * b) AS compo_h,
         CAST(RANK() OVER (PARTITION BY month_year ORDER BY (a * 100000000000000000000) // b DESC)
              AS INTEGER) AS rank_num,
         CAST(RANK() OVER (PARTITION BY month_year ORDER BY (a * 100000000000000000000) // b ASC)
              AS INTEGER) AS bottom_rank
  FROM ratios
), top AS (
  SELECT * FROM ranked WHERE rank_num <= 10
)
"""

RANKED_COMPOSITION_SQL = FACT_VIEWS_SQL + _RATIOS_SQL + """
SELECT interest_id, interest_name, month_year, index_compo, rank_num FROM ranked
"""

MONTHLY_TOP_INTERESTS_SQL = FACT_VIEWS_SQL + _RATIOS_SQL + """
SELECT interest_id, interest_name, month_year, index_compo, rank_num FROM top
"""

MONTHLY_BOTTOM_INTERESTS_SQL = FACT_VIEWS_SQL + _RATIOS_SQL + """
SELECT interest_id, interest_name, month_year, index_compo, bottom_rank AS rank_num
FROM ranked WHERE bottom_rank <= 10
"""

TOP_APPEARANCES_SQL = FACT_VIEWS_SQL + _RATIOS_SQL + """
SELECT interest_name, COUNT(*) AS total_appearance FROM top GROUP BY 1 ORDER BY 2 DESC
"""

TOP_APPEARANCES_BY_ID_SQL = FACT_VIEWS_SQL + _RATIOS_SQL + """
SELECT interest_id, COUNT(DISTINCT month_year) AS months_in_top FROM top
GROUP BY 1 ORDER BY 2 DESC, 1
"""

MONTHLY_TOP_AVERAGE_SQL = FACT_VIEWS_SQL + _RATIOS_SQL + """
SELECT month_year, CAST((2 * SUM(compo_h) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 AS avg_avg
FROM top GROUP BY 1 ORDER BY 1
"""

MONTHLY_LEADERS_SQL = FACT_VIEWS_SQL + _RATIOS_SQL + """
SELECT month_year, interest_id, interest_name, index_compo FROM ranked WHERE rank_num = 1
ORDER BY month_year, interest_id
"""

LEADER_ROLLING_AVERAGE_SQL = FACT_VIEWS_SQL + _RATIOS_SQL + """
, leaders AS (
  SELECT *, year(month_year) * 12 + month(month_year) AS mi FROM ranked WHERE rank_num = 1
), rolled AS (
  SELECT month_year, interest_name, interest_id, index_compo,
    CAST((2 * SUM(compo_h) OVER (ORDER BY mi RANGE BETWEEN 3 PRECEDING AND CURRENT ROW)
          + COUNT(*) OVER (ORDER BY mi RANGE BETWEEN 3 PRECEDING AND CURRENT ROW))
         // (2 * COUNT(*) OVER (ORDER BY mi RANGE BETWEEN 3 PRECEDING AND CURRENT ROW)) AS DOUBLE) / 100
      AS mov_avg,
    LAG(interest_name, 1) OVER w || ': ' || CAST(CAST(LAG(compo_h, 1) OVER w AS DECIMAL(20,0)) / 100 AS DECIMAL(20,2)) AS last_month,
    LAG(interest_name, 2) OVER w || ': ' || CAST(CAST(LAG(compo_h, 2) OVER w AS DECIMAL(20,0)) / 100 AS DECIMAL(20,2)) AS two_back,
    ROW_NUMBER() OVER w AS pos
  FROM leaders WINDOW w AS (ORDER BY month_year, interest_id)
)
SELECT month_year, interest_name, index_compo AS month_max_index_compo, mov_avg AS "3_months_mov_avg",
       last_month, two_back AS "2_months_ago"
FROM rolled WHERE pos > 2 ORDER BY month_year, interest_id
"""

PRUNED_MONTHLY_TOP_INTERESTS_SQL = f"""
WITH typed AS ({TYPED_METRICS_SQL}),
all_clean AS ({CLEAN_METRICS_SQL}),
months AS (SELECT interest_id, COUNT(DISTINCT month_year) AS total_months FROM all_clean GROUP BY 1),
dist AS (SELECT total_months, COUNT(*) AS n FROM months GROUP BY 1),
cum AS (SELECT total_months, SUM(n) OVER (ORDER BY total_months DESC) AS cum_n, SUM(n) OVER () AS total_n
        FROM dist),
clean AS (
  SELECT * FROM all_clean WHERE interest_id IN (
    SELECT interest_id FROM months WHERE total_months >= (
      SELECT MAX(CASE WHEN 100 * cum_n >= 90 * total_n THEN total_months END) FROM cum))
),
dim AS ({CLEAN_INTEREST_MAP_SQL}),
joined AS (
  SELECT d.interest_name, d.interest_summary, d.created_at, d.last_modified, m.*
  FROM clean m JOIN dim d ON m.interest_id = d.id
)
""" + _RATIOS_SQL + """
SELECT interest_id, interest_name, month_year, index_compo, rank_num FROM top
"""

TOP_INTEREST_CHURN_SQL = FACT_VIEWS_SQL + _RATIOS_SQL + """
, members AS (SELECT DISTINCT month_year, interest_id FROM top),
months AS (
  SELECT month_year, LAG(month_year) OVER (ORDER BY month_year) AS previous_month
  FROM (SELECT DISTINCT month_year FROM members)
)
SELECT m.month_year, m.previous_month, c.interest_id, 'entered' AS change
FROM months m JOIN members c ON c.month_year = m.month_year
WHERE m.previous_month IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM members p WHERE p.month_year = m.previous_month AND p.interest_id = c.interest_id)
UNION ALL
SELECT m.month_year, m.previous_month, p.interest_id, 'left' AS change
FROM months m JOIN members p ON p.month_year = m.previous_month
WHERE NOT EXISTS (
  SELECT 1 FROM members c WHERE c.month_year = m.month_year AND c.interest_id = p.interest_id)
"""
