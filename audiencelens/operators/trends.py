"""Where each interest's composition is heading, and what moves the average."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audiencelens.functions.expressions import exact, exact_mean, measure_ratio, month_index, round_half_up
from audiencelens.operators.cleansing import CLEAN_METRICS_SQL

#: Types for the exact quotient of two sums: it keeps at least 15 decimal places.
PART, WHOLE = "decimal(28,6)", "decimal(20,0)"
#: Type of an average composition, whose sums and means keep 18 decimal places.
AVERAGE = "decimal(28,18)"


def interest_trends(clean: DataFrame, min_months: int = 2) -> DataFrame:
    """Least-squares line through each interest's monthly composition.

    ``trend`` is its slope in points a month and ``forecast`` its value in the
    month after the last one of all facts. The largest composition of a month
    counts; a skipped month leaves a gap of its length. The line comes from sums
    of whole months and exact decimals, so it is one grouped aggregate and does
    not depend on the order of rows. At least two months are needed.
    """
    last = clean.select(F.max(month_index("month_year"))).scalar()
    monthly = clean.groupBy("interest_id", "month_year").agg(F.max(exact("composition")).alias("y"))
    # Months are counted from the forecast month, where the line's value is wanted.
    x = (month_index("month_year") - last - 1).cast("long")
    sums = monthly.select("interest_id", x.alias("x"), "y").groupBy("interest_id").agg(
        F.count(F.lit(1)).alias("months"),
        F.sum("x").alias("x"),
        F.sum(F.col("x") * F.col("x")).alias("xx"),
        F.sum("y").alias("y"),
        F.sum(F.col("x").cast("decimal(10,0)") * F.col("y")).alias("xy"),
    )
    whole = lambda c: c.cast(WHOLE)
    spread = whole(F.col("months") * F.col("xx") - F.col("x") * F.col("x"))
    rise = whole(F.col("months")) * F.col("xy") - whole(F.col("x")) * F.col("y")
    start = whole(F.col("xx")) * F.col("y") - whole(F.col("x")) * F.col("xy")
    return sums.where(F.col("months") >= max(min_months, 2)).select(
        "interest_id",
        "months",
        round_half_up(rise.cast(PART) / spread, 6).alias("trend"),
        round_half_up(start.cast(PART) / spread, 6).alias("forecast"),
    )


def average_composition_drivers(clean: DataFrame) -> DataFrame:
    """What each interest adds to the change of the average composition over
    all clients, from the latest earlier month with facts.

    Interests in both months count with their own change. One that entered or
    left counts with its distance from the mean of those that stayed, so a
    month's contributions add up to the change of the mean. Each value goes to
    its own month and the next, and one grouped aggregate pairs them up."""
    ratio = measure_ratio("composition", "index_value")
    pairs = clean.select("month_year", "interest_id", "composition", "index_value").distinct()
    values = pairs.groupBy("month_year", "interest_id").agg(exact_mean(ratio, AVERAGE).cast(AVERAGE).alias("value"))
    calendar = Window.orderBy("month_year")  # a row for each calendar month
    months = clean.select("month_year").distinct().select(
        "month_year", F.lag("month_year").over(calendar).alias("earlier"), F.lead("month_year").over(calendar).alias("next")
    )
    nothing = F.lit(None).cast(AVERAGE)
    now = F.struct(F.when(F.col("earlier").isNotNull(), F.col("month_year")).alias("month"), nothing.alias("previous"), "value")
    then = F.struct(F.col("next").alias("month"), F.col("value").alias("previous"), nothing.alias("value"))
    sides = values.join(months, "month_year").select("interest_id", F.inline(F.array(now, then)))
    both = sides.where(F.col("month").isNotNull()).groupBy("month", "interest_id").agg(
        F.max("previous").alias("previous"), F.max("value").alias("value")
    )
    kept = F.col("previous").isNotNull() & F.col("value").isNotNull()
    totals = both.groupBy("month").agg(
        F.count("previous").alias("n_previous"),
        F.count("value").alias("n_value"),
        F.count_if(kept).alias("n_kept"),
        exact_mean(F.when(kept, F.col("previous")), AVERAGE).cast(AVERAGE).alias("kept_previous"),
        exact_mean(F.when(kept, F.col("value")), AVERAGE).cast(AVERAGE).alias("kept_value"),
    )
    share = lambda change, n: change.cast(AVERAGE) / F.col(n).cast("decimal(10,0)")
    contribution = (
        F.when(kept, share(F.col("value") - F.col("previous"), "n_kept"))
        .when(F.col("previous").isNull(), share(F.col("value") - F.col("kept_value"), "n_value"))
        .otherwise(share(F.col("kept_previous") - F.col("previous"), "n_previous"))
    )
    return both.join(totals.where("n_kept > 0"), "month").select(
        F.col("month").alias("month_year"),
        "interest_id",
        F.when(kept, "kept").when(F.col("previous").isNull(), "entered").otherwise("left").alias("status"),
        F.col("previous").cast("double").alias("previous_value"),
        F.col("value").cast("double").alias("value"),
        round_half_up(contribution, 12).alias("contribution"),
    )


# Independent SQL statement (DuckDB dialect) over the raw tables. Values are
# whole millionths, so that both quotients are exact fractions of whole numbers.
INTEREST_TRENDS_SQL = f"""
WITH clean AS ({CLEAN_METRICS_SQL}), monthly AS (
  SELECT interest_id, year(month_year) * 12 + month(month_year) AS m,
    CAST(ROUND(MAX(composition) * 1000000) AS HUGEINT) AS y
  FROM clean GROUP BY ALL
), placed AS (
  SELECT interest_id, m - (SELECT MAX(m) FROM monthly) - 1 AS x, y FROM monthly
), sums AS (
  SELECT interest_id, COUNT(*) AS months, COUNT(*) * SUM(x * x) - SUM(x) * SUM(x) AS spread,
    COUNT(*) * SUM(x * y) - SUM(x) * SUM(y) AS rise, SUM(x * x) * SUM(y) - SUM(x) * SUM(x * y) AS start
  FROM placed GROUP BY 1 HAVING COUNT(*) >= 2
)
SELECT interest_id, months,
  sign(rise) * ((2 * abs(rise) + spread) // (2 * spread)) / 1000000 AS trend,
  sign(start) * ((2 * abs(start) + spread) // (2 * spread)) / 1000000 AS forecast
FROM sums
"""

AVERAGE_COMPOSITION_DRIVERS_SQL = f"""
WITH clean AS ({CLEAN_METRICS_SQL}), averages AS (
  SELECT month_year, interest_id, AVG(composition / index_value) AS value
  FROM (SELECT DISTINCT month_year, interest_id, composition, index_value FROM clean) GROUP BY ALL
), months AS (
  SELECT month_year, LAG(month_year) OVER (ORDER BY month_year) AS earlier FROM (SELECT DISTINCT month_year FROM clean)
), both_months AS (
  SELECT m.month_year, i.interest_id, p.value AS previous_value, v.value
  FROM months m JOIN (SELECT DISTINCT interest_id FROM clean) i ON m.earlier IS NOT NULL
  LEFT JOIN averages p ON p.month_year = m.earlier AND p.interest_id = i.interest_id
  LEFT JOIN averages v ON v.month_year = m.month_year AND v.interest_id = i.interest_id
  WHERE p.value IS NOT NULL OR v.value IS NOT NULL
), means AS (
  SELECT month_year, COUNT(previous_value) AS n_previous, COUNT(value) AS n_value, COUNT(previous_value + value) AS n_kept,
    AVG(previous_value) FILTER (WHERE value IS NOT NULL) AS kept_previous,
    AVG(value) FILTER (WHERE previous_value IS NOT NULL) AS kept_value
  FROM both_months GROUP BY 1
)
SELECT month_year, interest_id,
  CASE WHEN previous_value IS NULL THEN 'entered' WHEN value IS NULL THEN 'left' ELSE 'kept' END AS status,
  previous_value, value,
  ROUND(CASE WHEN previous_value IS NULL THEN (value - kept_value) / n_value
             WHEN value IS NULL THEN (kept_previous - previous_value) / n_previous
             ELSE (value - previous_value) / n_kept END, 12) AS contribution
FROM both_months JOIN means USING (month_year) WHERE n_kept > 0
"""
