"""The supplier's monthly deliveries, with every correction kept.

A row is usable when its month text is exact and its client exists. Usable
rows of one client, month and interest form a history: each delivery whose
figures differ from the one before is a version, valid until the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY = ["client_id", "month_year", "interest_id"]
FIGURES = ["customers", "composition", "index_value", "ranking", "percentile_ranking"]
MONTH_TEXT = r"^(0[1-9]|1[0-2])-[0-9]{4}\z"


def with_reject_reason(deliveries: DataFrame, client_accounts: DataFrame) -> DataFrame:
    """Deliveries with ``reason``: the first failed check, or null when usable."""
    clients = client_accounts.select("client_id").distinct().withColumn("_known", F.lit(True))
    good_month = F.coalesce(F.col("month_year").rlike(MONTH_TEXT), F.lit(False))
    reason = F.when(~good_month, "bad_month").when(F.col("_known").isNull(), "unknown_client")
    return deliveries.join(clients, "client_id", "left").select(*deliveries.columns, reason.alias("reason"))


def delivery_versions(usable: DataFrame) -> DataFrame:
    """Every version of the figures for a client, month (a date) and interest.

    Of rows delivered at the same time the greatest figures count, compared in
    their order with null lowest. Repeated rows and deliveries without a
    change add nothing. A history is as long as its deliveries, so each one's
    window is small."""
    figures = F.struct(*FIGURES)
    history = Window.partitionBy(*KEY).orderBy("delivered_at")
    changed = (
        usable.groupBy(*KEY, "delivered_at")
        .agg(F.max(figures).alias("f"))
        .withColumn("before", F.lag("f").over(history))
        .where(~F.col("f").eqNullSafe(F.col("before")))
    )
    return changed.select(
        *KEY,
        F.row_number().over(history).alias("version"),
        "f.*",
        F.col("delivered_at").alias("valid_from"),
        F.lead("delivered_at").over(history).alias("valid_to"),
    )


DELIVERY_LOAD_SQL = """
WITH usable AS (
  SELECT DISTINCT d.* REPLACE (CAST(strptime('01-' || month_year, '%d-%m-%Y') AS DATE) AS month_year)
  FROM metric_deliveries d
  WHERE regexp_full_match(month_year, '(0[1-9]|1[0-2])-[0-9]{4}')
    AND client_id IN (SELECT client_id FROM client_accounts)
), counted AS (
  SELECT *, [CAST(customers AS VARCHAR), CAST(composition AS VARCHAR), CAST(index_value AS VARCHAR),
             CAST(ranking AS VARCHAR), CAST(percentile_ranking AS VARCHAR)] AS figures
  FROM usable
  QUALIFY ROW_NUMBER() OVER (PARTITION BY client_id, month_year, interest_id, delivered_at
    ORDER BY customers DESC NULLS LAST, composition DESC NULLS LAST, index_value DESC NULLS LAST,
             ranking DESC NULLS LAST, percentile_ranking DESC NULLS LAST) = 1
), changed AS (
  SELECT * FROM counted
  QUALIFY figures IS DISTINCT FROM LAG(figures) OVER (PARTITION BY client_id, month_year, interest_id ORDER BY delivered_at)
)
SELECT client_id, month_year, interest_id, CAST(ROW_NUMBER() OVER w AS INTEGER) AS version, customers, composition,
       index_value, ranking, percentile_ranking, delivered_at AS valid_from, LEAD(delivered_at) OVER w AS valid_to
FROM changed WINDOW w AS (PARTITION BY client_id, month_year, interest_id ORDER BY delivered_at)
"""
