"""Client lists and the per-client monthly interest metrics rebuilt from
customer interactions.

composition = 100 x (listed customers of the client who interacted with the
interest that month) / (the client's list size); index_value = composition /
(the mean over all clients of their composition for that interest and month,
absent clients counting 0). Both are rounded to 2 places on exact decimals.

Scale notes: events are reduced to distinct (client, interest, month,
customer) before the membership check, which is the grain the distinct
count needs anyway. Per (interest, month) windows hold at most one row per
client, and the client table is a fixed, small list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audiencelens.functions.expressions import (
    COUNT_DECIMAL,
    count_ratio,
    exact,
    month_from_text,
    month_index,
    percent,
    round_half_up,
    sample_stddev,
)
from audiencelens.operators.interactions import EVENT_VIEWS_SQL, listed_pairs
from audiencelens.operators.ranking import first_rows_per_group, leader_window_columns


def audience_list_sizes(audience_members: DataFrame, client_accounts: DataFrame) -> DataFrame:
    """Distinct listed customers of every client (0 when none)."""
    sizes = audience_members.groupBy("client_id").agg(F.count_distinct("customer_id").alias("list_size"))
    return client_accounts.select("client_id", "client_name").join(sizes, "client_id", "left").select(
        "client_id", "client_name", F.coalesce("list_size", F.lit(0)).alias("list_size")
    )


def list_size_by_month(
    audience_members: DataFrame, client_accounts: DataFrame, events: DataFrame
) -> DataFrame:
    """Each client's list size at the end of every month that has events.

    A customer counts from their earliest joining. Customers are counted per
    (client, joining month) and a running sum per client over months gives
    the size; the months come from the events as a small array (one entry
    per calendar month), exploded per client instead of a cross join.
    """
    months = events.select(F.sort_array(F.collect_set("month_year"))).scalar()
    grid = client_accounts.select("client_id", F.explode(months).alias("month_year")).select(
        "client_id", "month_year", F.lit(0).cast("bigint").alias("joined"), F.lit(True).alias("_report")
    )
    first_join = audience_members.groupBy("client_id", "customer_id").agg(
        F.min("joined_at").alias("joined_at")
    )
    joins = (
        first_join.groupBy("client_id", F.trunc(F.to_date("joined_at"), "month").alias("month_year"))
        .agg(F.count(F.lit(1)).alias("joined"))
        .select("client_id", "month_year", "joined", F.lit(False).alias("_report"))
    )
    running = (
        Window.partitionBy("client_id")
        .orderBy("month_year")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        grid.unionByName(joins)
        .withColumn("list_size", F.sum("joined").over(running))
        .where(F.col("_report"))
        .select("client_id", "month_year", "list_size")
    )


def list_retention(events: DataFrame, audience_members: DataFrame) -> DataFrame:
    """Cohort retention of audience lists.

    A listed customer belongs to the cohort of the month of their earliest
    joining of a client's list (members with no joining time have no
    cohort). Per client, cohort and event month from the cohort month on:
    the cohort's size, the cohort members who interacted with the client
    that month, and that share in percent. Months in which no cohort member
    interacted have no row.

    Events are first reduced to distinct (client, customer, month), then
    joined with the members on (client, customer), so a client holding a
    large share of the data still spreads over many tasks by customer.
    """
    firsts = (
        audience_members.where(F.col("client_id").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy("client_id", "customer_id")
        .agg(F.min("joined_at").alias("joined_at"))
        .where(F.col("joined_at").isNotNull())
        .select("client_id", "customer_id", F.trunc(F.to_date("joined_at"), "month").alias("cohort_month"))
    )
    cohorts = firsts.groupBy("client_id", "cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        events.select("client_id", "customer_id", "month_year")
        .distinct()
        .join(firsts, ["client_id", "customer_id"])
        .where(F.col("month_year") >= F.col("cohort_month"))
    )
    retained = active.groupBy("client_id", "cohort_month", "month_year").agg(
        F.count(F.lit(1)).alias("retained_customers")
    )
    return retained.join(cohorts, ["client_id", "cohort_month"]).select(
        "client_id",
        "cohort_month",
        "month_year",
        (month_index("month_year") - month_index("cohort_month")).alias("months_since"),
        "cohort_size",
        "retained_customers",
        percent(F.col("retained_customers"), F.col("cohort_size")).alias("retention_pct"),
    )


def counted_reach(events: DataFrame, audience_members: DataFrame) -> DataFrame:
    """Distinct (client_id, interest_id, month_year, customer_id) of events
    whose customer is on the client's list."""
    reached = events.select("client_id", "interest_id", "month_year", "customer_id").distinct()
    return reached.join(listed_pairs(audience_members), ["client_id", "customer_id"], "left_semi")


def composition_index(
    events: DataFrame, audience_members: DataFrame, client_accounts: DataFrame
) -> DataFrame:
    """Monthly composition and index per client and interest."""
    customers = counted_reach(events, audience_members).groupBy("client_id", "interest_id", "month_year").agg(
        F.count(F.lit(1)).alias("customers")
    )
    sizes = audience_list_sizes(audience_members, client_accounts).select("client_id", "list_size")
    client_count = client_accounts.select(F.count_distinct("client_id")).scalar()
    with_comp = customers.join(sizes, "client_id").select(
        "client_id",
        "interest_id",
        "month_year",
        "customers",
        F.round(count_ratio(F.col("customers") * 100, F.col("list_size")), 2).alias("_comp"),
    )
    all_clients = Window.partitionBy("interest_id", "month_year")
    # index = composition / (sum of compositions / clients) = composition x clients / sum
    # A month where every client's composition rounds to 0.00 has no index (null).
    index = F.try_divide(
        exact("_comp") * client_count.cast("decimal(10,0)"), F.sum(exact("_comp")).over(all_clients)
    )
    return with_comp.select(
        "client_id",
        "interest_id",
        "month_year",
        "customers",
        F.col("_comp").cast("double").alias("composition"),
        round_half_up(index, 2).alias("index_value"),
    )


def client_interest_reach_share(
    events: DataFrame, audience_members: DataFrame, client_accounts: DataFrame
) -> DataFrame:
    """Per client and month: listed customers reached by any interest, as a
    share of the list (the ceiling of every composition)."""
    reached = events.select("client_id", "month_year", "customer_id").distinct()
    listed_events = reached.join(
        listed_pairs(audience_members), ["client_id", "customer_id"], "left_semi"
    )
    active = listed_events.groupBy("client_id", "month_year").agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    sizes = audience_list_sizes(audience_members, client_accounts).select("client_id", "list_size")
    return active.join(sizes, "client_id").select(
        "client_id",
        "month_year",
        "active_customers",
        percent(F.col("active_customers"), F.col("list_size")).alias("reach_pct"),
    )


METRIC_COLUMNS = [
    "client_id",
    "_month",
    "_year",
    "month_year",
    "interest_id",
    "composition",
    "index_value",
    "ranking",
    "percentile_ranking",
]


def client_metrics_rebuild(composition: DataFrame) -> DataFrame:
    """Each client's monthly metrics table: ranking by index within the
    client and month, and percentile 100 x (n - ranking) / n, where n counts
    every interest of the client and month. Rows without an index, where
    every client's composition rounds to 0.00, rank last.

    The input holds one row per (client, interest, month), so a client's
    month has at most one row per interest: a plain window over it ranks in
    one pass, without joining counts back to the input, which would compute
    the whole composition twice.
    """
    return with_ranking(composition).select(*METRIC_COLUMNS)


def with_ranking(composition: DataFrame) -> DataFrame:
    """Rows of composition_index with month, year, ranking and percentile."""
    by_group = Window.partitionBy("client_id", "month_year")
    ranking = F.rank().over(by_group.orderBy(F.col("index_value").desc_nulls_last()))
    ranked = composition.withColumns({"_n": F.count(F.lit(1)).over(by_group), "ranking": ranking})
    return ranked.withColumns(
        {
            "_month": F.month("month_year"),
            "_year": F.year("month_year"),
            "percentile_ranking": percent(F.col("_n") - F.col("ranking"), F.col("_n")),
        }
    ).drop("_n")


def client_delivery_comparison(composition: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Delivered monthly metrics beside the ones rebuilt from interactions.

    Of several deliveries for a client, month and interest the latest counts,
    ties going to the greatest figures. Every key found on either side has a
    row, for clients that have a delivery at all.
    """
    measures = ["customers", "composition", "index_value", "ranking", "percentile_ranking"]
    short = {"index_value": "index", "percentile_ranking": "percentile"}
    key = ["client_id", "month_year", "interest_id"]

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(
            *key, *(F.col(m).alias(f"{name}_{short.get(m, m)}") for m in measures), F.lit(True).alias(f"_{name}")
        )

    latest = (
        deliveries.withColumn("month_year", month_from_text("month_year"))
        .groupBy(*key)
        .agg(F.max(F.struct("delivered_at", *measures)).alias("last"))
        .select(*key, "last.*")
    )
    audited = deliveries.select("client_id").distinct()
    rebuilt = with_ranking(composition).join(audited, "client_id", "left_semi")
    both = side(latest, "delivered").join(side(rebuilt, "rebuilt"), key, "full")
    difference = lambda m: round_half_up(exact(f"delivered_{m}") - exact(f"rebuilt_{m}"), 2)
    found_in = F.when(F.col("_rebuilt").isNull(), "delivered").when(F.col("_delivered").isNull(), "rebuilt")
    return both.select(
        *key,
        found_in.otherwise("both").alias("found_in"),
        "delivered_customers",
        "rebuilt_customers",
        "delivered_composition",
        "rebuilt_composition",
        difference("composition").alias("composition_diff"),
        "delivered_index",
        "rebuilt_index",
        difference("index").alias("index_diff"),
        "delivered_ranking",
        "rebuilt_ranking",
        "delivered_percentile",
        "rebuilt_percentile",
    )


def industry_benchmark(composition: DataFrame, client_accounts: DataFrame) -> DataFrame:
    """Mean composition of an industry's clients against that of all clients.

    Clients without a row for an interest and month count as 0. Clients
    without an industry count among all clients only.
    """
    key = ["interest_id", "month_year"]
    accounts = client_accounts.select("client_id", "industry")
    sizes = accounts.where("industry IS NOT NULL").groupBy("industry").agg(F.count(F.lit(1)).alias("clients"))
    everyone = accounts.select(F.count(F.lit(1))).scalar()
    per_industry = (
        composition.join(accounts, "client_id").groupBy("industry", *key).agg(F.sum(exact("composition")).alias("total"))
    )
    overall = per_industry.groupBy(*key).agg((F.sum("total").cast("double") / everyone).alias("all_composition"))
    mean = F.col("total").cast("double") / F.col("clients")
    return (
        per_industry.join(sizes, "industry")
        .join(overall, key)
        .select("industry", *key, "clients", mean.alias("composition"), "all_composition")
        .withColumn("index_value", F.try_divide("composition", "all_composition"))
    )


def client_top_interests(metrics: DataFrame, latest_map: DataFrame, k: int = 10) -> DataFrame:
    names = latest_map.select(F.col("id").alias("interest_id"), "interest_name")
    return (
        metrics.where(F.col("ranking") <= k)
        .join(names, "interest_id", "left")
        .select("client_id", "month_year", "interest_id", "interest_name", "index_value", "ranking")
    )


def client_volatile_interests(metrics: DataFrame, k: int = 5) -> DataFrame:
    """Per client, the k interests whose percentile varies most over months."""
    groups = (
        metrics.groupBy("client_id", "interest_id")
        .agg(
            sample_stddev("percentile_ranking", 1).alias("std_deviation"),
            F.count(F.lit(1)).alias("rec_count"),
        )
        .where(F.col("rec_count") > 1)
    )
    return first_rows_per_group(
        groups, ["client_id"], [F.col("std_deviation").desc_nulls_last(), F.col("interest_id")], k
    )


def client_leader_rolling_average(
    metrics: DataFrame, latest_map: DataFrame, preceding_months: int = 3
) -> DataFrame:
    """Per client: each month's leading interests by index, the moving
    average of leading values and labels for the two previous leaders."""
    names = latest_map.select(F.col("id").alias("interest_id"), "interest_name")
    leaders = (
        metrics.where(F.col("ranking") == 1)
        .join(names, "interest_id", "left")
        .select("client_id", "month_year", "interest_id", "interest_name", "index_value")
    )
    rolled = leader_window_columns(
        leaders, ["client_id"], "index_value", "interest_name", preceding_months, "3_months_mov_avg"
    )
    return rolled.select(
        "client_id",
        "month_year",
        "interest_id",
        "interest_name",
        F.col("index_value").alias("month_max_index"),
        "3_months_mov_avg",
        "last_month",
        "2_months_ago",
    )


def client_scorecard(events: DataFrame, list_sizes: DataFrame, reach_share: DataFrame, metrics: DataFrame) -> DataFrame:
    """One row per client and month with events: list size, reach, number of
    interests and the one with the greatest index (then composition, then the
    smallest id). Months without a client's customers have zeros."""
    months = events.select(F.sort_array(F.collect_set("month_year"))).scalar()
    grid = list_sizes.select("client_id", "client_name", "list_size", F.explode(months).alias("month_year"))
    best = F.max(F.struct("index_value", "composition", (-F.col("interest_id")).alias("id")))
    interests = metrics.groupBy("client_id", "month_year").agg(F.count(F.lit(1)).alias("interests"), best.alias("best"))
    key = ["client_id", "month_year"]
    return grid.join(reach_share, key, "left").join(interests, key, "left").select(
        "client_id",
        "client_name",
        "month_year",
        "list_size",
        F.coalesce("active_customers", F.lit(0)).alias("active_customers"),
        F.coalesce("reach_pct", F.lit(0.0)).alias("reach_pct"),
        F.coalesce("interests", F.lit(0)).alias("interests"),
        (-F.col("best.id")).alias("top_interest_id"),
    )


# Independent SQL statements (DuckDB dialect) over the raw tables.

LATEST_SQL = """latest AS (
  SELECT id, interest_name FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY
      COALESCE(last_modified, created_at) DESC, interest_name DESC NULLS LAST,
      NULLIF(interest_summary, '') DESC NULLS LAST, created_at DESC NULLS LAST,
      last_modified DESC NULLS LAST) AS r
    FROM interest_map
  ) WHERE r = 1
)
"""

_AUDIENCE_SQL = """, sizes AS (
  SELECT c.client_id, c.client_name, COUNT(DISTINCT a.customer_id) AS list_size
  FROM client_accounts c LEFT JOIN audience_members a ON a.client_id = c.client_id
  GROUP BY 1, 2
), counted AS (
  SELECT DISTINCT e.client_id, e.interest_id, e.month_year, e.customer_id FROM events e
  WHERE EXISTS (SELECT 1 FROM audience_members a
                WHERE a.client_id = e.client_id AND a.customer_id = e.customer_id)
), comp AS (
  SELECT c.client_id, c.interest_id, c.month_year, COUNT(*) AS customers,
         (20000 * COUNT(*) + s.list_size) // (2 * s.list_size) AS comp_h
  FROM counted c JOIN sizes s ON s.client_id = c.client_id GROUP BY 1, 2, 3, s.list_size
), ci AS (
  SELECT client_id, interest_id, month_year, customers,
    CAST(comp_h AS DOUBLE) / 100 AS composition,
    CAST((200 * comp_h * (SELECT COUNT(DISTINCT client_id) FROM client_accounts)
          + SUM(comp_h) OVER (PARTITION BY interest_id, month_year))
         // (2 * SUM(comp_h) OVER (PARTITION BY interest_id, month_year)) AS DOUBLE) / 100 AS index_value
  FROM comp
), rebuilt AS (
  SELECT client_id, CAST(month(month_year) AS INTEGER) AS _month, CAST(year(month_year) AS INTEGER) AS _year,
    month_year, interest_id, composition, index_value, ranking,
    CAST((20000 * (n - ranking) + n) // (2 * n) AS DOUBLE) / 100 AS percentile_ranking
  FROM (
    SELECT *, CAST(RANK() OVER (PARTITION BY client_id, month_year ORDER BY index_value DESC) AS INTEGER) AS ranking,
              COUNT(*) OVER (PARTITION BY client_id, month_year) AS n
    FROM ci
  )
), """ + LATEST_SQL

AUDIENCE_LIST_SIZES_SQL = EVENT_VIEWS_SQL + _AUDIENCE_SQL + "SELECT * FROM sizes"

COMPOSITION_INDEX_SQL = EVENT_VIEWS_SQL + _AUDIENCE_SQL + "SELECT * FROM ci"

CLIENT_METRICS_REBUILD_SQL = EVENT_VIEWS_SQL + _AUDIENCE_SQL + "SELECT * FROM rebuilt"

CLIENT_INTEREST_REACH_SHARE_SQL = EVENT_VIEWS_SQL + _AUDIENCE_SQL + """
SELECT c.client_id, c.month_year, COUNT(DISTINCT c.customer_id) AS active_customers,
  CAST((20000 * COUNT(DISTINCT c.customer_id) + s.list_size) // (2 * s.list_size) AS DOUBLE) / 100 AS reach_pct
FROM counted c JOIN sizes s ON s.client_id = c.client_id GROUP BY c.client_id, c.month_year, s.list_size
"""

CLIENT_TOP_INTERESTS_SQL = EVENT_VIEWS_SQL + _AUDIENCE_SQL + """
SELECT r.client_id, r.month_year, r.interest_id, l.interest_name, r.index_value, r.ranking
FROM rebuilt r LEFT JOIN latest l ON l.id = r.interest_id WHERE r.ranking <= 10
"""

CLIENT_MONTHLY_REPORT_SQL = EVENT_VIEWS_SQL + _AUDIENCE_SQL + """
, active AS (
  SELECT client_id, month_year, COUNT(DISTINCT customer_id) AS active_customers FROM counted GROUP BY 1, 2
), best AS (
  SELECT client_id, month_year, COUNT(*) AS interests,
    FIRST(interest_id ORDER BY index_value DESC NULLS LAST, composition DESC, interest_id) AS top_interest_id
  FROM rebuilt GROUP BY 1, 2
)
SELECT s.client_id, s.client_name, m.month_year, s.list_size, COALESCE(active_customers, 0) AS active_customers,
  COALESCE(CAST((20000 * active_customers + s.list_size) // (2 * s.list_size) AS DOUBLE) / 100, 0) AS reach_pct,
  COALESCE(interests, 0) AS interests, top_interest_id
FROM sizes s CROSS JOIN (SELECT DISTINCT month_year FROM events) m
LEFT JOIN active a ON a.client_id = s.client_id AND a.month_year = m.month_year
LEFT JOIN best b ON b.client_id = s.client_id AND b.month_year = m.month_year
"""

CLIENT_VOLATILE_INTERESTS_SQL = EVENT_VIEWS_SQL + _AUDIENCE_SQL + """
SELECT client_id, interest_id, std_deviation, rec_count FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY client_id ORDER BY std_deviation DESC NULLS LAST, interest_id) AS pos
  FROM (
    SELECT client_id, interest_id,
      CAST(ROUND(CAST(STDDEV_SAMP(percentile_ranking) AS DECIMAL(18,8)), 1) AS DOUBLE) AS std_deviation,
      COUNT(*) AS rec_count
    FROM rebuilt GROUP BY 1, 2 HAVING COUNT(*) > 1
  )
) WHERE pos <= 5
"""

CLIENT_LEADER_ROLLING_AVERAGE_SQL = EVENT_VIEWS_SQL + _AUDIENCE_SQL + """
, leaders AS (
  SELECT r.client_id, r.month_year, r.interest_id, l.interest_name, r.index_value,
         CAST(ROUND(r.index_value * 100) AS BIGINT) AS v_h,
         year(r.month_year) * 12 + month(r.month_year) AS mi
  FROM rebuilt r LEFT JOIN latest l ON l.id = r.interest_id WHERE r.ranking = 1
), rolled AS (
  SELECT *,
    CAST((2 * SUM(v_h) OVER m + COUNT(*) OVER m) // (2 * COUNT(*) OVER m) AS DOUBLE) / 100 AS mov_avg,
    LAG(interest_name, 1) OVER w || ': ' || CAST(CAST(LAG(v_h, 1) OVER w AS DECIMAL(20,0)) / 100 AS DECIMAL(20,2)) AS last_month,
    LAG(interest_name, 2) OVER w || ': ' || CAST(CAST(LAG(v_h, 2) OVER w AS DECIMAL(20,0)) / 100 AS DECIMAL(20,2)) AS two_back,
    ROW_NUMBER() OVER w AS pos
  FROM leaders
  WINDOW w AS (PARTITION BY client_id ORDER BY month_year, interest_id),
         m AS (PARTITION BY client_id ORDER BY mi RANGE BETWEEN 3 PRECEDING AND CURRENT ROW)
)
SELECT client_id, month_year, interest_id, interest_name, index_value AS month_max_index,
       mov_avg AS "3_months_mov_avg", last_month, two_back AS "2_months_ago"
FROM rolled WHERE pos > 2
"""

LIST_SIZE_BY_MONTH_SQL = EVENT_VIEWS_SQL + """
, months AS (SELECT DISTINCT month_year FROM events),
first_join AS (
  SELECT client_id, customer_id, MIN(joined_at) AS joined_at FROM audience_members GROUP BY 1, 2
)
SELECT c.client_id, m.month_year,
  (SELECT COUNT(*) FROM first_join f
   WHERE f.client_id = c.client_id AND f.joined_at < CAST(m.month_year + INTERVAL 1 MONTH AS TIMESTAMP))
   AS list_size
FROM client_accounts c, months m
"""

LIST_RETENTION_SQL = EVENT_VIEWS_SQL + """
, firsts AS (
  SELECT client_id, customer_id, CAST(date_trunc('month', MIN(joined_at)) AS DATE) AS cohort_month
  FROM audience_members WHERE client_id IS NOT NULL AND customer_id IS NOT NULL
  GROUP BY 1, 2 HAVING MIN(joined_at) IS NOT NULL
), cohorts AS (
  SELECT client_id, cohort_month, COUNT(*) AS cohort_size FROM firsts GROUP BY 1, 2
), active AS (
  SELECT DISTINCT f.client_id, f.cohort_month, e.month_year, e.customer_id
  FROM firsts f JOIN events e ON e.client_id = f.client_id AND e.customer_id = f.customer_id
  WHERE e.month_year >= f.cohort_month
)
SELECT a.client_id, a.cohort_month, a.month_year,
  CAST((year(a.month_year) * 12 + month(a.month_year)) - (year(a.cohort_month) * 12 + month(a.cohort_month))
       AS INTEGER) AS months_since,
  c.cohort_size, COUNT(*) AS retained_customers,
  CAST((20000 * COUNT(*) + c.cohort_size) // (2 * c.cohort_size) AS DOUBLE) / 100 AS retention_pct
FROM active a JOIN cohorts c ON c.client_id = a.client_id AND c.cohort_month = a.cohort_month
GROUP BY a.client_id, a.cohort_month, a.month_year, c.cohort_size
"""
