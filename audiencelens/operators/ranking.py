"""Ranking, top-k and calendar-window building blocks.

Three ways to rank rows within a group, chosen by what the caller keeps:

* ``rank_by_counting`` ranks every row. It counts rows per (group, value)
  with a map-side-combined aggregation, runs the window over the distinct
  values only and joins the ranks back. A month-partitioned window over all
  rows would put a whole month into one task; here the window sees one row
  per distinct value, and the join back is against that small table.
* ``rank_by_ranges`` ranks every row too, for values that rarely repeat: it
  sorts them within ranges and adds the number of rows in higher ranges.
* ``rank_at_most`` keeps only ranks up to k. A rank filter directly above
  the window lets Catalyst insert ``WindowGroupLimit`` on both sides of the
  shuffle, so only the top rows of each input partition move.

All give SQL ``RANK()`` semantics: 1 + the number of rows in the group with
a strictly better value, so ties share a rank and leave a gap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from audiencelens.functions.expressions import exact, month_index, round_half_up, value_label


def _ordered(c: str, descending: bool) -> Column:
    return F.col(c).desc_nulls_last() if descending else F.col(c).asc_nulls_last()


def rank_by_counting(
    df: DataFrame,
    group_cols: list[str],
    value_col: str,
    rank_col: str,
    descending: bool = True,
    group_size_col: str | None = None,
) -> DataFrame:
    """Add ``rank_col`` (int): 1 + rows of the same group with a strictly
    larger (``descending``) or smaller value. Rows whose value is null get
    no rank and are dropped; callers rank non-null values only.

    With ``group_size_col``, also add the number of rows in the group.
    """
    counts = df.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_rows"))
    before = (
        Window.partitionBy(*group_cols)
        .orderBy(_ordered(value_col, descending))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranked = counts.select(
        *group_cols,
        value_col,
        (F.coalesce(F.sum("_rows").over(before), F.lit(0)) + 1).cast("int").alias(rank_col),
        *(
            [F.sum("_rows").over(Window.partitionBy(*group_cols)).alias(group_size_col)]
            if group_size_col
            else []
        ),
    )
    return df.join(ranked, [*group_cols, value_col])


def rank_by_ranges(df: DataFrame, group_cols: list[str], value_col: str, width: float, rank_col: str) -> DataFrame:
    """Add ``rank_col`` (int): RANK() within the group by descending value.

    Rows are counted by value and values are sorted within ranges of ``width``;
    the sizes of the higher ranges give each one its first rank. No task sorts a
    whole group, and equal values always fall into the same range."""
    in_range = [*group_cols, "_range"]
    values = df.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_rows"))
    values = values.withColumn("_range", F.floor(F.col(value_col) / F.lit(width)))
    above = lambda keys, order: F.coalesce(
        F.sum("_rows").over(Window.partitionBy(*keys).orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    sizes = values.groupBy(*in_range).agg(F.sum("_rows").alias("_rows"))
    firsts = sizes.select(*in_range, above(group_cols, "_range").alias("_first"))
    within = values.select(*in_range, value_col, above(in_range, value_col).alias("_above"))
    ranks = within.join(firsts, in_range).select(
        *group_cols, value_col, (F.col("_first") + F.col("_above") + 1).cast("int").alias(rank_col)
    )
    return df.join(ranks, [*group_cols, value_col])


def rank_at_most(
    df: DataFrame,
    group_cols: list[str],
    order_col: str,
    k: int,
    rank_col: str,
    descending: bool = True,
) -> DataFrame:
    """Rows whose RANK() within the group is at most k (ties kept)."""
    w = Window.partitionBy(*group_cols).orderBy(_ordered(order_col, descending))
    return df.withColumn(rank_col, F.rank().over(w)).where(F.col(rank_col) <= k)


def first_rows(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first k rows in a total order (planned as TakeOrderedAndProject:
    a top-k per partition, merged in one small task)."""
    return df.orderBy(*order).limit(k)


def first_rows_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int) -> DataFrame:
    """The first k rows of each group in a total order (row_number, so
    exactly k; a limit on row_number also gets WindowGroupLimit)."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") <= k).drop("_pos")


def top_rows_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int, rank_col: str) -> DataFrame:
    """The first k rows of each group in a total order, numbered from 1 in ``rank_col``."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def leader_window_columns(
    leaders: DataFrame,
    partition_cols: list[str],
    value_col: str,
    name_col: str,
    preceding_months: int,
    avg_col: str,
    order_tiebreak: str = "interest_id",
) -> DataFrame:
    """Moving average and previous-leader labels over a list of leaders.

    Leaders are ordered by month, ``order_tiebreak``, name and value. The average covers
    every leader row whose month lies from ``preceding_months`` calendar months
    before up to the row's month (a RANGE frame on a month index, so a
    missing month shortens the window instead of reaching further back).
    ``last_month`` and ``2_months_ago`` label the rows 1 and 2 positions
    earlier as 'name: value'. The first two rows of each partition are
    dropped after the windows are computed.
    """
    by_position = Window.partitionBy(*partition_cols).orderBy("month_year", order_tiebreak, name_col, value_col)
    by_month = (
        Window.partitionBy(*partition_cols)
        .orderBy(month_index("month_year"))
        .rangeBetween(-preceding_months, 0)
    )
    avg = F.sum(exact(value_col)).over(by_month) / F.count(value_col).over(by_month)
    return (
        leaders.select(
            "*",
            round_half_up(avg, 2).alias(avg_col),
            value_label(F.lag(name_col, 1).over(by_position), F.lag(value_col, 1).over(by_position)).alias(
                "last_month"
            ),
            value_label(F.lag(name_col, 2).over(by_position), F.lag(value_col, 2).over(by_position)).alias(
                "2_months_ago"
            ),
            F.row_number().over(by_position).alias("_position"),
        )
        .where(F.col("_position") > 2)
        .drop("_position")
    )
