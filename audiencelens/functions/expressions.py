"""Column expressions built from Spark's built-in functions only.

Measures arrive as doubles with two decimal places. Every ratio, mean and
percentage is computed on exact decimals and rounded half away from zero
(``F.round`` on a decimal), so results do not depend on binary floating
point. Rounded values are returned as doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Measures are read as exact decimals with 6 places.
MEASURE_DECIMAL = "decimal(18,6)"
# Whole numbers (rankings, counts) as exact decimals.
COUNT_DECIMAL = "decimal(20,0)"

MONTH_TEXT_PATTERN = r"^[0-9]{1,2}-[0-9]{4}\z"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_sentinel(c: str | Column, sentinel: str) -> Column:
    """The exact sentinel text becomes null; no trimming, no case folding."""
    return F.nullif(col_(c), F.lit(sentinel))


def strict_cast(c: str | Column, type_name: str, what: str) -> Column:
    """Cast text, failing the job on text that is not a valid value.

    Nulls stay null. The check does not depend on the session's ANSI setting.
    """
    c = col_(c)
    parsed = c.try_cast(type_name)
    if type_name in ("int", "bigint"):  # a cast alone would accept spaces around the digits
        parsed = F.when(c.rlike(r"^[+-]?[0-9]+\z"), parsed)
    return F.when(
        c.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"invalid {what}: '"), c, F.lit("'"))),
    ).otherwise(parsed)


def month_from_text(c: str | Column) -> Column:
    """'MM-YYYY' or 'M-YYYY' to the first day of that month; other text fails."""
    c = col_(c)
    parsed = F.when(c.rlike(MONTH_TEXT_PATTERN), F.try_to_date(c, "M-yyyy"))
    return F.when(
        c.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit("invalid month text: '"), c, F.lit("'"))),
    ).otherwise(parsed)


def exact(c: str | Column) -> Column:
    """A two-place measure as an exact decimal."""
    return col_(c).cast(MEASURE_DECIMAL)


def round_half_up(c: Column, places: int) -> Column:
    """Round an exact decimal half away from zero and return a double."""
    return F.round(c, places).cast("double")


def exact_mean(c: str | Column, decimal_type: str = MEASURE_DECIMAL) -> Column:
    """Aggregate: exact decimal mean (sum / count), not rounded."""
    c = col_(c)
    return F.sum(c.cast(decimal_type)) / F.count(c)


def count_ratio(num: Column, den: Column) -> Column:
    """Quotient of two whole numbers as a decimal with 18 places."""
    return num.cast(COUNT_DECIMAL) / den.cast(COUNT_DECIMAL)


def measure_ratio(num: str | Column, den: str | Column) -> Column:
    """Quotient of two measures read as exact decimals, with 20 places.

    A zero divisor fails the job, whatever the session's ANSI setting."""
    zero = F.raise_error(F.lit(f"cannot divide by zero: {den}"))
    return F.when(exact(den) == 0, zero).otherwise(F.try_divide(exact(num), exact(den)))


def percent(part: Column, whole: Column, places: int = 2) -> Column:
    """100 x part / whole for whole numbers, rounded half away from zero."""
    return round_half_up(count_ratio(part * F.lit(100), whole), places)


def month_index(c: str | Column) -> Column:
    """Months since year 0: consecutive calendar months differ by one."""
    c = col_(c)
    return F.year(c) * 12 + F.month(c)


def month_span(first: str | Column, last: str | Column) -> Column:
    """Whole calendar months from first to last (both month starts)."""
    return month_index(last) - month_index(first)


def sample_stddev(c: str | Column, places: int) -> Column:
    """Aggregate: sample standard deviation rounded half away from zero.

    The double result is fixed to 8 places first, so the last bits of the
    floating-point accumulation never decide a rounding.
    """
    return round_half_up(F.stddev_samp(col_(c)).cast("decimal(18,8)"), places)


def value_label(name: Column, value: Column) -> Column:
    """'name: 1.23' with exactly two decimals; null when either part is null."""
    return F.concat(name, F.lit(": "), value.cast("decimal(20,2)").cast("string"))
