"""A small fact table and dimension whose results can be checked by hand.

November is missing, id 9 has no dimension row, 2.01 / 2.00 lands exactly on
a rounding boundary, ids 2 and 3 share a name and id 4 has no facts.
"""

from __future__ import annotations

import datetime as dt

from audiencelens.sources.schemas import INTEREST_MAP, INTEREST_METRICS_RAW

# (_month, _year, month_year, interest_id, composition, index_value, ranking, percentile_ranking)
GOLDEN_METRICS = [
    ("7", "2018", "07-2018", "1", 6.00, 2.00, 1, 90.0),
    ("7", "2018", "07-2018", "2", 2.01, 2.00, 2, 50.0),
    ("8", "2018", "08-2018", "1", 4.00, 2.00, 2, 70.0),
    ("8", "2018", "08-2018", "2", 10.00, 2.50, 1, 80.0),
    ("9", "2018", "09-2018", "1", 10.00, 2.00, 1, 60.0),
    ("9", "2018", "09-2018", "3", 1.50, 1.50, 2, 10.0),
    ("10", "2018", "10-2018", "1", 16.00, 2.00, 1, 40.0),
    ("10", "2018", "10-2018", "9", 20.00, 1.00, 2, 5.0),
    ("12", "2018", "12-2018", "1", 2.01, 2.00, 1, 20.0),
    ("NULL", "NULL", "NULL", "NULL", 5.00, 1.00, 3, 1.0),
    ("NULL", "NULL", "NULL", "2", 5.00, 1.00, 3, 1.0),
]


def _ts(text: str | None):
    return None if text is None else dt.datetime.fromisoformat(text)


GOLDEN_MAP = [
    (1, "Alpha", "First", _ts("2018-01-01 09:00:00"), _ts("2018-02-01 09:00:00")),
    (2, "Beta", "", _ts("2018-07-15 10:00:00"), _ts("2018-07-15 10:00:00")),
    (3, "Beta", "Third", _ts("2018-10-02 11:00:00"), None),
    (4, "Delta", "Fourth", _ts("2018-01-01 09:00:00"), _ts("2018-01-01 09:00:00")),
]


def raw_metrics(spark, rows=None):
    return spark.createDataFrame(GOLDEN_METRICS if rows is None else rows, INTEREST_METRICS_RAW)


def raw_map(spark, rows=None):
    return spark.createDataFrame(GOLDEN_MAP if rows is None else rows, INTEREST_MAP)
