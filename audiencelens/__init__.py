"""Audience-interest analytics on Apache Spark.

The library cleanses monthly interest facts and the interest dimension,
audits their keys and dates, measures how consistently each interest
appears, finds peak and volatile interests, builds monthly leaderboards with
rolling averages, and rebuilds the monthly metrics themselves from raw
customer interactions, in batch and as restartable streams.

Every analysis is a lazy function from DataFrames to a DataFrame built from
Spark's built-in expressions, so Catalyst plans, prunes and pushes it down.
"""

__version__ = "0.1.0"
