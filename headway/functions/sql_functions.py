"""The period measures as SQL functions, for analysts who work in Spark SQL.

``register_sql_functions(spark)`` creates two temporary SQL functions in the
session.  Both are SQL-bodied (``CREATE TEMPORARY FUNCTION ... RETURN``), so
Catalyst inlines them into the calling query like any built-in expression:

* ``wait_time_ranges(start_ts, end_ts, arrivals, next_arrival)`` — the wait
  ranges of one period, ``[0, ai - a(i-1)]`` per arrival (a0 = start) and
  ``[next - end, next - an]`` when the next arrival is known, in seconds;
* ``average_wait_time_in_period(start_ts, end_ts, arrivals, next_arrival)`` —
  the mean wait of a rider arriving uniformly within the period, in seconds.

``arrivals`` must be sorted ascending.  Example::

    SELECT average_wait_time_in_period(start_timestamp, start_timestamp + INTERVAL 1 HOUR,
                                       arrivals_in_period, next_arrival_after_period)
    FROM hourly
"""

from __future__ import annotations

from pyspark.sql import SparkSession

_RANGES_BODY = """
  concat(
    transform(arrivals, (a, i) -> named_struct(
      'lo', CAST(0 AS BIGINT),
      'hi', unix_seconds(a) - unix_seconds(CASE WHEN i = 0 THEN start_ts ELSE arrivals[i - 1] END))),
    CASE WHEN next_arrival IS NULL OR size(arrivals) = 0 THEN array()
         ELSE array(named_struct(
           'lo', unix_seconds(next_arrival) - unix_seconds(end_ts),
           'hi', unix_seconds(next_arrival) - unix_seconds(element_at(arrivals, -1)))) END)
"""

WAIT_TIME_RANGES = f"""
CREATE OR REPLACE TEMPORARY FUNCTION wait_time_ranges(
  start_ts TIMESTAMP, end_ts TIMESTAMP, arrivals ARRAY<TIMESTAMP>, next_arrival TIMESTAMP)
RETURNS ARRAY<STRUCT<lo: BIGINT, hi: BIGINT>>
RETURN {_RANGES_BODY}
"""

AVERAGE_WAIT_TIME_IN_PERIOD = f"""
CREATE OR REPLACE TEMPORARY FUNCTION average_wait_time_in_period(
  start_ts TIMESTAMP, end_ts TIMESTAMP, arrivals ARRAY<TIMESTAMP>, next_arrival TIMESTAMP)
RETURNS DOUBLE
RETURN try_divide(
  CAST(aggregate({_RANGES_BODY}, CAST(0 AS BIGINT), (acc, r) -> acc + r.hi * r.hi - r.lo * r.lo) AS DOUBLE),
  CAST(2 * aggregate({_RANGES_BODY}, CAST(0 AS BIGINT), (acc, r) -> acc + r.hi - r.lo) AS DOUBLE))
"""


def register_sql_functions(spark: SparkSession) -> None:
    """Create ``wait_time_ranges`` and ``average_wait_time_in_period`` for this session."""
    spark.sql(WAIT_TIME_RANGES)
    spark.sql(AVERAGE_WAIT_TIME_IN_PERIOD)
