"""The SQL-bodied period functions agree with the DataFrame operators."""

from __future__ import annotations

import pytest

from headway.functions.sql_functions import register_sql_functions
from test_waits import CASES

S = "TIMESTAMP '2024-10-29 12:00:00'"


@pytest.mark.parametrize("case", sorted(CASES))
def test_cases(spark, case):
    register_sql_functions(spark)
    offsets, ranges, avg = CASES[case]
    inside = sorted(o for o in offsets if o < 3600)
    after = [o for o in offsets if o >= 3600]
    nxt = min(after) if after and min(after) - max(inside) <= 7200 else None
    arr = ", ".join(f"{S} + INTERVAL {o} SECOND" for o in inside)
    nxt_sql = "CAST(NULL AS TIMESTAMP)" if nxt is None else f"{S} + INTERVAL {nxt} SECOND"
    args = f"{S}, {S} + INTERVAL 1 HOUR, array({arr}), {nxt_sql}"
    row = spark.sql(f"SELECT wait_time_ranges({args}) AS r, average_wait_time_in_period({args}) AS a").first()
    assert [(x["lo"], x["hi"]) for x in row["r"]] == ranges
    assert row["a"] == (None if avg is None else pytest.approx(avg))


def test_agrees_with_hourly_table(spark, sf001):
    from headway.plans import build

    register_sql_functions(spark)
    build.hourly_frame(spark, sf001).createOrReplaceTempView("hourly_for_functions")
    row = spark.sql("""
      SELECT count(*) AS n,
             count_if(wait_time_ranges(start_timestamp, start_timestamp + INTERVAL 1 HOUR, arrivals_in_period,
                                       next_arrival_after_period) <=> wait_time_ranges) AS same_ranges,
             count_if(average_wait_time_in_period(start_timestamp, start_timestamp + INTERVAL 1 HOUR,
                                                  arrivals_in_period, next_arrival_after_period)
                      <=> avg_wait_seconds) AS same_avg
      FROM hourly_for_functions""").first()
    assert row["n"] == row["same_ranges"] == row["same_avg"] > 0
