"""Hourly periods, wait ranges and mean waits on small built series."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from helpers import S0, arrivals_frame
from headway.operators import arrivals as arr
from headway.operators import waits

CASES = {
    "even": ([300, 1200, 2100, 3000, 3900], [(0, 300), (0, 900), (0, 900), (0, 900), (300, 900)], 450.0),
    "uneven": ([300, 1200, 2760, 3000, 3900], [(0, 300), (0, 900), (0, 1560), (0, 240), (300, 900)], 571.0),
    "censored": ([600, 1800], [(0, 600), (0, 1200)], 500.0),
    "at_start": ([0], [(0, 0)], None),
    "gap_2h": ([1800, 9000], [(0, 1800), (5400, 7200)], 3600.0),
    "gap_over": ([1800, 9001], [(0, 1800)], 900.0),
    "at_end": ([1200, 2400, 3600], [(0, 1200), (0, 1200), (0, 1200)], 600.0),
    "tie": ([1200, 3000, 3000, 3900], [(0, 1200), (0, 1800), (0, 0), (300, 900)], 750.0),
}


def _hourly(spark, series):
    return waits.hourly_waits(arr.neighbor_arrivals(arrivals_frame(spark, series)))


@pytest.mark.parametrize("case", sorted(CASES))
def test_first_period(spark, case):
    offsets, ranges, avg = CASES[case]
    rows = _hourly(spark, {("R", case): offsets}).where(F.unix_seconds("start_timestamp") == S0).collect()
    assert len(rows) == 1
    row = rows[0]
    assert [(r["lo"], r["hi"]) for r in row["wait_time_ranges"]] == ranges
    assert row["avg_wait_seconds"] == (None if avg is None else pytest.approx(avg))
    assert row["num_arrivals"] == sum(1 for o in offsets if 0 <= o < 3600)


def test_effective_frequency_examples(spark):
    hourly = _hourly(spark, {("R", "u"): CASES["uneven"][0], ("R", "e"): CASES["even"][0]})
    out = {r["stop_id"]: r for r in waits.effective_frequency(hourly)
           .where(F.unix_seconds("start_timestamp") == S0).collect()}
    assert out["u"]["effective_headway_seconds"] == pytest.approx(1142.0)
    assert out["u"]["nominal_headway_seconds"] == pytest.approx(900.0)
    assert out["e"]["effective_headway_seconds"] == pytest.approx(900.0)


def _brute_average(arrivals: list[int], start: int) -> float | None:
    """Mean wait by integrating over every second of the period (midpoint rule, exact here)."""
    end = start + 3600
    inside = [a for a in arrivals if start <= a < end]
    after = [a for a in arrivals if a >= end]
    x = min(after) if after else None
    if x is not None and x - max(inside) > 7200:
        x = None
    trains = sorted(inside + ([x] if x is not None else []))
    total, covered = 0.0, 0
    for tau in range(start, end):
        m = tau + 0.5
        nxt = next((a for a in trains if a >= m), None)
        if nxt is not None:
            total += nxt - m
            covered += 1
    return total / covered if covered else None


def test_matches_brute_force_integration(spark):
    rng = random.Random(7)
    series = {}
    for k in range(6):
        offs = sorted(rng.randrange(0, 6 * 3600) for _ in range(rng.randrange(1, 25)))
        if k % 2:
            offs.append(offs[-1])  # a tie
        if k == 3:
            offs.append(offs[-1] + 9000)  # a long gap
        series[("R" if k < 4 else None, f"P{k}")] = offs + [None]
    hourly = _hourly(spark, series).collect()
    assert hourly
    for row in hourly:
        offs = [o for o in series[(row["route_id"], row["stop_id"])] if o is not None]
        start = int(row["start_timestamp"].replace(tzinfo=__import__("datetime").timezone.utc).timestamp())
        want = _brute_average([S0 + o for o in offs], start)
        got = row["avg_wait_seconds"]
        assert (got is None and want is None) or got == pytest.approx(want, rel=1e-9)


def test_neighbors_match_whole_series_window(spark):
    rng = random.Random(3)
    series = {}
    for k in range(5):
        offs = [rng.randrange(0, 30 * 3600) for _ in range(rng.randrange(1, 40))]
        offs += [offs[0], None, None]
        series[(None if k == 0 else "R", f"P{k % 3}")] = offs
    df = arrivals_frame(spark, series)
    got = {(r["route_id"], r["stop_id"], r["trip_uid"]): (r["prev_arrival_time"], r["next_arrival_time"])
           for r in arr.neighbor_arrivals(df).collect()}
    w = Window.partitionBy("route_id", "stop_id").orderBy(F.col("arrival_time").asc_nulls_last(), "trip_uid")
    want = {(r["route_id"], r["stop_id"], r["trip_uid"]): (r["p"], r["n"]) for r in
            df.select("*", F.lag("arrival_time").over(w).alias("p"), F.lead("arrival_time").over(w).alias("n"))
            .collect()}
    assert got == want


def test_censor_keeps_exact_limit(spark):
    df = arr.neighbor_arrivals(arrivals_frame(spark, {("R", "P"): [0, 7200, 14401]}))
    rows = sorted(arr.censor_long_gaps(df).collect(), key=lambda r: r["arrival_time"])
    assert rows[0]["next_arrival_time"] is not None
    assert rows[1]["prev_arrival_time"] is not None and rows[1]["next_arrival_time"] is None
    assert rows[2]["prev_arrival_time"] is None


def test_time_slice_over_series_with_missing_times(spark):
    from headway.operators import distribution as dist

    series = {("3", "C03N"): [0, 1200, None, None], ("3", "X"): [None]}
    hourly = _hourly(spark, series)
    # S0 is 08:00 on a Tuesday in New York.
    rows = dist.select_periods(hourly, "3", "C03N", 8, "weekday").collect()
    assert [r["num_arrivals"] for r in rows] == [2]
    assert [(x["lo"], x["hi"]) for x in rows[0]["wait_time_ranges"]] == [(0, 0), (0, 1200)]
    assert dist.select_periods(hourly, "3", "C03N", 8, "weekend").collect() == []
    assert hourly.count() == 1
