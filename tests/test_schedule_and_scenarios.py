"""The stop dimension and the what-if arrival patterns."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from headway.operators import scenarios, schedule


def test_stop_dimension_example(spark):
    trips = spark.createDataFrame(
        [("t1", "6X", "WKD", "North", 0, None), ("t2", "4", "WKD", "North", 0, None),
         ("t3", "6", "SAT", None, 0, None), ("t4", "6", "SAT", "South", 1, None)],
        "trip_id string, route_id string, service_id string, trip_headsign string, direction_id bigint, "
        "shape_id string")
    stop_times = spark.createDataFrame(
        [(t, "00:00:00", "00:00:00", "E1", 1) for t in ("t1", "t2", "t3", "t4", "missing")]
        + [("t1", "00:01:00", "00:01:00", "NOPE", 2)],
        "trip_id string, arrival_time string, departure_time string, stop_id string, stop_sequence bigint")
    stops = spark.createDataFrame([("E1", "Elm St", 0.0, 0.0, 0, None), ("E2", "Quiet St", 0.0, 0.0, 0, None)],
                                  "stop_id string, stop_name string, stop_lat double, stop_lon double, "
                                  "location_type bigint, parent_station string")
    dim = schedule.build_stops_cleaned(trips, stop_times, stops).collect()
    assert [r["stop_id"] for r in dim] == ["E1"]
    row = dim[0]
    assert row["stop_name_full"] == "Elm St [4,6]"
    assert row["route_ids"] == ["4", "6", "6X"]
    details = {(d["route_id"], tuple((s["service_id"], s["trip_headsign"]) for s in d["services"]))
               for d in row["route_details"]}
    assert details == {("6X", (("WKD", "North"),)), ("4", (("WKD", "North"),)), ("6", (("SAT", None),)),
                       ("6", (("SAT", "South"),))}


def _scenarios(spark, rows):
    return spark.createDataFrame(rows, "scenario_id bigint, scenario string, period_seconds bigint, "
                                       "arrival_offsets array<bigint>")


EVEN = [300, 1200, 2100, 3000, 3900]
UNEVEN = [3900, 300, 2760, 1200, 3000]


def test_scenario_measures(spark):
    df = _scenarios(spark, [(1, "even", 3600, EVEN), (2, "uneven", 3600, UNEVEN), (3, "sparse", 3600, [600, 1800]),
                            (4, None, 3600, []), (5, None, 3600, None)])
    avg = {r["scenario_id"]: r["avg_wait_seconds"] for r in scenarios.scenario_average_wait(df).collect()}
    assert avg[1] == pytest.approx(450) and avg[2] == pytest.approx(571) and avg[3] == pytest.approx(250)
    assert avg[4] is None and avg[5] is None
    summary = {r["scenario_id"]: r for r in scenarios.scenario_wait_summary(df).collect()}
    s = summary[2]
    assert (s["trains_in_period"], s["effective_headway_seconds"], s["nominal_headway_seconds"]) == (4, 1142, 900)
    assert s["median_wait_seconds"] == pytest.approx(520)
    assert summary[4]["median_wait_seconds"] is None and summary[4]["trains_in_period"] is None
    ranges = {r["scenario_id"]: [(x["lo"], x["hi"]) for x in r["wait_time_ranges"]]
              for r in scenarios.scenario_wait_ranges(df).collect()}
    assert ranges[1] == [(0, 300), (0, 900), (0, 900), (0, 900), (300, 900)]
    assert ranges[5] == []


def test_scenario_distribution(spark):
    df = _scenarios(spark, [(2, "uneven", 3600, UNEVEN), (4, None, 3600, [])])
    rows = sorted(scenarios.scenario_wait_distribution(df).collect(), key=lambda r: r["knot_seconds"])
    assert [r["scenario_id"] for r in rows] == [2] * 5
    assert [r["knot_seconds"] for r in rows] == [0, 240, 300, 900, 1560]
    assert [r["pdf"] for r in rows] == pytest.approx([4, 4, 3, 3, 1])
    assert [r["cdf"] for r in rows] == pytest.approx([0, 16 / 60, 19 / 60, 49 / 60, 1])


def test_scenario_curve(spark):
    rows = scenarios.scenario_wait_curve(_scenarios(spark, [(1, "even", 3600, EVEN)])).collect()
    got = [(r["vertex"], r["time_seconds"] // 60, r["wait_seconds"] // 60, r["in_period"]) for r in rows]
    inside = [(0, 5), (5, 0), (5, 15), (20, 0), (20, 15), (35, 0), (35, 15), (50, 0), (50, 15), (60, 5)]
    want = [(i, t, w, True) for i, (t, w) in enumerate(inside)] + [(10, 60, 5, False), (11, 65, 0, False)]
    assert got == want


def busy_hour(spark, n):
    """A made-up pattern with ``n`` trains, a second apart."""
    return spark.range(1).select(F.lit("s").alias("scenario_id"), F.lit("busy").alias("scenario"), F.lit(3600).cast("bigint").alias("period_seconds"),
                                 F.sequence(F.lit(1).cast("bigint"), F.lit(n).cast("bigint")).alias("arrival_offsets"))


def test_the_wait_curve_of_a_busy_hour_takes_seconds(spark):
    began = time.monotonic()
    assert scenarios.scenario_wait_curve(busy_hour(spark, 60_000)).count() == 2 * 60_000 + 2
    assert time.monotonic() - began < 60


def test_the_average_wait_of_a_busy_hour_takes_seconds(spark):
    began = time.monotonic()
    row = scenarios.scenario_average_wait(busy_hour(spark, 60_000)).first()
    assert row.avg_wait_seconds == (60_000 - (60_000 - 3600) ** 2) / 7200
    assert time.monotonic() - began < 60
