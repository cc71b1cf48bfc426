"""Feed audits and roll-ups of the hourly table on small hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest

from helpers import S0, arrivals_frame, feed
from headway import queries
from headway.operators import arrivals as arr
from headway.operators import quality, reports, waits
from headway.plans import build
from headway.schemas import FEED_STOP_TIMES, FEED_TRIPS

FIRST, SECOND = dt.date(2024, 11, 5), dt.date(2024, 11, 6)
TUESDAY, WEDNESDAY = dt.date(2024, 10, 29), dt.date(2024, 10, 30)


def _rows(df, n_keys):
    rows = [tuple(r) for r in df.collect()]
    found = {r[:n_keys]: r[n_keys:] for r in rows}
    assert len(found) == len(rows)
    return found


def _stop(trip, stop, arrival, day):
    return {"trip_uid": trip, "stop_id": stop, "arrival_time": arrival, "feed_date": day}


@pytest.fixture(scope="module")
def sightings(spark):
    return feed(spark, FEED_STOP_TIMES, *[_stop("t1", "A", 100, FIRST)] * 2, _stop("t1", "B", None, FIRST),
                _stop("t1", "A", 110, SECOND), *[_stop("t2", "A", None, SECOND)] * 2, _stop("t2", "B", 7, SECOND))


def test_feed_quality(spark, sightings):
    # rows, distinct keys, repeated rows, missing values, keys seen in an earlier file
    assert _rows(quality.stop_feed_quality(sightings), 1) == {(FIRST,): (3, 2, 1, 1, 0), (SECOND,): (4, 3, 1, 2, 1)}
    trips = feed(spark, FEED_TRIPS, *[{"trip_uid": "t1", "feed_date": FIRST}] * 2,
                 {"trip_uid": "t1", "marked_past": 5, "feed_date": SECOND}, {"trip_uid": "t3", "feed_date": SECOND})
    assert _rows(quality.trip_feed_quality(trips), 1) == {(FIRST,): (2, 1, 1, 2, 0), (SECOND,): (2, 2, 0, 1, 1)}


def test_sightings_without_platform_or_trip(spark, sightings):
    dimension = spark.createDataFrame([("A",)], "stop_id string")
    assert _rows(quality.unknown_stop_sightings(sightings, dimension), 1) == {("B",): (2, 2)}
    trips = feed(spark, FEED_TRIPS, *[{"trip_uid": "t1", "feed_date": FIRST}] * 2)
    assert _rows(quality.orphan_stop_sightings(sightings, trips), 1) == {("t2",): (3, 2, SECOND, SECOND)}


def test_late_trip_updates(spark):
    seen = [("t1", 10, FIRST), ("t1", 30, FIRST), ("t1", 20, SECOND), ("t2", None, FIRST), ("t2", 50, SECOND), ("t3", 1, FIRST), ("t3", 2, FIRST)]
    trips = feed(spark, FEED_TRIPS, *[{"trip_uid": t, "last_observed": at, "feed_date": day} for t, at, day in seen])
    at = lambda s: dt.datetime(1970, 1, 1, 0, 0, s)
    assert _rows(quality.late_trip_updates(trips), 1) == {
        ("t1",): (FIRST, SECOND, 2, at(30), at(30)), ("t2",): (FIRST, SECOND, 2, None, at(50))}


def test_gaps_and_regularity(spark):
    arrivals = arr.neighbor_arrivals(arrivals_frame(spark, {("3", "A"): [0, 600, 1800, 9000, 16201, None], (None, "A"): [5, 5]}))
    assert [(r.route_id, r.stop_id, r.gap_seconds) for r in arr.service_gaps(arrivals).collect()] == [("3", "A", 7201)]
    got = _rows(reports.headway_regularity(arrivals.where("arrival_time < timestamp'2024-10-29 12:20:00'")), 2)
    # Headways of 600 and 1200 seconds: mean 900, spread 300, implied wait (600^2 + 1200^2) / (2 * 1800).
    assert got["3", "A"] == pytest.approx((2, 900, 300, 1 / 3, 500))
    assert got[None, "A"] == (1, 0, 0, None, None)


@pytest.fixture(scope="module")
def hourly(spark):
    """At 8 a.m. platform A has a mean wait of 450 s on Tuesday and 500 s on Wednesday, at 9 a.m. 150 s."""
    tomorrow = 86400
    return waits.hourly_waits(arrivals_frame(spark, {
        ("3", "A"): [300, 1200, 2100, 3000, 3900, tomorrow + 600, tomorrow + 1800], ("3", "B"): [0],
        ("4", "B"): [600], ("4", "A"): [600]})).cache()


def test_roll_ups(hourly):
    three = hourly.where("route_id = '3'")
    assert _rows(reports.hour_of_week_wait_profile(three), 4) == {
        ("3", "A", 8, "weekday"): (2, 1, 475, 3), ("3", "A", 9, "weekday"): (1, 1, 150, 1), ("3", "B", 8, "weekday"): (1, 1, None, 1)}
    assert _rows(reports.route_daily_wait_summary(three), 2) == {("3", TUESDAY): (3, 2, 6, 300, 600), ("3", WEDNESDAY): (1, 1, 2, 500, 1000)}
    assert _rows(reports.censored_period_share(three), 2) == {("3", "A"): (3, 2, 0, 2 / 3), ("3", "B"): (1, 1, 1, 1)}
    frequency = _rows(reports.route_hour_effective_frequency(three), 3)
    assert frequency["3", 8, "weekday"] == pytest.approx((2, 950, 1350, 950 / 1350))
    assert [tuple(r)[:2] + tuple(r)[3:] for r in reports.average_wait_cross_check(hourly).collect()] == [("3", "A", 450, 450, True)]


def test_worst_stops_break_ties_by_platform(hourly):
    worst = _rows(reports.worst_wait_stops(hourly, top=1), 3)
    assert worst == {("3", 1, "A"): (pytest.approx(1100 / 3), 3), ("4", 1, "A"): (300, 1)}


def test_weekday_weekend_gap_needs_both(spark):
    medians = [("3", "A", 8, "weekday", 0.5, 100.0), ("3", "A", 8, "weekend", 0.5, 160.0), ("3", "A", 8, "weekend", 0.25, 9.0),
               ("3", "B", 8, "weekday", 0.5, 100.0), (None, "A", 8, "weekday", 0.5, 100.0), (None, "A", 8, "weekend", 0.5, None)]
    quantiles = spark.createDataFrame(medians, "route_id string, stop_id string, local_hour int, day_type string, p double, time_seconds double")
    assert _rows(reports.weekday_weekend_wait_gap(quantiles), 3) == {("3", "A", 8): (100, 160, 60), (None, "A", 8): (100, None, None)}


def test_slice_reports(spark, monkeypatch):
    even = waits.hourly_waits(arrivals_frame(spark, {("3", "C03N"): [0, 900, 1800, 2700, 3600], ("3", "A"): [7]}))
    monkeypatch.setattr(build, "stored_hourly", lambda *_: even)
    assert _rows(queries.slice_quartile_report(spark, ""), 3) == {
        ("3", "weekday", 0.25): (225, "0:03:45"), ("3", "weekday", 0.5): (450, "0:07:30"), ("3", "weekday", 0.75): (675, "0:11:15")}
    assert {(r.train, r.knot_seconds): r.cdf for r in queries.stacked_series(spark, "").collect()} == {("3", 0): 0, ("3", 900): 1}
