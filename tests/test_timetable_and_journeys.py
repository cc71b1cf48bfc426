"""Punctuality, excess waits, journeys and changes of train on small hand-made arrivals."""

from __future__ import annotations

import datetime as dt
import os
import random
import time
from collections import defaultdict

from pyspark.sql import functions as F

from helpers import S0, arrivals_frame
from headway import queries
from headway.operators import journeys, timetable, waits
from headway.plans import build

DAY = dt.date(2024, 10, 29)
PLAN = ("start_date date, trip_id string, route_id string, stop_id string, stop_sequence bigint, arrival_time bigint")


def _utc(seconds: int) -> dt.datetime:
    return dt.datetime.fromtimestamp(seconds, dt.timezone.utc).replace(tzinfo=None)


def test_excess_wait(spark):
    minutes = lambda *m: [60 * x for x in m]
    observed = waits.hourly_waits(arrivals_frame(spark, {("3", "A"): minutes(5, 20, 46, 50, 65), (None, "A"): [60]}))
    plan = [(DAY, f"t{i}", "3", "A", 1, S0 + s) for i, s in enumerate(minutes(5, 20, 35, 50, 65))]
    plan += [plan[0], (DAY, "t9", "3", "A", 1, None), (DAY, "t9", None, "A", 1, S0 + 60), (DAY, "t9", "3", "gone", 1, S0)]
    dim = spark.createDataFrame([("A", "Name", "Name [3]")], "stop_id string, stop_name string, stop_name_full string")
    planned = timetable.planned_hourly_waits(spark.createDataFrame(plan, PLAN), dim)
    got = {(r.route_id, r.start_timestamp): r for r in timetable.excess_wait_time(observed, planned).collect()}
    assert set(got) == {("3", _utc(S0)), ("3", _utc(S0 + 3600)), (None, _utc(S0))}
    hour = got["3", _utc(S0)]
    assert (hour.num_arrivals, hour.planned_arrivals) == (4, 4)
    assert [round(hour[c], 6) for c in ("avg_wait_seconds", "planned_wait_seconds", "excess_wait_seconds")] == [571, 450, 121]
    assert got[None, _utc(S0)].excess_wait_seconds == 0


def test_excess_wait_with_one_side_only(spark):
    observed = waits.hourly_waits(arrivals_frame(spark, {("3", "A"): [600]}))
    row = timetable.excess_wait_time(observed, observed.where("false")).first()
    assert (row.num_arrivals, row.planned_arrivals, row.avg_wait_seconds) == (1, 0, 300)
    assert row.planned_wait_seconds is None and row.excess_wait_seconds is None


def test_schedule_adherence(spark):
    # The second trip starts before local midnight, so its plan row belongs to the day before.
    late_start = int(dt.datetime(2024, 10, 29, 3, 50, tzinfo=dt.timezone.utc).timestamp())
    rows = [("3", "t1", "A", _utc(S0), _utc(S0 + 90)), ("3", "t1", "B", _utc(S0), _utc(S0 + 570)),
            ("3", "t1", "C", _utc(S0), None), ("3", "t8", "A", _utc(S0), _utc(S0)),
            (None, "t2", "A", _utc(late_start), _utc(S0 + 5))]
    arrivals = spark.createDataFrame(rows, "route_id string, trip_id string, stop_id string, start_time timestamp, "
                                           "arrival_time timestamp")
    plan = [(DAY, "t1", "3", "A", 1, S0), (DAY, "t1", "3", "A", 1, S0), (DAY, "t1", "3", "B", 2, S0 + 600),
            (DAY, "t1", "3", "C", 3, S0 + 900), (DAY, "t2", "3", "A", 1, S0),
            (DAY - dt.timedelta(days=1), "t2", "3", "A", 1, S0 + 5)]
    got = {r.route_id: tuple(r)[1:] for r in timetable.schedule_adherence(arrivals, spark.createDataFrame(plan, PLAN)).collect()}
    assert got == {"3": (_utc(S0), 2, 1, 1, 0.5, 1.0), None: (_utc(S0), 1, 0, 0, 0.0, 0.0)}


def test_journeys_between_all_platforms(spark):
    rows = [("3", trip, stop, _utc(S0 + s), "Name", "Name [3]")
            for trip, calls in {"t1": {"A": 0, "B": 600, "C": 900}, "t2": {"A": 480, "B": 1200, "C": 1200}}.items()
            for stop, s in calls.items()]
    rows.append((None, "t3", "A", _utc(S0), "Name", "Name [3]"))
    rows.append((None, "t3", "B", _utc(S0 + 60), "Name", "Name [3]"))
    arrivals = spark.createDataFrame(rows, "route_id string, trip_uid string, stop_id string, arrival_time timestamp, "
                                           "stop_name string, stop_name_full string")
    got = {(r.route_id, r.origin_stop_id, r.destination_stop_id): r
           for r in journeys.journey_times(arrivals, waits.hourly_waits(arrivals)).collect()}
    # t2 reaches B and C at the same second, which is no ride.
    assert {k: (r.rides, r.mean_ride_seconds) for k, r in got.items()} == {
        ("3", "A", "B"): (2, 660), ("3", "A", "C"): (2, 810), ("3", "B", "C"): (1, 300), (None, "A", "B"): (1, 60)}
    ride = got["3", "A", "B"]
    assert (ride.mean_wait_seconds, ride.mean_journey_seconds, ride.local_hour, ride.day_type) == (240, 900, 8, "weekday")
    assert got[None, "A", "B"].mean_journey_seconds is None


def test_transfers_match_a_search_over_all_pairs(spark):
    draw = random.Random(3)
    series = {(route, stop): [draw.randrange(0, 40000) for _ in range(12)] for route in ("6", "6X", "T") for stop in "AB"}
    series |= {("6", "alone"): [0], ("9", "A"): [0, None], ("8", "A"): [7200], (None, "A"): [5], ("8", "B"): [7199], ("9", "B"): [7199]}
    want = defaultdict(list)
    for (route, stop), times in series.items():
        for (other, there), candidates in series.items():
            if route and other and there == stop and other != route:
                for t in (t for t in times if t is not None):
                    wait = min((c - t for c in candidates if c is not None and c >= t), default=None)
                    hour = (8 + t // 3600) % 24
                    want[stop, route, other, hour].append(wait if wait is not None and wait <= 7200 else None)
    got = {tuple(r)[:4]: tuple(r)[4:] for r in journeys.transfer_waits(arrivals_frame(spark, series)).collect()}
    assert got.keys() == want.keys()
    for key, found in want.items():
        made = [w for w in found if w is not None]
        mean = sum(made) / len(made) if made else None
        assert got[key] == (len(found), len(found) - len(made), mean, max(made, default=None)), key


def test_home_station_waits(spark):
    hourly = waits.hourly_waits(arrivals_frame(spark, {("3", "A"): [0, 900, 1800, 2700, 3600], (None, "A"): [1800]}))
    got = {(r.route_id, r.local_hour): r for r in journeys.home_station_waits(hourly).collect()}
    assert set(got) == {("3", 8), ("3", 9), (None, 8)}
    row = got["3", 8]
    assert (row.periods, row.effective_headway_seconds, row.stop_name_full, row.day_type) == (1, 900, "Name [x]", "weekday")
    assert (row.wait_p25_seconds, row.wait_p50_seconds, row.wait_p75_seconds, row.wait_p50_label) == (225, 450, 675, "0:07:30")
    assert got["3", 9].effective_headway_seconds is None
    # Without a next train only the hour's first half has known waits, so the CDF ends at one half.
    assert (got[None, 8].wait_p25_seconds, got[None, 8].wait_p50_seconds) == (900, 1800)


def test_reports_read_what_the_hourly_job_published(spark, data_root, monkeypatch):
    folder = f"{data_root}/sf0.001"

    def published():
        return {n for n in os.listdir(build.published_dir(spark, folder).removeprefix("file:")) if not n.startswith(".")}

    first = queries.hourly_avg_wait_time(spark, folder)
    with monkeypatch.context() as broken:
        broken.setattr(build, "hourly_frame", lambda *_: 1 / 0)
        assert build.stored_hourly(spark, folder).inputFiles() == first.inputFiles()
    rows, before = first.count(), published()
    again = queries.hourly_avg_wait_time(spark, folder)
    assert again.count() == rows
    assert {n for n in published() - before if not n.endswith(".unfinished")} == set()
    monkeypatch.setattr(build, "HOURLY_CODE", ())  # as after a change to the code
    assert build.stored_hourly(spark, folder).inputFiles() != again.inputFiles()


def test_transfers_in_a_busy_hour_take_seconds(spark):
    # Made-up hour with 60,000 trains; comparing every two trains would take many minutes.
    n = 60_000
    times = {"6": [i * 3600 // n for i in range(n)], "T": [i * 3600 // n for i in range(n)]}
    arrivals = spark.createDataFrame([(route, "A", S0) for route in times], "route_id string, stop_id string, s bigint").select(
        "route_id", "stop_id", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("i"), "s").select(
        "route_id", "stop_id", F.timestamp_seconds(F.col("s") + F.floor(F.col("i") * 3600 / n)).alias("arrival_time"))
    began = time.monotonic()
    got = {tuple(r) for r in journeys.transfer_waits(arrivals).collect()}
    assert got == {("A", "6", "T", 8, n, 0, 0.0, 0), ("A", "T", "6", 8, n, 0, 0.0, 0)}
    assert time.monotonic() - began < 60
