"""Journeys with changes of train, speeds along the track, and trains and arrivals that don't meet the timetable."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict
from fractions import Fraction
from functools import cache

from headway.operators import matching, network, track

DAY = dt.date(2024, 11, 4)
EIGHT = int(dt.datetime(2024, 11, 4, 13, tzinfo=dt.timezone.utc).timestamp())  # 8 a.m. in New York
CALLS = "trip_uid string, route_id string, stop_id string, arrival_time timestamp, departure_time timestamp"
STOPS = "stop_id string, parent_station string, stop_lat double, stop_lon double"


def utc(seconds):
    return None if seconds is None else dt.datetime.fromtimestamp(seconds, dt.timezone.utc).replace(tzinfo=None)


def calls_frame(spark, trips):
    """Made-up calls from ``{(trip, route): [(stop, arrival, departure), ...]}`` in seconds after 8 a.m."""
    rows = [(trip, route, stop, *[utc(None if t is None else EIGHT + t) for t in times])
            for (trip, route), calls in trips.items() for stop, *times in calls]
    return spark.createDataFrame(rows, CALLS)


def stops_frame(spark, rows):
    return spark.createDataFrame([(*row, None, None)[:4] for row in rows], STOPS)


def test_a_train_is_caught_at_the_second_of_arrival(spark):
    calls = calls_frame(spark, {("t1", "1"): [("A1", None, 300), ("B1", 600, 630)], ("t2", "2"): [("B2", 590, 600), ("C", 1500, None)],
                                ("t3", "2"): [("B2", 590, 599), ("C", 700, None)], ("t0", "2"): [("A1", -60, -1), ("C", 60, None)]})
    stops = stops_frame(spark, [("A1", "A"), ("B1", "B"), ("B2", "B"), ("C", None)])
    got = {tuple(r)[1:] for r in network.earliest_arrivals(calls, stops).collect()}
    assert got == {("A", "B", utc(EIGHT + 600), 600, 1), ("A", "C", utc(EIGHT + 1500), 1500, 2), ("B", "C", utc(EIGHT + 700), 700, 1)}


def test_journeys_match_a_search_over_all_rides(spark):
    draw = random.Random(4)
    trips = {}
    for trip in range(90):
        t, calls = draw.randrange(-7200, 50_000), []
        for stop in draw.sample("ABCDEFGH", draw.randint(2, 5)):
            calls.append((stop, t if draw.random() < 0.95 else None, t + draw.choice([0, 30]) if draw.random() < 0.8 else None))
            t += draw.choice([0, 60, 600, 3000])
        trips[f"t{trip}", "1"] = calls
    # Stations reach each other only by rides: (from, board, to, arrive), until midnight, 16 hours after 8 a.m.
    rides = [(a, board, b, y) for calls in trips.values() for a, x, left in calls for b, y, _ in calls
             if (board := x if left is None else left) is not None and board >= 0 and y is not None and board < y < 57_600 and a != b]
    want = {}
    for origin in {a for a, *_ in rides}:
        best, trains = {origin: (0, 0)}, 0
        while True:
            trains += 1
            now = dict(best)
            for a, board, b, y in rides:
                if a in best and best[a][0] <= board and (b not in now or y < now[b][0]):
                    now[b] = (y, trains)
            if now == best:
                break
            best = now
        want |= {(origin, b): found for b, found in best.items() if b != origin}
    assert max(trains for _, trains in want.values()) > 2
    stops = stops_frame(spark, [(s, None) for s in "ABCDEFGH"])
    rows = network.earliest_arrivals(calls_frame(spark, trips), stops).collect()
    assert {(r.origin_station, r.destination_station): (r.journey_seconds, r.trains) for r in rows if r.journey_date == DAY} == want


def test_speed_along_a_bent_track(spark):
    calls = calls_frame(spark, {("t1", "1"): [("A", 0, None), ("B", 600, None), ("C", 600, None)], ("t2", "1"): [("B", 1000, None), ("A", 0, None)],
                                ("t3", "9"): [("A", 0, None), ("B", 5, None)], ("t4", None): [("A", 0, None), ("B", 5, None)]})
    stops = stops_frame(spark, [("A", None, 0.0, 0.0), ("B", None, 1.0, 1.01), ("C", None, 0.0, 0.0)])
    schema = "shape_id string, shape_pt_sequence bigint, shape_pt_lat double, shape_pt_lon double"
    # The long path goes the same way twice; the last is no path of a trip that serves both platforms.
    shapes = [("bent", i, *p) for i, p in enumerate([(0.0, 0.0), (1.0, 0.0), (1.0, 1.0)])]
    shapes += [("long", i, *p) for i, p in enumerate([(0.0, 0.0), (1.0, 0.0), (0.0, 0.0), (1.0, 0.0), (1.0, 1.0)])]
    shapes += [("short", 1, 0.0, 0.0), ("short", 2, 1.0, 1.0)]
    trips = spark.createDataFrame([("s1", "1", "bent"), ("s2", "1", "long"), ("s3", "1", "short"), ("s4", "1", None)],
                                  "trip_id string, route_id string, shape_id string")
    times = spark.createDataFrame([(s, stop) for s, served in {"s1": "ABC", "s2": "AB", "s3": "A", "s4": "AB"}.items() for stop in served],
                                  "trip_id string, stop_id string")
    got = {(r.from_stop_id, r.to_stop_id): r for r in track.segment_speeds(
        calls, trips, times, stops, spark.createDataFrame(shapes, schema)).collect()}
    degree = 6_371_000 * math.pi / 180
    meters = degree + 2 * 6_371_000 * math.asin(math.cos(math.radians(1)) * math.sin(math.radians(0.5)))
    # A and C lie at the same point of the path, so a run between them has no length.
    assert set(got) == {("A", "B")}
    row = got["A", "B"]
    assert (row.runs, row.mean_seconds, row.local_hour) == (2, 800, 8)
    assert math.isclose(row.distance_meters, meters) and math.isclose(row.speed_kmh, meters / 800 * 3.6)


def test_lone_trains_are_coupled_in_order_at_the_least_cost(spark):
    draw = random.Random(9)
    observed, planned, starts = [], [], defaultdict(lambda: ([], []))
    for n in range(40):
        group, reach = (draw.choice("12"), draw.choice("NS")), draw.choice([3000, 40_000])
        trip, start = f"x{n}..{group[1]}1", draw.randrange(0, reach)
        mine = draw.random() < 0.5
        starts[group][0 if mine else 1].append(start)
        if mine:
            observed.append((f"u{n}", trip, group[0], utc(EIGHT + start)))
        else:
            planned += [(DAY, trip, group[0], "A", 1, None), (DAY, trip, group[0], "B", 2, EIGHT + start), (DAY, trip, group[0], "C", 3, EIGHT + start + 9)]
    observed += [("met", "y..N", "1", utc(EIGHT)), ("no route", "z..N", None, utc(EIGHT)), ("no direction", "z", "1", utc(EIGHT))]
    planned += [(DAY, "y..N", "1", "A", 1, EIGHT), (DAY, "timeless..N", "1", "A", 1, None), (DAY + dt.timedelta(1), "x..N", "1", "A", 1, EIGHT)]
    trips = spark.createDataFrame(observed, "trip_uid string, trip_id string, route_id string, start_time timestamp")
    plan = spark.createDataFrame(planned, "start_date date, trip_id string, route_id string, stop_id string, stop_sequence bigint, arrival_time bigint")
    rows = {r.trip_uid: r for r in matching.align_unmatched_trips(trips, plan).collect()}
    assert rows.keys() == {uid for uid, *_ in observed} - {"met"}
    assert rows["no route"].group_cost is None and rows["no direction"].group_cost is None

    for group, (mine, theirs) in starts.items():
        @cache
        def least(a, b):
            if not a or not b:
                return 3600 * (len(a) + len(b))
            return min(least(a[1:], b) + 3600, least(a, b[1:]) + 3600, least(a[1:], b[1:]) + abs(a[0] - b[0]))

        cost = least(tuple(sorted(mine)), tuple(sorted(theirs)))
        found = [rows[uid] for uid, trip, route, _ in observed[:-3] if (route, trip.split("..")[1][0]) == group]
        taken = [r.planned_trip_id for r in found if r.planned_trip_id]
        assert {r.group_cost for r in found} <= {cost} and len(set(taken)) == len(taken)
        alone = len(mine) + len(theirs) - 2 * len(taken)
        assert sum(abs(r.seconds_late) for r in found if r.planned_trip_id) + 3600 * alone == cost
        assert all(r.start_date == DAY for r in found)


def test_estimates_never_run_backwards(spark):
    draw = random.Random(1)
    history, planned, trips, want = [], [], [], {}
    for n in range(60):
        trip, base = f"t{n}", EIGHT
        trips.append((trip, f"id{n}", utc(EIGHT)))
        calls = [(f"s{i}", draw.choice([None, 60 * i, 60 * (i // 2)]), draw.choice([None, 60 * i + draw.randint(-200, 200)]),
                  draw.choice([None, 60 * i + 30])) for i in range(8)]
        known = [(x, y) for _, x, y, _ in calls if x is not None and y is not None]
        xs = sorted({x for x, _ in known})
        # The best never-decreasing fit is the greatest of the least means over stretches that hold x.
        mean = lambda lo, hi: Fraction(sum(y for x, y in known if lo <= x <= hi), sum(lo <= x <= hi for x, _ in known))
        fit = {x: float(max(min(mean(lo, hi) for hi in xs if hi >= x) for lo in xs if lo <= x)) for x in xs}
        for stop, x, y, left in calls:
            history.append((trip, stop, utc(None if y is None else base + y), utc(None if left is None else base + left)))
            if x is not None:
                planned += [(DAY, f"id{n}", stop, base + x)] * 2
            if y is None:
                value = None
                if x is not None and xs:
                    a, b = max((k for k in xs if k <= x), default=None), min((k for k in xs if k >= x), default=None)
                    value = x - b + fit[b] if a is None else x - a + fit[a] if b is None else fit[a] + (
                        (fit[b] - fit[a]) * (x - a) / (b - a) if b > a else 0)
                options = [v for v in (value, left) if v is not None]
                want[trip, stop] = min(options) + base if options else None
    stop_times = spark.createDataFrame(history, "trip_uid string, stop_id string, arrival_time timestamp, departure_time timestamp")
    found = matching.estimate_missing_arrivals(
        stop_times, spark.createDataFrame(trips, "trip_uid string, trip_id string, start_time timestamp"),
        spark.createDataFrame(planned, "start_date date, trip_id string, stop_id string, arrival_time bigint"))
    got = {(r.trip_uid, r.stop_id): r.estimated_epoch for r in found.collect()}
    assert got.keys() == want.keys()
    for key, value in want.items():
        assert got[key] == value or math.isclose(got[key] - EIGHT, value - EIGHT, abs_tol=1e-6), key


def test_rides_that_a_later_train_overtakes_are_left_out(spark):
    calls = calls_frame(spark, {("slow", "1"): [("A", 0, 60), ("B", 1500, None)], ("fast", "1"): [("A", 0, 300), ("B", 900, None)],
                                ("last", "1"): [("A", 0, 600), ("B", 1200, None)]})
    ride = network.day_rides(calls, stops_frame(spark, [("A", None), ("B", None)])).where("station = 'A'").first()
    assert (ride.board, ride.arrive, ride.later) == ([EIGHT + 300, EIGHT + 600], [EIGHT + 900, EIGHT + 1200], None)
