"""Bunched trains, spreading delays, timetable delivered, and waits compared between routes and over many days."""

from __future__ import annotations

import bisect
import datetime as dt
import math
import os
import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from headway.config import run_dir
from headway.operators import distribution, episodes, timetable, trends
from headway.plans.publish import read_shared_waits, share_waits
from headway.schemas import FEED_STOP_TIMES, FEED_TRIPS
from headway.streaming import feed_streams
from headway.streaming.feed_streams import stream_silence_alerts
from helpers import S0, arrivals_frame, feed

DAY = dt.date(2024, 10, 29)


def utc(seconds):
    return dt.datetime.fromtimestamp(seconds, dt.timezone.utc).replace(tzinfo=None)


def test_bunches_match_a_walk_along_each_series(spark):
    draw = random.Random(6)
    series = {}
    for key in [("1", "A"), ("1", "B"), (None, "A"), ("2", "A")]:
        t, times = 3500, []
        for _ in range(80):
            t += draw.choice([0, 60, 120, 121, 1200, 7200, 7201])
            times.append(t)
        series[key] = times
    series["3", "A"] = list(range(0, 20_000, 100))  # one bunch over several hours
    series["4", "A"] = [0, 1200, 1320, 1380, 2400, None]
    want = set()
    for (route, stop), times in series.items():
        runs = []
        for t in (t for t in times if t is not None):
            if runs and t - runs[-1][-1] <= 120:
                runs[-1].append(t)
            else:
                runs.append([t])
        for before, run in zip([None, *runs], runs):
            wait = run[0] - before[-1] if before and run[0] - before[-1] <= 7200 else None
            if len(run) > 1:
                want.add((route, stop, utc(S0 + run[0]), utc(S0 + run[-1]), len(run), wait))
    assert {tuple(r) for r in episodes.bunching_episodes(arrivals_frame(spark, series)).collect()} == want
    assert ("4", "A", utc(S0 + 1200), utc(S0 + 1380), 3, 1200) in want


def test_delays_pass_on_while_trains_behind_are_late(spark):
    draw = random.Random(8)
    cases = {("1", "A"): [600, 450, 60, 300]}
    times = {("1", "A"): [1000, 2000, 3000, 4000]}
    for route, stop in ("2A", "2B", "3A"):
        t, moments = 0, []
        for _ in range(60):
            t += draw.choice([0, 1500, 7200, 7201])
            moments.append(t)
        times[route, stop], cases[route, stop] = moments, [draw.choice([-50, 299, 300, 900]) for _ in moments]
    rows, plan, chains = [], [], defaultdict(list)
    for (route, stop), moments in times.items():
        chain = None
        for i, (t, late) in enumerate(zip(moments, cases[route, stop])):
            uid = f"{route}{stop}{i:03}"
            rows.append((route, uid, uid, stop, utc(S0), utc(S0 + t)))
            plan.append((DAY, uid, stop, S0 + t - late))
            goes_on = chain is not None and t - moments[i - 1] <= 7200
            if late >= 300:
                chain = chain + [late] if goes_on else [late]
                chains[route, len(chain) - 1].append((late / 60, late / chain[0]))
            else:
                chain = None
    schema = "route_id string, trip_uid string, trip_id string, stop_id string, start_time timestamp, arrival_time timestamp"
    got = episodes.delay_propagation(spark.createDataFrame(rows, schema),
                                     spark.createDataFrame(plan, "start_date date, trip_id string, stop_id string, arrival_time bigint"))
    found = {(r.route_id, r.step): (r.delays, r.mean_minutes_late, r.mean_share_left) for r in got.collect()}
    assert found["1", 0] == (2, 7.5, 1) and found["1", 1] == (1, 7.5, 0.75)
    assert found.keys() == chains.keys()
    for key, late in chains.items():
        assert np.allclose(found[key], (len(late), *np.mean(late, axis=0))), key


def test_service_delivered(spark):
    trips = [("a", "t1", "1"), ("b", "t1", "2"), ("c", "gone", "1"), ("d", "gone", None)]
    plan = [(DAY, "t1", "1", "A"), (DAY, "t1", "1", "A"), (DAY, "t1", "1", "B"), (DAY, "t2", "1", "A"), (DAY + dt.timedelta(1), "t1", "1", "A")]
    got = timetable.service_delivered(
        spark.createDataFrame([(*t, utc(S0)) for t in trips], "trip_uid string, trip_id string, route_id string, start_time timestamp"),
        spark.createDataFrame([("a", "A"), ("b", "A"), ("b", "C"), ("c", "B")], "trip_uid string, stop_id string"),
        spark.createDataFrame(plan, "start_date date, trip_id string, route_id string, stop_id string"))
    assert {tuple(r)[:2]: tuple(r)[2:] for r in got.collect()} == {
        ("1", DAY): (2, 1, 3, 1, 1, 1 / 3), ("1", DAY + dt.timedelta(1)): (1, 0, 1, 0, 0, 0),
        (None, DAY): (0, 0, 0, 0, 1, None), ("2", DAY): (0, 0, 0, 0, 0, None)}


def test_distance_of_distributions(spark):
    curves = {"even": [(0, 0.0), (600, 1.0)], "slow": [(0, 0.0), (1200, 1.0)], "twin": [(0, 0.0), (300, 0.5), (600, 1.0)],
              "cut": [(60, 0.0), (100, 0.7), (900, 0.8)]}
    rows = [("A", 8, "weekday", route, t, f) for route, knots in curves.items() for t, f in knots]
    rows += [("B", 8, "weekday", "even", 0, 0.0), ("A", 8, "weekday", None, 0, 0.0)]
    dist = spark.createDataFrame(rows, "stop_id string, local_hour int, day_type string, route_id string, knot_seconds bigint, cdf double")
    got = {(r.route_a, r.route_b): (r.largest_gap, r.area_seconds) for r in distribution.slice_distance(dist).collect()}
    assert np.allclose(got["even", "slow"], (0.5, 300)) and got["even", "twin"] == (0, 0)
    assert got.keys() == set(combinations(sorted(curves), 2))
    fine = np.linspace(0, 1200, 1_200_001)
    value = {route: np.interp(fine, *zip(*knots), left=0) for route, knots in curves.items()}
    for (a, b), (gap, area) in got.items():
        difference = np.abs(value[a] - value[b])[fine <= max(curves[a][-1][0], curves[b][-1][0])]
        assert math.isclose(gap, difference.max(), abs_tol=1e-6) and math.isclose(area, np.trapezoid(difference, dx=0.001), abs_tol=1e-3)


def test_changes_for_good_are_told_from_noise():
    assert trends.change_points(np.array([300, 310, 300, 500, 510, 500.0])) == [3]
    assert trends.change_points(np.full(9, 0.1)) == trends.change_points(np.array([5.0])) == []
    draw = random.Random(2)
    for _ in range(60):
        values = np.array([draw.choice([0, 1, 9]) for _ in range(draw.randint(2, 8))], float)
        n, price = len(values), np.mean(np.diff(values) ** 2) * math.log(len(values))

        def cost(split):
            parts = [values[a:b] for a, b in zip((0, *split), (*split, n))]
            return round(sum(((p - p.mean()) ** 2).sum() for p in parts) + price * len(split), 9)

        ways = [split for k in range(n) for split in combinations(range(1, n), k)]
        assert trends.change_points(values) == list(min(ways, key=lambda way: (cost(way), len(way), way)))


def hours_frame(spark, rows):
    schema = "route_id string, stop_id string, arrival_date date, start_timestamp timestamp, avg_wait_seconds double"
    return spark.createDataFrame([(route, stop, DAY + dt.timedelta(day), utc(S0 + 86400 * day), wait) for route, stop, day, wait in rows], schema)


def test_service_change_dates(spark):
    # Weekdays from Tuesday on; two hours of the first date make up its value, and the weekend is a series of its own.
    waits = {0: [290, 310], 1: [310], 2: [300, None], 3: [500], 4: [20], 6: [510], 7: [500], 8: [None]}
    rows = [(None, "A", day, wait and float(wait)) for day, values in waits.items() for wait in values]
    got = [tuple(r) for r in trends.service_change_dates(hours_frame(spark, rows)).collect()]
    assert got == [(None, "A", "weekday", DAY + dt.timedelta(3), 3, 3, 910 / 3, 1510 / 3)]


def test_rolling_quartiles_from_stored_days(spark):
    draw = random.Random(3)
    rows = [(route, "A", day, round(draw.expovariate(0.003), 1)) for route in ("1", None) for day in (0, 1, 2, 9, 10) for _ in range(900)]
    path = f"{run_dir(spark, 'summaries')}/table"
    trends.store_daily_summaries(hours_frame(spark, [r for r in rows if r[2] < 10]), path)
    before = {f for f in spark.read.parquet(path).inputFiles()}
    stored = trends.store_daily_summaries(hours_frame(spark, rows), path)
    assert before < set(stored.inputFiles())  # earlier dates keep their files
    got = trends.rolling_quartiles(stored).collect()
    spans = {(r.route_id, (r.span_end - DAY).days) for r in got}
    assert spans == {(route, day) for route in ("1", None) for day in [*range(9), 9, 10]}
    for r in got:
        day = (r.span_end - DAY).days
        values = sorted(wait for route, _, d, wait in rows if route == r.route_id and day - 6 <= d <= day)
        assert r.n_hours == len(values) and r.approx_wait_seconds in values
        lo, hi = bisect.bisect_left(values, r.approx_wait_seconds) + 1, bisect.bisect_right(values, r.approx_wait_seconds)
        at = math.ceil(r.p * len(values))
        assert max(lo - at, at - hi, 0) <= 0.01 * len(values) + 1


def test_shared_files_hold_every_value_and_replace_earlier_ones(spark):
    names = ['Rue "du Bac", nord', "  Elm\tSt ", "Štěpánská", "", None, "two\nlines", "back\\slash"]
    schema = ("route_id string, stop_id string, stop_name_full string, start_timestamp timestamp, num_arrivals bigint, "
              "avg_wait_seconds double, arrival_date date")
    rows = [(None if i == 2 else "1", f"s{i}", name, utc(S0 + i), 3, 0.1 + i / 3 if i else None, DAY + dt.timedelta(i % 2))
            for i, name in enumerate(names)]
    folder = f"{run_dir(spark, 'shared')}/waits"
    share_waits(spark.createDataFrame([(*rows[0][:-1], DAY + dt.timedelta(9))], schema), folder)
    listed = share_waits(spark.createDataFrame(rows, schema), folder)
    assert sorted(map(tuple, read_shared_waits(spark, folder).collect()), key=str) == sorted(rows, key=str)
    assert {tuple(r) for r in listed.collect()} == {
        (day, len(own), 1, 3 * len(own), sum(len(r[2] or "") for r in own), own[0][3], own[-1][3])
        for i in (0, 1) for day, own in [(DAY + dt.timedelta(i), rows[i::2])]}
    files = {n for n in os.listdir(folder.removeprefix("file:")) if n.endswith(".csv")}
    assert files == {"files.csv", "waits_2024-10-29.csv", "waits_2024-10-30.csv"}


def test_alerts_follow_corrections_and_survive_a_restart(spark, monkeypatch):
    base = run_dir(spark, "alerts")
    landings = {kind: f"{base}/landing/{kind}" for kind in ("trip", "stop")}
    dimension = spark.createDataFrame([(s, s, s) for s in "AB"], "stop_id string, stop_name string, stop_name_full string")

    def land(day, *calls):
        """Calls (trip, stop, seconds) in the made-up files of one day."""
        trips = [{"trip_uid": uid, "trip_id": uid, "feed_date": day} for uid in {uid for uid, *_ in calls}]
        stops = [{"trip_uid": uid, "stop_id": s, "arrival_time": S0 + t, "last_observed": S0 + t, "feed_date": day} for uid, s, t in calls]
        for kind, rows in (("trip", feed(spark, FEED_TRIPS, *trips)), ("stop", feed(spark, FEED_STOP_TIMES, *stops))):
            rows.coalesce(1).write.mode("append").parquet(landings[kind])

    def alerts():
        table = stream_silence_alerts(spark, landings, f"{base}/state", f"{base}/checkpoints", dimension)
        return {(r.stop_id, int((r.last_arrival - utc(S0)).total_seconds()), r.silent_seconds) for r in table.collect()}

    land(DAY, ("a", "A", 0), ("b", "A", 7200), ("c", "B", 100), ("d", "A", 20_000))
    assert alerts() == {("A", 7200, 12_800), ("B", 100, None)}
    land(DAY + dt.timedelta(1), ("b", "A", 7201), ("e", "B", 9000), ("f", "B", 16_200))
    with monkeypatch.context() as broken:
        broken.setattr(feed_streams, "platform_silences", lambda *_: 1 / 0)
        with pytest.raises(Exception, match="ZeroDivisionError"):
            alerts()
    assert alerts() == {("A", 0, 7201), ("A", 7201, 12_799), ("B", 100, 8900)}
    assert alerts() == {("A", 0, 7201), ("A", 7201, 12_799), ("B", 100, 8900)}


def test_delays_read_the_compared_trains_from_a_table(spark):
    """Following trains need no second comparison with the timetable."""
    arrivals = spark.createDataFrame([("1", "A", "u", "t", S0, S0)], "route_id string, stop_id string, trip_uid string, "
                                     "trip_id string, start long, time long").selectExpr(
        "route_id", "stop_id", "trip_uid", "trip_id", "timestamp_seconds(start) start_time", "timestamp_seconds(time) arrival_time")
    planned = arrivals.selectExpr("trip_id", "stop_id", "date'2024-10-29' start_date", f"{S0 - 600}L arrival_time")
    got = episodes.delay_propagation(arrivals, planned)
    assert got.inputFiles() and all("/compared/" in f for f in got.inputFiles())
    assert [tuple(r) for r in got.collect()] == [("1", 0, 1, 10.0, 1.0)]
