"""Incremental tables after interruptions, moved arrivals and late files, against a rebuild."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest

from helpers import feed
from headway.config import run_dir
from headway.operators import arrivals as arr
from headway.operators import waits
from headway.plans import catch_up as loader
from headway.plans import refresh
from headway.plans.catch_up import FeedState, dedup_batch, merge_batch
from headway.schemas import FEED_STOP_TIMES, FEED_TRIPS, HOURLY_TABLE
from headway.sources import sinks
from headway.sources.sinks import create_table_if_missing, materialize, read_if_present
from headway.streaming import feed_streams
from headway.streaming.feed_streams import run_feed_streams

EVENING = int(dt.datetime(2024, 11, 6, 4, 30, tzinfo=dt.timezone.utc).timestamp())  # 23:30 in New York
DAY = [dt.date(2024, 11, 5), dt.date(2024, 11, 6), dt.date(2024, 11, 7)]


def trip(uid, day):
    return {"trip_uid": uid, "trip_id": uid, "route_id": "4", "start_time": EVENING, "feed_date": day}


def stop(uid, at, day):
    return {"trip_uid": uid, "stop_id": "P", "arrival_time": at, "last_observed": at, "feed_date": day}


@pytest.fixture
def tables(spark):
    state = FeedState(run_dir(spark, "recovery"))
    hourly = f"{state.folder}/hourly"
    create_table_if_missing(spark, hourly, HOURLY_TABLE, ["arrival_date"])
    dimension = spark.createDataFrame([("P", "Elm", "Elm [4]")], "stop_id string, stop_name string, stop_name_full string")

    def same_as_rebuilt():
        full = waits.hourly_waits(arr.enrich_arrivals(read_if_present(spark, state.stop_history), read_if_present(spark, state.trip_history), dimension))
        rows = [sorted(map(str, x.collect())) for x in (refresh.read_hourly(spark, hourly), full)]
        return rows[0] == rows[1] and rows[0]

    return state, dimension, hourly, same_as_rebuilt


@pytest.mark.parametrize("feed_kind", ["trip", "stop"])
def test_a_stop_between_merge_and_refresh_is_made_up_for(spark, tables, monkeypatch, feed_kind):
    state, dimension, hourly, same_as_rebuilt = tables
    trips = feed(spark, FEED_TRIPS, trip("a", DAY[0]), trip("b", DAY[0]))
    refresh.apply_batch(spark, state, dimension, hourly, trips, feed(spark, FEED_STOP_TIMES, stop("a", EVENING, DAY[0]), stop("c", EVENING + 60, DAY[0])))
    batch = ({"trips_raw": feed(spark, FEED_TRIPS, trip("c", DAY[1]))} if feed_kind == "trip"
             else {"stops_raw": feed(spark, FEED_STOP_TIMES, stop("a", EVENING + 3600, DAY[1]), stop("b", EVENING + 7000, DAY[1]))})
    with monkeypatch.context() as broken:
        broken.setattr(refresh, "refresh_hourly", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refresh.apply_batch(spark, state, dimension, hourly, **batch)
    refresh.apply_batch(spark, state, dimension, hourly, **batch)
    assert same_as_rebuilt()


def test_a_date_that_loses_its_arrivals_disappears(spark, tables):
    state, dimension, hourly, same_as_rebuilt = tables
    refresh.apply_batch(spark, state, dimension, hourly, feed(spark, FEED_TRIPS, trip("a", DAY[0])), feed(spark, FEED_STOP_TIMES, stop("a", EVENING, DAY[0])))
    refresh.apply_batch(spark, state, dimension, hourly, stops_raw=feed(spark, FEED_STOP_TIMES, stop("a", EVENING + 3600, DAY[1])))
    assert len(same_as_rebuilt()) == 1


def test_an_older_file_merged_late_leaves_no_copy(spark, tables):
    state = tables[0]
    for day, at in ((DAY[2], EVENING + 60), (DAY[0], EVENING)):
        merge_batch(spark, state, "stop", materialize(dedup_batch("stop", feed(spark, FEED_STOP_TIMES, stop("a", at, day)))))
    assert [str(r.first_feed_date) for r in read_if_present(spark, state.stop_history).collect()] == [str(DAY[0])]


@pytest.mark.parametrize("recorded", [0, 1])
def test_a_stop_before_progress_is_recorded_is_made_up_for(spark, monkeypatch, recorded):
    noon = {day: int(dt.datetime(day.year, day.month, day.day, 12, tzinfo=dt.timezone.utc).timestamp()) for day in DAY}
    trips = feed(spark, FEED_TRIPS, *[{**trip(str(d), d), "start_time": noon[d]} for d in DAY])
    stops = feed(spark, FEED_STOP_TIMES, *[stop(str(d), noon[d], d) for d in DAY])
    state = FeedState(run_dir(spark, "progress"))
    record, left = loader.append_by_name, iter(range(recorded))

    def record_or_stop(*args):
        next(left)  # raises when no record is left to be written
        record(*args)

    with monkeypatch.context() as broken:
        broken.setattr(loader, "append_by_name", record_or_stop)
        with pytest.raises(StopIteration):
            loader.catch_up(spark, trips, stops, state.folder, DAY[2] + dt.timedelta(days=1), DAY[0])
    loader.catch_up(spark, trips, stops, state.folder, DAY[2] + dt.timedelta(days=1), DAY[0])
    for history, progress in ((state.trip_history, state.trip_progress), (state.stop_history, state.stop_progress)):
        assert sorted(r.trip_uid for r in read_if_present(spark, history).collect()) == sorted(map(str, DAY))
        assert {r.load_date for r in read_if_present(spark, progress).collect()} == set(DAY)


NOON = {day: int(dt.datetime(day.year, day.month, day.day, 17, tzinfo=dt.timezone.utc).timestamp()) for day in DAY}


def one_trip_a_day(spark, days):
    """Made-up feeds in which the first day's trip is also corrected on every later day."""
    trips = [{**trip(str(d), d), "start_time": NOON[d], "last_observed": NOON[d]} for d in days]
    stops = [stop(str(d), NOON[d], d) for d in days] + [stop(str(DAY[0]), NOON[d] + 5, d) for d in days if d != DAY[0]]
    return feed(spark, FEED_TRIPS, *trips), feed(spark, FEED_STOP_TIMES, *stops)


def histories(spark, state):
    return [sorted(map(str, read_if_present(spark, path).collect())) for path in (state.trip_history, state.stop_history)]


def stop_during_write(monkeypatch, kind, history):
    """Fail as a stop would: while new rows are written, or when the old ones are gone already."""
    real = sinks._put

    def stopped_put(spark, rows, path, *how):
        if not path.endswith(history):
            return real(spark, rows, path, *how)
        monkeypatch.setattr(sinks, "finish_replacement", lambda *_: None)
        real(spark, rows, path, *how)
        shutil.rmtree(path.removeprefix("file:"))  # the table that this test made
        raise InterruptedError

    def stopped_write(df, path):
        if path.endswith(history):
            raise InterruptedError
        return written(df, path)

    written = sinks._write_beside
    if kind == "rows":
        monkeypatch.setattr(sinks, "_write_beside", stopped_write)
    else:
        monkeypatch.setattr(sinks, "_put", stopped_put)


@pytest.fixture
def complete(spark):
    state = FeedState(run_dir(spark, "complete"))
    loader.catch_up(spark, *one_trip_a_day(spark, DAY), state.folder, DAY[2] + dt.timedelta(days=1), DAY[0])
    return histories(spark, state)


@pytest.mark.parametrize("kind,history", [("rows", "stop_time_history"), ("table", "stop_time_history"), ("table", "trip_history")])
def test_a_stop_during_a_write_loses_nothing(spark, monkeypatch, complete, kind, history):
    state = FeedState(run_dir(spark, "stopped"))
    loader.catch_up(spark, *one_trip_a_day(spark, DAY[:2]), state.folder, DAY[2], DAY[0])
    with monkeypatch.context() as broken:
        stop_during_write(broken, kind, history)
        with pytest.raises(InterruptedError):
            loader.catch_up(spark, *one_trip_a_day(spark, DAY), state.folder, DAY[2] + dt.timedelta(days=1), DAY[0])
    loader.catch_up(spark, *one_trip_a_day(spark, DAY), state.folder, DAY[2] + dt.timedelta(days=1), DAY[0])
    assert histories(spark, state) == complete


def test_a_lost_history_is_loaded_again(spark, complete):
    state = FeedState(run_dir(spark, "lost"))
    for _ in range(2):
        loader.catch_up(spark, *one_trip_a_day(spark, DAY), state.folder, DAY[2] + dt.timedelta(days=1), DAY[0])
        assert histories(spark, state) == complete
        shutil.rmtree(state.stop_history.removeprefix("file:"))  # the table that this test made


def test_a_stream_stopped_during_a_write_ends_with_full_histories(spark, monkeypatch, complete):
    base = run_dir(spark, "stopped-stream")
    landings = {kind: f"{base}/landing/{kind}" for kind in ("trip", "stop")}

    def land(days):
        for kind, rows in zip(landings, one_trip_a_day(spark, DAY)):
            rows.where(rows.feed_date.isin(days)).coalesce(1).write.mode("append").parquet(landings[kind])

    land(DAY[:2])
    run_feed_streams(spark, landings, f"{base}/state", f"{base}/checkpoints")
    land(DAY[2:])
    with monkeypatch.context() as broken:
        stop_during_write(broken, "table", "stop_time_history")
        with pytest.raises(Exception, match="InterruptedError"):
            run_feed_streams(spark, landings, f"{base}/state", f"{base}/checkpoints")
    state = run_feed_streams(spark, landings, f"{base}/state", f"{base}/checkpoints")
    assert histories(spark, state) == complete
    shutil.rmtree(state.trip_history.removeprefix("file:"))  # the table that this test made
    run_feed_streams(spark, landings, f"{base}/state", f"{base}/checkpoints")
    assert histories(spark, state) == complete


def test_mixed_period_lengths_fail_for_any_columns(spark):
    from headway.operators.distribution import observed_periods

    mixed = observed_periods(spark.createDataFrame([("a", 3600), ("a", 1800)], "k string, period_seconds long"), ["k"])
    for use in (mixed, mixed.select("k"), mixed.select("periods")):
        with pytest.raises(Exception, match="mixes period lengths"):
            use.count()


@pytest.mark.parametrize("table", ["hourly", "alerts"])
def test_tables_of_both_feeds_are_updated_once_a_run(spark, monkeypatch, tables, table):
    _, dimension, _, _ = tables
    base = run_dir(spark, "once")
    landings = {kind: f"{base}/landing/{kind}" for kind in ("trip", "stop")}
    state, calls = FeedState(f"{base}/state"), []
    module, name = (refresh, "refresh_hourly") if table == "hourly" else (feed_streams, "platform_silences")
    real = getattr(module, name)
    monkeypatch.setattr(module, name, lambda *args, **more: calls.append(1) or real(*args, **more))
    stream = feed_streams.stream_hourly if table == "hourly" else feed_streams.stream_silence_alerts
    for days in (DAY[:2], DAY[2:]):
        for kind, rows in zip(landings, one_trip_a_day(spark, DAY)):
            rows.where(rows.feed_date.isin(days)).coalesce(1).write.mode("append").parquet(landings[kind])
        calls.clear()
        found = stream(spark, landings, state.folder, f"{base}/checkpoints", dimension)
    assert len(calls) == 1
    arrivals = arr.enrich_arrivals(read_if_present(spark, state.stop_history), read_if_present(spark, state.trip_history), dimension)
    rebuilt = waits.hourly_waits(arrivals) if table == "hourly" else real(arrivals)
    assert sorted(map(str, found.collect())) == sorted(map(str, rebuilt.collect()))
