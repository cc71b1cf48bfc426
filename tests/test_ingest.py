"""Decoding, per-file deduplication, merging and the resume point."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from headway.functions.timecols import localize_wall_clock
from headway.operators import ingest
from headway.schemas import FEED_STOP_TIMES, FEED_TRIPS

D1, D2 = dt.date(2024, 3, 1), dt.date(2024, 3, 2)


def _epoch(ts):
    return int(ts.replace(tzinfo=dt.timezone.utc).timestamp()) if ts is not None else None


def test_stop_time_merge_example(spark):
    rows = [
        ("t", "P", "1", 100, 130, 140, None, D1),
        ("t", "P", "2", 110, 120, 135, None, D1),
        ("t", "P", "3", None, 999, 999, 999, D1),
        ("t", "P", "4", 105, 150, 160, 170, D2),
        ("t", "P", "4", 105, 150, 160, 170, D2),
    ]
    raw = spark.createDataFrame(rows, FEED_STOP_TIMES)
    out = ingest.build_stop_time_history(raw).collect()
    assert len(out) == 1
    r = out[0]
    assert r["track"] == "2"
    assert [_epoch(r[c]) for c in ("arrival_time", "departure_time", "last_observed", "marked_past")] == \
        [110, 150, 160, 170]
    assert r["first_feed_date"] == D1


def test_trip_merge_example(spark):
    base = ("tid", "1", 0, 1705305600)
    rows = [
        ("u", *base, "v1", 100, None, 1, 0, 0, D1),
        ("u", *base, "v2", 120, None, 2, 0, 0, D1),
        ("u", *base, "v3", 200, 210, 9, 0, 0, D2),
    ]
    out = ingest.build_trip_history(spark.createDataFrame(rows, FEED_TRIPS)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r["vehicle_id"], _epoch(r["last_observed"]), _epoch(r["marked_past"]), r["num_updates"]) == \
        ("v2", 200, 210, 2)


def test_upsert_keeps_stored_nulls_and_appends(spark):
    hist_rows = [("u", "tid", None, 0, 1705305600, None, 100, None, 1, 0, 0, D1)]
    hist = ingest.build_trip_history(spark.createDataFrame(hist_rows, FEED_TRIPS))
    batch_rows = [("u", "tid", "R", 1, 1705305600, "v9", 90, 300, 5, 1, 1, D2),
                  ("w", "tid2", "R", 1, 1705305600, "v8", 50, None, 5, 1, 1, D2)]
    batch = ingest.dedup_trips(ingest.decode_trips(spark.createDataFrame(batch_rows, FEED_TRIPS)))
    out = {r["trip_uid"]: r for r in ingest.upsert_trips(hist, batch).collect()}
    assert out["u"]["route_id"] is None and out["u"]["vehicle_id"] is None
    assert _epoch(out["u"]["last_observed"]) == 100 and _epoch(out["u"]["marked_past"]) == 300
    assert out["w"]["vehicle_id"] == "v8"
    replay = ingest.upsert_trips(ingest.upsert_trips(hist, batch), batch).collect()
    assert sorted(map(tuple, replay)) == sorted(map(tuple, out.values()))


def test_null_keys_never_merge(spark):
    rows = [(None, "P", "1", 100, 1, 1, 1, D1), (None, "P", "2", 200, 1, 1, 1, D1),
            (None, "P", "3", 300, 1, 1, 1, D2)]
    out = ingest.build_stop_time_history(spark.createDataFrame(rows, FEED_STOP_TIMES)).collect()
    assert sorted(_epoch(r["arrival_time"]) for r in out) == [200, 300]


@pytest.mark.parametrize("raw,utc", [
    (1705305600, "2024-01-15 13:00:00"),   # winter
    (1721030400, "2024-07-15 12:00:00"),   # summer
    (1710037800, "2024-03-10 07:30:00"),   # skipped spring hour
    (1730597400, "2024-11-03 06:30:00"),   # repeated autumn hour: the later instant
])
def test_wall_clock_decoding(spark, raw, utc):
    row = spark.createDataFrame([(raw,)], "w bigint").select(localize_wall_clock("w").alias("s")).first()
    assert dt.datetime.fromtimestamp(row["s"], dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S") == utc


def _history(spark, local_start):
    if local_start is None:
        return None
    wall = int(dt.datetime.fromisoformat(local_start).replace(tzinfo=dt.timezone.utc).timestamp())
    return spark.createDataFrame([(wall,)], "w bigint").select(
        F.timestamp_seconds(localize_wall_clock("w")).alias("start_time"))


@pytest.mark.parametrize("latest,today,pending", [
    (None, dt.date(2024, 1, 3), [dt.date(2024, 1, 1), dt.date(2024, 1, 2)]),
    ("2024-03-02 04:30:00", dt.date(2024, 3, 5), [dt.date(2024, 3, 2), dt.date(2024, 3, 3), dt.date(2024, 3, 4)]),
    ("2024-03-05 04:30:00", dt.date(2024, 3, 5), []),
])
def test_pending_dates(spark, latest, today, pending):
    out = ingest.pending_dates(spark, _history(spark, latest), today, dt.date(2024, 1, 1)).collect()
    assert [r["pending_date"] for r in out] == pending


def test_pending_dates_empty_history(spark):
    empty = spark.createDataFrame([], "start_time timestamp")
    out = ingest.pending_dates(spark, empty, dt.date(2024, 1, 3), dt.date(2024, 1, 1)).collect()
    assert [r["pending_date"] for r in out] == [dt.date(2024, 1, 1), dt.date(2024, 1, 2)]


def test_key_violations(spark):
    rows = [("a", "P", None, 1, 1, 1, 1, D1)] * 2 + [("a", "P", None, 1, 1, 1, 1, D2), (None, "P", None, 1, 1, 1, 1, D1),
                                                      (None, "P", None, 1, 1, 1, 1, D1)]
    out = ingest.key_violations(spark.createDataFrame(rows, FEED_STOP_TIMES), ["trip_uid", "stop_id"]).collect()
    assert [(r["feed_date"], r["trip_uid"], r["rows"]) for r in out] == [(D1, "a", 2)]


def test_arrival_times_alone_do_not_carry_whole_rows(spark):
    from helpers import feed

    raw = feed(spark, FEED_STOP_TIMES, {"trip_uid": "t", "stop_id": "A", "arrival_time": 5})
    times = ingest.build_stop_time_history(raw).select("trip_uid", "stop_id", "arrival_time")
    assert "max(struct(" not in times._jdf.queryExecution().optimizedPlan().toString()
    assert times.count() == 1
