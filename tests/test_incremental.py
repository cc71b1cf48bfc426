"""Daily catch-up and incremental hourly refresh against full rebuilds over sf0.01."""

from __future__ import annotations

import datetime as dt
import tempfile

from compare import spark_rows
from helpers import feed
from headway import queries
from headway.operators import ingest
from headway.schemas import FEED_STOP_TIMES


def test_catch_up_loads_pending_days_and_matches_full_history(spark, sf001):
    out = queries.feed_catch_up(spark, sf001).collect()
    days = sorted(r["load_date"] for r in out)
    assert days == [dt.date(2024, 11, d) for d in range(4, 11)]
    assert all(r["trip_rows_read"] >= r["trip_rows_kept"] > 0 for r in out)
    assert all(r["stop_rows_read"] >= r["stop_rows_kept"] > 0 for r in out)


def test_catch_up_histories_equal_batch(spark, sf001):
    from headway.config import run_dir
    from headway.plans.catch_up import FeedState, catch_up, initial_load
    from headway.sources.tables import Tables
    from pyspark.sql import functions as F

    t = Tables(spark, sf001)
    folder = run_dir(spark, "catch_up_test")
    early = F.col("feed_date") <= F.lit(dt.date(2024, 11, 1))
    initial_load(spark, t.feed_trips.where(early), t.feed_stop_times.where(early), folder)
    catch_up(spark, t.feed_trips, t.feed_stop_times, folder, dt.date(2024, 11, 12), dt.date(2024, 1, 1)).collect()
    again = catch_up(spark, t.feed_trips, t.feed_stop_times, folder, dt.date(2024, 11, 12), dt.date(2024, 1, 1))
    assert again.collect() == []
    state = FeedState(folder)
    stored = spark.read.parquet(state.stop_history).select(*ingest.STOP_HISTORY_COLUMNS)
    assert spark_rows(stored) == spark_rows(queries.stop_time_history(spark, sf001))


def test_incremental_refresh_equals_rebuild(spark, sf001):
    inc = queries.incremental_hourly_refresh(spark, sf001)
    full = queries.hourly_avg_wait_time(spark, sf001).select(*inc.columns)
    assert spark_rows(inc) == spark_rows(full)


def test_daily_merge_rewrites_only_touched_partitions(spark, sf001):
    import glob
    import os

    from pyspark.sql import functions as F

    from headway.config import run_dir
    from headway.plans.catch_up import initial_load, merge_days
    from headway.sources.tables import Tables

    t = Tables(spark, sf001)
    early = F.col("feed_date") <= F.lit(dt.date(2024, 11, 5))
    state = initial_load(spark, t.feed_trips.where(early), t.feed_stop_times.where(early), run_dir(spark, "parts"))

    folder = state.stop_history.removeprefix("file:")

    def stamps():
        return {os.path.basename(d): max(os.path.getmtime(f) for f in glob.glob(f"{d}/*.parquet"))
                for d in glob.glob(f"{folder}/first_feed_date=*")}

    before = stamps()
    merge_days(spark, state, "stop", t.feed_stop_times, [dt.date(2024, 11, 6)])
    after = stamps()
    rewritten = {k for k in after if before.get(k) != after[k]}
    assert "first_feed_date=2024-11-06" in rewritten
    assert len(rewritten) < len(after) / 2


def test_a_merge_does_not_shuffle_the_history_by_date(spark, monkeypatch):
    from headway.plans import catch_up

    plans = []
    monkeypatch.setattr(catch_up, "replace_partitions", lambda merged, *_: plans.append(merged._jdf.queryExecution().toString()))
    monkeypatch.setattr(catch_up, "materialize", lambda df: df)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        state = catch_up.FeedState(tempfile.mkdtemp(prefix="merge-"))
        for day in (1, 2):
            raw = feed(spark, FEED_STOP_TIMES, {"trip_uid": "t", "stop_id": "A", "feed_date": dt.date(2024, 11, day)})
            catch_up.merge_batch(spark, state, "stop", catch_up.dedup_batch("stop", raw))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(plans) == 1 and "BroadcastHashJoin [first_feed_date" in plans[0]
    assert "SortMergeJoin [first_feed_date" not in plans[0]
