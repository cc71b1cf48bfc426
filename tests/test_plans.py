"""Physical plans stay distributed: no cross products, no Python rows, no global windows."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from headway import queries
from headway.config import prepare_session
from headway.operators import arrivals, ingest
from headway.plans import build
from headway.plans.catch_up import dedup_batch
from headway.sources.tables import read_table

LAZY_JOBS = ["hourly_average_wait", "wait_distribution", "wait_quantiles",
             "slice_quartile_report", "stop_feed_quality", "trip_feed_quality", "unknown_stop_sightings",
             "scenario_wait_summary", "worst_wait_stops", "period_wait_curve", "daily_stop_time_dedup"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


FRAMES = ["route_stop_arrivals_frame", "hourly_frame", "stops_cleaned_frame"]


@pytest.mark.parametrize("name", LAZY_JOBS + FRAMES)
def test_plan_shape(spark, sf001, name):
    job = getattr(build if name in FRAMES else queries, name)
    df = job(spark, sf001)
    plan = _plan(df)
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
                "FlatMapGroupsInPandas"):
        assert bad not in plan, f"{name} plans {bad}"
    for spec in re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan):
        assert spec.strip(), f"{name} has a window without partition keys"


def test_hourly_table_reads_each_feed_once(spark, sf001):
    started = spark.sparkContext.statusTracker()
    before = len(started.getJobIdsForGroup(None))
    frame = build.hourly_frame(spark, sf001)
    plan = _plan(frame)
    assert len(re.findall(r"FileScan parquet .*feed_stop_times", plan)) == 1
    assert len(re.findall(r"FileScan parquet .*feed_trips", plan)) == 1
    assert len(started.getJobIdsForGroup(None)) - before <= 5  # reading file footers only


def test_filters_and_columns_reach_the_scan(spark, sf001):
    import datetime as dt

    from pyspark.sql import functions as F

    from headway.sources.tables import Tables

    raw = Tables(spark, sf001).feed_trips.where(F.col("feed_date") == F.lit(dt.date(2024, 11, 4))).select("trip_uid")
    plan = _plan(raw)
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(feed_date", plan)
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert set(re.findall(r"(\w+):", schema)) == {"trip_uid", "feed_date"}


@pytest.mark.parametrize("which", ["trip", "stop_time"])
def test_history_build_shuffles_once(spark, sf001, which):
    frame = build.trip_history_frame(spark, sf001) if which == "trip" else build.stop_time_history_frame(spark, sf001)
    assert _plan(frame).count("Exchange hashpartitioning") == 1


def test_larger_shuffles_get_more_parts(spark):
    few = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        rows = prepare_session(spark).range(4_000_000).select(F.rand(1).alias("x")).repartition("x")
        assert rows.select(F.spark_partition_id()).distinct().count() >= 4
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", few)


def test_names_of_platforms_are_not_shuffled_with_arrivals(spark, sf001):
    plan = build.route_stop_arrivals_frame(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows
    below = plan[plan.index(windows[0]):]
    assert not re.search(r"Project \[[^\n]*stop_name_full[^\n]*_period_start", below)


def test_stored_arrivals_are_shuffled_by_hour_once(spark, sf001):
    stops, trips = build.stop_time_history_frame(spark, sf001), build.trip_history_frame(spark, sf001)
    dimension = build.stops_cleaned_frame(spark, sf001)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the plan shows which shuffles are read again
    try:
        plan = _plan(arrivals.build_route_stop_arrivals(stops, trips, dimension, whole_rows=True))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert len(re.findall(r"FileScan parquet .*feed_stop_times", plan)) == 1
    assert re.search(r"ReusedExchange .*hashpartitioning\(_series", plan)


@pytest.mark.parametrize("which", ["trip", "stop_time"])
def test_history_build_sorts_once(spark, sf001, which):
    frame = build.trip_history_frame(spark, sf001) if which == "trip" else build.stop_time_history_frame(spark, sf001)
    assert len(re.findall(r"[-:] Sort \[", _plan(frame))) == 1


@pytest.mark.parametrize("which,table", [("trip", "feed_trips"), ("stop", "feed_stop_times")])
def test_upsert_sorts_once(spark, sf001, which, table):
    upsert = ingest.upsert_trips if which == "trip" else ingest.upsert_stop_times
    batch = dedup_batch(which, read_table(spark, sf001, table)).localCheckpoint()
    plan = _plan(upsert(batch.withColumnRenamed("feed_date", "first_feed_date"), batch))
    assert len(re.findall(r"[-:] Sort \[", plan)) == 1


@pytest.mark.parametrize("which,table", [("trip", "feed_trips"), ("stop", "feed_stop_times")])
def test_daily_rows_are_dealt_before_they_are_compared(spark, sf001, which, table):
    plan = _plan(dedup_batch(which, read_table(spark, sf001, table)))
    assert plan.count("Exchange") == 1
    assert "Aggregate" not in plan[plan.index("Exchange"):]
