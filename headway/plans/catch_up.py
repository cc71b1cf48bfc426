"""Resumable daily loading of the feed files into the two histories.

State lives in a folder: ``trip_history`` and ``stop_time_history`` (each with
``first_feed_date``, so they can be merged again) and one progress table per
history listing the dates merged into it with their row counts.

The merge is an aggregation whose result depends only on the earliest file of
each key and on per-column maxima, so all pending days are merged into a
history in one job rather than one history rewrite per day, with the same
result as merging them one by one in date order.  Replaying a day changes
nothing, which makes every step safe to repeat after a failure.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.config import TIME_ZONE
from headway.operators import ingest
from headway.sources.sinks import append_by_name, materialize, read_if_present, replace_partitions, replace_table
from headway.schemas import L, D, _struct

PROGRESS = _struct(("load_date", D), ("rows_read", L), ("rows_kept", L))
BATCH = ingest.BATCH


class FeedState:
    """Paths of the stored histories and their progress tables."""

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")
        self.trip_history = f"{self.folder}/trip_history"
        self.stop_history = f"{self.folder}/stop_time_history"
        self.trip_progress = f"{self.folder}/trip_progress"
        self.stop_progress = f"{self.folder}/stop_time_progress"


def _dedup_trips(raw: DataFrame, tz: str) -> DataFrame:
    return ingest.dedup_trips(ingest.decode_trips(raw, tz))


def _dedup_stops(raw: DataFrame, tz: str) -> DataFrame:
    return ingest.dedup_stop_times(ingest.decode_stop_times(raw))


def day_counts(raw: DataFrame, batch: DataFrame) -> DataFrame:
    """Rows read and rows kept after deduplication, per daily file."""
    read = raw.groupBy(BATCH).agg(F.count(F.lit(1)).alias("rows_read"))
    kept = batch.groupBy(BATCH).agg(F.count(F.lit(1)).alias("rows_kept"))
    return read.join(kept, BATCH, "left").select(
        F.col(BATCH).alias("load_date"), "rows_read", F.coalesce("rows_kept", F.lit(0)).alias("rows_kept"))


def stored_rows(history: DataFrame, which: str, batch: DataFrame) -> DataFrame:
    """The rows of a stored history that have a key of the batch."""
    keys = ingest.TRIP_KEY if which == "trip" else ingest.STOP_KEY
    return history.join(batch.select(*keys), keys, "left_semi")


def merge_batch(spark: SparkSession, state: FeedState, which: str, batch: DataFrame, known: DataFrame | None = None) -> None:
    """Merge deduplicated daily rows (with ``feed_date``) into the stored history.

    ``known`` are the :func:`stored_rows` of the batch, if they were looked up before.

    The history is partitioned by ``first_feed_date``.  Only the partitions
    holding a key of the batch, and those of the batch's own dates, can change;
    they are found from the key column alone, recomputed, and overwritten in
    place of their old versions, so a daily merge does not rewrite the whole
    history.
    """
    trips = which == "trip"
    path = state.trip_history if trips else state.stop_history
    history = read_if_present(spark, path)
    if history is None:
        merged = ingest.merge_trip_files(batch) if trips else ingest.merge_stop_time_files(batch)
        replace_table(merged, path, [ingest.FIRST_BATCH])
        return
    touched = known if known is not None else stored_rows(history, which, batch)
    parts = materialize(touched.select(ingest.FIRST_BATCH).unionByName(
        batch.select(F.col(BATCH).alias(ingest.FIRST_BATCH))).distinct())
    # One row a day; a shuffle by date would put each day's whole history into one task.
    current = history.join(F.broadcast(parts), ingest.FIRST_BATCH, "left_semi")
    merged = (ingest.upsert_trips if trips else ingest.upsert_stop_times)(current, batch)
    replace_partitions(merged, history, path, ingest.FIRST_BATCH, parts)


def merge_raw(spark: SparkSession, state: FeedState, which: str, raw: DataFrame, tz: str = TIME_ZONE) -> None:
    """Merge raw daily rows into the stored history; the first ones are compared and merged in a single pass."""
    path = state.trip_history if which == "trip" else state.stop_history
    if read_if_present(spark, path) is None:
        merged = ingest.build_trip_history(raw, tz) if which == "trip" else ingest.build_stop_time_history(raw)
        replace_table(merged, path, [ingest.FIRST_BATCH])
    else:
        merge_batch(spark, state, which, materialize(dedup_batch(which, raw, tz)))


def dedup_batch(which: str, raw: DataFrame, tz: str = TIME_ZONE) -> DataFrame:
    """Decoded rows of raw daily files, one per key and file.

    The rows are dealt by trip before they are sorted and compared: a task that reads a large file would else hold all its rows.
    """
    return (_dedup_trips if which == "trip" else _dedup_stops)(raw.repartition("trip_uid"), tz)


def merge_days(spark: SparkSession, state: FeedState, which: str, raw: DataFrame,
               days: list[dt.date], tz: str = TIME_ZONE) -> tuple[DataFrame, DataFrame]:
    """Merge the given days of one raw feed into its stored history.

    Returns the deduplicated batch and the per-day counts, which are also
    appended to the history's progress table once the history is written.
    """
    progress = state.trip_progress if which == "trip" else state.stop_progress
    todo = raw.where(F.col(BATCH).isin(days))
    batch = materialize(dedup_batch(which, todo, tz))
    counts = materialize(day_counts(todo, batch))
    merge_batch(spark, state, which, batch)
    append_by_name(counts, progress, PROGRESS)
    return batch, counts


def initial_load(spark: SparkSession, trips_raw: DataFrame, stops_raw: DataFrame, folder: str,
                 tz: str = TIME_ZONE) -> FeedState:
    """Build both histories from every file present in the raw feeds, recording progress."""
    state = FeedState(folder)
    for which, raw in (("trip", trips_raw), ("stop", stops_raw)):
        days = sorted(r[BATCH] for r in raw.select(BATCH).distinct().collect())
        merge_days(spark, state, which, raw, days, tz)
    return state


def catch_up(spark: SparkSession, trips_raw: DataFrame, stops_raw: DataFrame, folder: str, today: dt.date,
             first_date: dt.date, tz: str = TIME_ZONE) -> DataFrame:
    """Load every pending day through yesterday; one row per loaded day with its counts.

    Days follow the resume point of the trip history.  Each feed also takes any day
    after the last one in its own progress table, so a run that stopped before a
    merge, or between a merge and its progress record, is made up for on restart.
    A history that is gone is loaded again from all files, whatever its progress table says.
    Trips are merged before stop times.
    """
    state = FeedState(folder)
    trip_hist = read_if_present(spark, state.trip_history)
    pending = [r["pending_date"] for r in ingest.pending_dates(spark, trip_hist, today, first_date, tz).collect()]

    def days_to_load(raw: DataFrame, history: str, progress: str) -> list[dt.date]:
        recorded = read_if_present(spark, progress) if read_if_present(spark, history) is not None else None
        last = recorded.agg(F.max("load_date")).first()[0] if recorded is not None else None
        start = last + dt.timedelta(days=1) if last else first_date
        days = set(pending) | {start + dt.timedelta(days=i) for i in range((today - start).days)}
        return sorted(r[BATCH] for r in raw.where(F.col(BATCH).isin(days)).select(BATCH).distinct().collect()) if days else []

    trip_days = days_to_load(trips_raw, state.trip_history, state.trip_progress)
    stop_days = days_to_load(stops_raw, state.stop_history, state.stop_progress)
    empty = spark.createDataFrame([], PROGRESS)
    trips = merge_days(spark, state, "trip", trips_raw, trip_days, tz)[1] if trip_days else empty
    stops = merge_days(spark, state, "stop", stops_raw, stop_days, tz)[1] if stop_days else empty
    t = trips.select("load_date", F.col("rows_read").alias("trip_rows_read"),
                     F.col("rows_kept").alias("trip_rows_kept"))
    s = stops.select("load_date", F.col("rows_read").alias("stop_rows_read"),
                     F.col("rows_kept").alias("stop_rows_kept"))
    out = t.join(s, "load_date", "full_outer")
    return out.select("load_date", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in
                                     ("trip_rows_read", "trip_rows_kept", "stop_rows_read", "stop_rows_kept")])


def trip_stop_summary(spark: SparkSession, state: FeedState) -> DataFrame:
    """Per trip in either stored history: its route and times, and how many platforms it served from when to when."""
    trips = read_if_present(spark, state.trip_history).select("trip_uid", "route_id", "start_time", "last_observed")
    stops = read_if_present(spark, state.stop_history).groupBy("trip_uid").agg(
        F.count(F.lit(1)).alias("stops"), F.min("arrival_time").alias("first_arrival"),
        F.max("arrival_time").alias("last_arrival"))
    return trips.join(stops, "trip_uid", "full").withColumn("stops", F.coalesce("stops", F.lit(0)).cast("bigint")).select(
        "trip_uid", "route_id", "start_time", "last_observed", "stops", "first_arrival", "last_arrival")
