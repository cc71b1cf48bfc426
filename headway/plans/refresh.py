"""Keep the stored hourly wait table current as daily files are merged.

A merge can move or add arrivals, and a changed arrival can also change the
next train of the periods just before it.  For a period P = [S, S + L) the next
train counts only when it is within ``max_gap`` of P's last arrival, so it lies
before S + L + max_gap.  Hence an arrival change in hour h can affect only
periods h, h - 1, ..., h - ceil((L + max_gap) / L) + 1 of the same series, and
recomputing a period P needs only the arrivals in [S, S + L + max_gap).

The refresh therefore

1. collects the (series, hour) of every arrival that the merges touch:
   old and new arrival times of the merged stop-time keys, and the arrivals
   of trips the merges add (their stop times may have come earlier);
2. widens them to the affected periods and the hours needed to recompute them;
3. recomputes those periods from a pruned slice of the new histories;
4. rewrites only the date partitions of the hourly table holding them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.config import MAX_GAP_SECONDS, PERIOD_SECONDS, SERIES_KEYS, TIME_ZONE
from headway.functions.timecols import epoch, instant, local_date, period_start
from headway.operators import arrivals as arr
from headway.operators import waits
from headway.operators.ingest import FIRST_BATCH
from headway.plans.catch_up import FeedState, dedup_batch, merge_batch, merge_raw, stored_rows
from headway.schemas import HOURLY_TABLE
from headway.sources.sinks import (finish_replacement, materialize, path_exists, read_if_present, replace_partitions, replace_table,
                                   table_exists)

HOUR = "_hour"
# Hours of the arrivals that merges may have changed since the last refresh. A row without an hour stands for all hours.
PENDING = "trip_uid string, stop_id string, _hour long"


def _match(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str) -> DataFrame:
    """Semi or anti join on ``cols`` where NULL matches NULL (a NULL route is a series of its own)."""
    keyed = right.select(*[F.col(c).alias(f"_key_{c}") for c in cols])
    cond: Column | None = None
    for c in cols:
        part = F.col(c).eqNullSafe(F.col(f"_key_{c}"))
        cond = part if cond is None else cond & part
    return left.join(keyed, cond, how)


def _shifted(touched: DataFrame, steps: range, period: int) -> DataFrame:
    hours = F.array(*[F.col(HOUR) + F.lit(k * period) for k in steps])
    return touched.select(*SERIES_KEYS, F.explode(hours).alias(HOUR)).distinct()


def refresh_hourly(spark: SparkSession, hourly_path: str, touched: DataFrame, new_stops: DataFrame,
                   new_trips: DataFrame, dimension: DataFrame, period: int = PERIOD_SECONDS,
                   max_gap: int = MAX_GAP_SECONDS, tz: str = TIME_ZONE) -> DataFrame:
    """Recompute the periods ``touched`` can change and rewrite their date partitions.

    Returns the recomputed rows.  The hourly table is partitioned by
    ``arrival_date``; partitions without an affected period are not touched.
    """
    reach = math.ceil((period + max_gap) / period)
    affected = materialize(_shifted(touched, range(-reach + 1, 1), period))
    needed = _shifted(affected, range(0, reach), period)

    hour_of = period_start(epoch("arrival_time"), period)
    # Arrivals outside the touched stretch of time are left unread.
    first, last = affected.agg(F.min(HOUR), F.max(HOUR)).first()
    near = new_stops.where((F.col("arrival_time") >= instant(F.lit(first).cast("bigint")))
                           & (F.col("arrival_time") < instant(F.lit(last).cast("bigint") + reach * period)))
    stop_slice = near.withColumn(HOUR, hour_of).join(
        needed.select("stop_id", HOUR).distinct(), ["stop_id", HOUR], "left_semi").drop(HOUR)
    enriched = arr.enrich_arrivals(stop_slice, new_trips, dimension).withColumn(HOUR, hour_of)
    window = _match(enriched, needed, [*SERIES_KEYS, HOUR], "left_semi").drop(HOUR)
    fresh = waits.hourly_waits(window, period=period, max_gap=max_gap, tz=tz)
    fresh = fresh.withColumn(HOUR, epoch("start_timestamp"))
    fresh = materialize(_match(fresh, affected, [*SERIES_KEYS, HOUR], "left_semi"))

    dates = affected.select(local_date(instant(F.col(HOUR)), tz).alias("arrival_date")).distinct()
    old = read_hourly(spark, hourly_path)
    # One row a day; a shuffle by date would put each day into one task.
    old_in_dates = old.join(F.broadcast(dates), "arrival_date", "left_semi").withColumn(HOUR, epoch("start_timestamp"))
    kept = _match(old_in_dates, affected, [*SERIES_KEYS, HOUR], "left_anti")
    rewritten = kept.unionByName(fresh).drop(HOUR).select(*waits.HOURLY_COLUMNS)
    replace_partitions(rewritten, old, hourly_path, "arrival_date", dates)
    return fresh.drop(HOUR)


def write_hourly(hourly: DataFrame, path: str) -> None:
    """Store a whole hourly table partitioned by its local date."""
    replace_table(hourly.select(*waits.HOURLY_COLUMNS), path, ["arrival_date"])


def read_hourly(spark: SparkSession, path: str) -> DataFrame:
    finish_replacement(spark, path)
    return spark.read.schema(HOURLY_TABLE).parquet(path).select(*waits.HOURLY_COLUMNS)


def merge_noted(spark: SparkSession, state: FeedState, which: str, raw: DataFrame, period: int = PERIOD_SECONDS,
                tz: str = TIME_ZONE) -> None:
    """Merge raw daily rows into a history, after noting the hours of the arrivals that this can change.

    Stop times change the hours in which their keys had an arrival, and those of their own arrivals: a merge keeps the
    latest time. Trips new to the history bring in the stop times that were merged earlier without a trip.
    """
    def note(arrivals: DataFrame) -> None:
        arrivals.where(F.col("arrival_time").isNotNull()).select(
            "trip_uid", "stop_id", period_start(epoch("arrival_time"), period).alias(HOUR)
        ).write.mode("append").parquet(f"{state.folder}/pending_refresh")

    stops, trips = read_if_present(spark, state.stop_history), read_if_present(spark, state.trip_history)
    if (trips if which == "trip" else stops) is None:
        spark.createDataFrame([(None, None, None)], PENDING).write.mode("append").parquet(f"{state.folder}/pending_refresh")
        merge_raw(spark, state, which, raw, tz)
        return
    batch, known = materialize(dedup_batch(which, raw, tz)), None
    if which == "stop":
        known = materialize(stored_rows(stops, which, batch).select("trip_uid", "stop_id", "arrival_time", FIRST_BATCH))
        note(known.drop(FIRST_BATCH).unionByName(batch.select("trip_uid", "stop_id", "arrival_time")))
    elif stops is not None:
        added = batch.select("trip_uid").join(trips.select("trip_uid"), "trip_uid", "left_anti")
        note(stops.join(added, "trip_uid", "left_semi"))
    merge_batch(spark, state, which, batch, known)


def refresh_noted(spark: SparkSession, state: FeedState, dimension: DataFrame, hourly_path: str, period: int = PERIOD_SECONDS,
                  max_gap: int = MAX_GAP_SECONDS, tz: str = TIME_ZONE) -> None:
    """Bring the stored hourly table up to date with all merges since the last refresh.

    After the first load of a history, or without a table, it is built whole.
    """
    pending = f"{state.folder}/pending_refresh"
    stops, trips = read_if_present(spark, state.stop_history), read_if_present(spark, state.trip_history)
    if stops is None or trips is None or not path_exists(spark, pending):
        return
    noted = spark.read.schema(PENDING).parquet(pending)
    if noted.isEmpty():
        return
    finish_replacement(spark, hourly_path)
    if not table_exists(spark, hourly_path) or not noted.where(F.col(HOUR).isNull()).isEmpty():
        write_hourly(waits.hourly_waits(arr.enrich_arrivals(stops, trips, dimension), period=period, max_gap=max_gap, tz=tz), hourly_path)
    else:
        touched = noted.join(trips.select("trip_uid", "route_id"), "trip_uid").select(*SERIES_KEYS, HOUR).distinct()
        refresh_hourly(spark, hourly_path, touched, stops, trips, dimension, period, max_gap, tz)
    spark.createDataFrame([], PENDING).write.mode("overwrite").parquet(pending)


def apply_batch(spark: SparkSession, state: FeedState, dimension: DataFrame, hourly_path: str,
                trips_raw: DataFrame | None = None, stops_raw: DataFrame | None = None,
                period: int = PERIOD_SECONDS, max_gap: int = MAX_GAP_SECONDS, tz: str = TIME_ZONE) -> None:
    """Merge raw daily rows into the histories and refresh the hourly periods they change.

    What a merge can change is noted in a table before it and cleared after the refresh, so a run that stops in
    between is made up for by the next.
    """
    for which, raw in (("trip", trips_raw), ("stop", stops_raw)):
        if raw is not None:
            merge_noted(spark, state, which, raw, period, tz)
    refresh_noted(spark, state, dimension, hourly_path, period, max_gap, tz)
