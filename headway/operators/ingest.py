"""Decode, deduplicate and merge the daily feed files into keyed histories.

A daily file can list a trip, or a trip at a platform, several times with
successive estimates, and the next day's file can list it again once it has
run.  Each file is first reduced to one row per key (the latest estimate), and
the files are then merged in date order:

* trips keep every attribute of their first file except ``last_observed`` and
  ``marked_past``, which take the greatest value seen;
* stop times keep the ``track`` of their first file, while all four instants
  take the greatest value seen.

The merge is an aggregation over the union of the deduplicated files (and, for
an incremental load, the stored history), so replaying a file changes nothing.
Keys with a NULL part never match anything: such rows are kept per file.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.config import TIME_ZONE
from headway.functions.timecols import decode_epochs, epoch, instant, local_date, localize_wall_clock
from headway.schemas import STOP_TIME_EPOCHS, TRIP_EPOCHS

BATCH = "feed_date"
FIRST_BATCH = "first_feed_date"

TRIP_KEY = ["trip_uid"]
TRIP_KEPT = ["trip_id", "route_id", "direction_id", "start_time", "vehicle_id",
             "num_updates", "num_schedule_changes", "num_schedule_rewrites"]
TRIP_MAXED = ["last_observed", "marked_past"]
TRIP_HISTORY_COLUMNS = ["trip_uid", "trip_id", "route_id", "direction_id", "start_time", "vehicle_id",
                        "last_observed", "marked_past", "num_updates", "num_schedule_changes",
                        "num_schedule_rewrites"]

STOP_KEY = ["trip_uid", "stop_id"]
STOP_KEPT = ["track"]
STOP_MAXED = ["arrival_time", "departure_time", "last_observed", "marked_past"]
STOP_HISTORY_COLUMNS = ["trip_uid", "stop_id", "track", "arrival_time", "departure_time",
                        "last_observed", "marked_past"]


def decode_trips(raw: DataFrame, tz: str = TIME_ZONE) -> DataFrame:
    """Raw trips rows with instants: UTC epochs decoded, the wall-clock start localized."""
    out = decode_epochs(raw, TRIP_EPOCHS)
    return out.withColumn("start_time", instant(localize_wall_clock("start_time", tz)))


def decode_stop_times(raw: DataFrame) -> DataFrame:
    """Raw stop-time rows with their four UTC epoch columns decoded; every row kept."""
    return decode_epochs(raw, STOP_TIME_EPOCHS)


def _latest_per_file(decoded: DataFrame, keys: Sequence[str], order: str, others: Sequence[str]) -> DataFrame:
    """Keep, per file and key, the whole row with the greatest ``order`` (NULL lowest).

    Rows are compared as structs led by ``order``; struct ordering puts NULL
    fields lowest, and the remaining columns break ties so the choice is
    repeatable.  ``order`` is also aggregated by itself: jobs that use no other
    column then neither carry nor sort whole rows.  The groups start with the
    key and ``_mk``, as those of the merge do, so that rows sorted here stay in order for it.
    """
    winner = F.max(F.struct(F.col(order), *[F.col(c) for c in others])).alias("_w")
    return decoded.withColumn("_mk", _merge_key(keys, BATCH)).groupBy(*keys, "_mk", BATCH).agg(F.max(order).alias(order), winner).select(
        BATCH, *keys, "_mk", order, *[F.col(f"_w.{c}").alias(c) for c in others])


def _trips_per_file(decoded: DataFrame) -> DataFrame:
    others = [c for c in TRIP_HISTORY_COLUMNS if c not in ("trip_uid", "last_observed")]
    return _latest_per_file(decoded, TRIP_KEY, "last_observed", others)


def _stop_times_per_file(decoded: DataFrame) -> DataFrame:
    others = [c for c in STOP_HISTORY_COLUMNS if c not in ("trip_uid", "stop_id", "arrival_time")]
    return _latest_per_file(decoded, STOP_KEY, "arrival_time", others)


def dedup_trips(decoded: DataFrame) -> DataFrame:
    """Per daily file and trip_uid, the row with the latest ``last_observed``."""
    return _trips_per_file(decoded).select(BATCH, *TRIP_HISTORY_COLUMNS)


def dedup_stop_times(decoded: DataFrame) -> DataFrame:
    """Per daily file and (trip_uid, stop_id), the row with the latest ``arrival_time``."""
    return _stop_times_per_file(decoded).select(BATCH, *STOP_HISTORY_COLUMNS)


def _merge_key(keys: Sequence[str], batch: str = FIRST_BATCH) -> Column:
    """NULL for mergeable keys; the file date for keys with a NULL part, which never merge."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    return F.when(any_null, F.col(batch))


def _merge(rows: DataFrame, keys: Sequence[str], kept: Sequence[str], maxed: Sequence[str]) -> DataFrame:
    """Merge deduplicated per-file rows (with their file date in ``first_feed_date``).

    ``kept`` columns come from the earliest file of the key, ``maxed`` columns
    take their greatest non-NULL value, and ``first_feed_date`` the earliest
    file, so the result can itself be merged again.
    """
    first = F.min_by(F.struct(*[F.col(c) for c in kept]), F.col(FIRST_BATCH)).alias("_first")
    aggs = [first, F.min(FIRST_BATCH).alias(FIRST_BATCH)] + [F.max(c).alias(c) for c in maxed]
    if "_mk" not in rows.columns:
        rows = rows.withColumn("_mk", _merge_key(keys))
    merged = rows.groupBy(*keys, "_mk").agg(*aggs)
    return merged.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in kept], *maxed, FIRST_BATCH)


def merge_trip_files(deduped: DataFrame) -> DataFrame:
    """Trip history from deduplicated daily rows (``feed_date`` per row)."""
    rows = deduped.withColumnRenamed(BATCH, FIRST_BATCH)
    return _merge(rows, TRIP_KEY, TRIP_KEPT, TRIP_MAXED).select(*TRIP_HISTORY_COLUMNS, FIRST_BATCH)


def merge_stop_time_files(deduped: DataFrame) -> DataFrame:
    """Stop-time history from deduplicated daily rows (``feed_date`` per row)."""
    rows = deduped.withColumnRenamed(BATCH, FIRST_BATCH)
    return _merge(rows, STOP_KEY, STOP_KEPT, STOP_MAXED).select(*STOP_HISTORY_COLUMNS, FIRST_BATCH)


def build_trip_history(raw: DataFrame, tz: str = TIME_ZONE) -> DataFrame:
    """Decode, deduplicate per file and merge every daily trips file in one job.

    The rows are hash-partitioned on trip_uid once; the per-file deduplication
    (grouped by file and trip) and the merge (grouped by trip) both run on that
    partitioning, so the whole feed crosses the network a single time.  Times are
    decoded after that, as epoch seconds take less room.
    """
    return merge_trip_files(_trips_per_file(decode_trips(raw.repartition("trip_uid"), tz)))


def build_stop_time_history(raw: DataFrame) -> DataFrame:
    """Decode, deduplicate per file and merge every daily stop-times file in one job.

    The rows are hash-partitioned on trip_uid alone, which also serves the join with the trips.
    """
    return merge_stop_time_files(_stop_times_per_file(decode_stop_times(raw.repartition("trip_uid"))))


def upsert_trips(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge one deduplicated daily trips batch into a trip history.

    ``history`` carries ``first_feed_date``; ``batch`` carries ``feed_date``.
    New trips are inserted whole; known trips raise ``last_observed`` and
    ``marked_past`` and keep every other stored value, even a NULL one.
    Few rows share a key, so they are dealt before they are sorted and merged, not merged twice.
    """
    rows = history.select(*TRIP_HISTORY_COLUMNS, FIRST_BATCH).unionByName(
        batch.select(*TRIP_HISTORY_COLUMNS, F.col(BATCH).alias(FIRST_BATCH)))
    return _merge(rows.repartition("trip_uid"), TRIP_KEY, TRIP_KEPT, TRIP_MAXED).select(*TRIP_HISTORY_COLUMNS, FIRST_BATCH)


def upsert_stop_times(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge one deduplicated daily stop-times batch into a stop-time history.

    New keys are inserted whole; known keys raise each of the four instants and
    keep their stored track, even a NULL one.
    """
    rows = history.select(*STOP_HISTORY_COLUMNS, FIRST_BATCH).unionByName(
        batch.select(*STOP_HISTORY_COLUMNS, F.col(BATCH).alias(FIRST_BATCH)))
    return _merge(rows.repartition("trip_uid"), STOP_KEY, STOP_KEPT, STOP_MAXED).select(*STOP_HISTORY_COLUMNS, FIRST_BATCH)


def key_violations(df: DataFrame, keys: Sequence[str], batch: str = BATCH) -> DataFrame:
    """Keys that occur more than once within one daily file, with their row count.

    This is the unique-key guarantee of the history tables, stated as an audit
    of the raw files.  Rows with a NULL key part are left out.
    """
    present = df
    for k in keys:
        present = present.where(F.col(k).isNotNull())
    return (present.groupBy(batch, *keys).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1))


def pending_dates(spark: SparkSession, trip_history: DataFrame | None, today: dt.date,
                  first_date: dt.date, tz: str = TIME_ZONE) -> DataFrame:
    """Dates still to load, from the day after the last loaded date through yesterday.

    The last loaded date is the local date of the latest trip start minus one
    day: trips of a service day start until early the next morning.  With no
    history, or an empty one, the dates start at ``first_date``.  One aggregate
    row is expanded into the date list, which is empty when nothing is pending.
    """
    if trip_history is None:
        latest = spark.range(1).select(F.lit(None).cast("bigint").alias("_latest"))
    else:
        latest = trip_history.agg(F.max(epoch("start_time")).alias("_latest"))
    last = local_date(instant(F.col("_latest") - F.lit(86400)), tz)
    start = F.coalesce(F.date_add(last, 1), F.lit(first_date))
    end = F.date_sub(F.lit(today), 1)
    dates = F.when(start <= end, F.sequence(start, end)).otherwise(F.array().cast("array<date>"))
    return latest.select(F.explode(dates).alias("pending_date"))
