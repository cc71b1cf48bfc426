"""Audits of the raw daily feeds: volume, repeats, carry-over and lost rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.functions.timecols import instant

BATCH = "feed_date"


def _present(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    for k in keys:
        df = df.where(F.col(k).isNotNull())
    return df


def feed_quality(raw: DataFrame, keys: Sequence[str], null_col: str, names: dict[str, str]) -> DataFrame:
    """Per daily file: rows, distinct keys, exact repeats, NULLs in ``null_col`` and carried keys.

    Whole-row repeats are counted by grouping on every column (NULLs equal).
    Carried keys are keys seen on an earlier file: each key's distinct file
    dates are collected (a key spans few files) and every date after its first
    counts it as carried.
    """
    keys = list(keys)
    volume = raw.groupBy(BATCH).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col(null_col).isNull()).alias("_nulls"))
    distinct_rows = raw.groupBy(*raw.columns).agg(F.lit(1).alias("_one")).groupBy(BATCH).agg(
        F.count(F.lit(1)).alias("_distinct_rows"))
    per_key = _present(raw, keys).groupBy(*keys).agg(F.array_sort(F.collect_set(BATCH)).alias("_dates"))
    per_date = per_key.select(F.posexplode("_dates").alias("_pos", BATCH)).groupBy(BATCH).agg(
        F.count(F.lit(1)).alias("_keys"), F.count_if(F.col("_pos") > 0).alias("_carried"))
    out = volume.join(distinct_rows, BATCH, "left").join(per_date, BATCH, "left")
    return out.select(
        BATCH, "rows",
        F.coalesce("_keys", F.lit(0)).cast("bigint").alias(names["keys"]),
        (F.col("rows") - F.col("_distinct_rows")).alias("repeated_rows"),
        F.col("_nulls").cast("bigint").alias(names["nulls"]),
        F.coalesce("_carried", F.lit(0)).cast("bigint").alias(names["carried"]),
    )


def stop_feed_quality(raw_stop_times: DataFrame) -> DataFrame:
    return feed_quality(raw_stop_times, ["trip_uid", "stop_id"], "arrival_time",
                        {"keys": "distinct_keys", "nulls": "null_arrivals", "carried": "carried_keys"})


def trip_feed_quality(raw_trips: DataFrame) -> DataFrame:
    return feed_quality(raw_trips, ["trip_uid"], "marked_past",
                        {"keys": "distinct_trips", "nulls": "null_marked_past", "carried": "carried_trips"})


def unknown_stop_sightings(raw_stop_times: DataFrame, dimension: DataFrame) -> DataFrame:
    """Observed platforms missing from the stop dimension, whose arrivals are dropped."""
    known = dimension.select("stop_id")
    unknown = raw_stop_times.where(F.col("stop_id").isNotNull()).join(known, "stop_id", "left_anti")
    return unknown.groupBy("stop_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("trip_uid").alias("trips"))


def orphan_stop_sightings(raw_stop_times: DataFrame, raw_trips: DataFrame) -> DataFrame:
    """Stop-time sightings whose trip never appears in the trips feed."""
    trips = raw_trips.where(F.col("trip_uid").isNotNull()).select("trip_uid").distinct()
    orphans = raw_stop_times.where(F.col("trip_uid").isNotNull()).join(trips, "trip_uid", "left_anti")
    return orphans.groupBy("trip_uid").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("stop_id").alias("stops"),
        F.min(BATCH).alias("first_feed_date"), F.max(BATCH).alias("last_feed_date"))


def late_trip_updates(raw_trips: DataFrame) -> DataFrame:
    """Trips listed again by later daily files, and how far their last sighting moved.

    One aggregate per trip: the first file's greatest ``last_observed`` is the
    maximum of (earliest file first, then last_observed) as a struct.
    """
    rows = raw_trips.where(F.col("trip_uid").isNotNull())
    first_file = F.max(F.struct((-F.unix_date(BATCH)).alias("_d"), F.col("last_observed").alias("_lo")))
    agg = rows.groupBy("trip_uid").agg(
        F.min(BATCH).alias("first_feed_date"), F.max(BATCH).alias("last_feed_date"),
        F.size(F.collect_set(BATCH)).cast("bigint").alias("files"),
        first_file.alias("_first"), F.max("last_observed").alias("_final"))
    return agg.where(F.col("files") >= 2).select(
        "trip_uid", "first_feed_date", "last_feed_date", "files",
        instant("_first._lo").alias("first_last_observed"), instant("_final").alias("final_last_observed"))
