"""Whole jobs composed from the operators, starting at the landed tables.

``*_frame`` functions return lazy DataFrames; ``run_*`` functions also write
the tables they publish, each replaced whole, under an output folder.
"""

from __future__ import annotations

import hashlib
import inspect

from pyspark.sql import DataFrame, SparkSession

from headway.config import TIME_ZONE, shared_dir
from headway.functions import timecols
from headway.operators import arrivals as arr
from headway.operators import ingest, journeys, schedule, trends, waits
from headway.sources.feed_files import file_versions
from headway.sources.sinks import read_if_present, read_text, replace_table, write_text
from headway.sources.tables import Tables


def trip_history_frame(spark: SparkSession, data_dir: str, tz: str = TIME_ZONE) -> DataFrame:
    """Merged trip history over every daily file (carries ``first_feed_date``)."""
    return ingest.build_trip_history(Tables(spark, data_dir).feed_trips, tz)


def stop_time_history_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged stop-time history over every daily file (carries ``first_feed_date``)."""
    return ingest.build_stop_time_history(Tables(spark, data_dir).feed_stop_times)


def stops_cleaned_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return schedule.build_stops_cleaned(t.gtfs_trips, t.gtfs_stop_times, t.gtfs_stops)


def route_stop_arrivals_frame(spark: SparkSession, data_dir: str, tz: str = TIME_ZONE) -> DataFrame:
    """Enriched arrivals with neighbors, keeping the internal hour bucket column."""
    return arr.build_route_stop_arrivals(stop_time_history_frame(spark, data_dir),
                                         trip_history_frame(spark, data_dir, tz),
                                         stops_cleaned_frame(spark, data_dir))


def hourly_frame(spark: SparkSession, data_dir: str, tz: str = TIME_ZONE) -> DataFrame:
    """The hourly wait table, computed lazily from the landed tables."""
    arrivals = arr.enrich_arrivals(stop_time_history_frame(spark, data_dir), trip_history_frame(spark, data_dir, tz),
                                   stops_cleaned_frame(spark, data_dir))
    return waits.hourly_waits(arrivals, tz=tz)


def run_history(spark: SparkSession, data_dir: str, out_dir: str, which: str) -> DataFrame:
    """Write the merged history in place of its previous version."""
    frame = (trip_history_frame if which == "trip" else stop_time_history_frame)(spark, data_dir)
    return replace_table(frame, f"{out_dir}/{which}_history")


def run_stops_cleaned(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Store the stop dimension, sorted by stop, in place of its previous version."""
    t = Tables(spark, data_dir)
    dim = schedule.build_stops_cleaned(t.gtfs_trips, t.gtfs_stop_times, t.gtfs_stops, sort=True)
    return replace_table(dim, f"{out_dir}/stops_cleaned")


def run_route_stop_arrivals(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the stop dimension and the enriched arrivals; return the stored arrivals."""
    dimension = run_stops_cleaned(spark, data_dir, out_dir)
    frame = arr.build_route_stop_arrivals(stop_time_history_frame(spark, data_dir),
                                          trip_history_frame(spark, data_dir), dimension, whole_rows=True)
    return replace_table(frame.drop(arr.BUCKET, arr.SERIES), f"{out_dir}/route_stop_arrivals")


def published_dir(spark: SparkSession, data_dir: str) -> str:
    """Where the tables made from a data folder are published: under fixed names, one folder for each data folder.

    The session's own checkpoint folder is used only where ``spark.checkpoint.dir`` is unset, as other sessions don't know it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or shared_dir(spark)
    return f"{root.rstrip('/')}/headway-tables/{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:16]}"


HOURLY_SOURCES = ("feed_trips", "feed_stop_times", "gtfs_trips", "gtfs_stop_times", "gtfs_stops")
HOURLY_CODE = (arr, ingest, schedule, timecols, waits)


def _hourly_version(spark: SparkSession, data_dir: str, tz: str) -> str:
    """A digest of what the hourly table depends on: its source files' paths, sizes and times, and the code that builds it."""
    versions = [v for name in HOURLY_SOURCES for v in file_versions(spark, f"{data_dir.rstrip('/')}/{name}.parquet")]
    return hashlib.sha256(repr((tz, versions, [inspect.getsource(m) for m in HOURLY_CODE])).encode()).hexdigest()


def _publish_hourly(spark: SparkSession, data_dir: str, hourly: DataFrame, tz: str) -> DataFrame:
    path = f"{published_dir(spark, data_dir)}/hourly_avg_wait_time"
    table = replace_table(hourly, path)
    write_text(spark, f"{path}.version", _hourly_version(spark, data_dir, tz))
    return table


def run_hourly(spark: SparkSession, data_dir: str, tz: str = TIME_ZONE) -> DataFrame:
    """Build and publish the stop dimension, the arrivals and then, from the stored arrivals, the hourly table."""
    arrivals = run_route_stop_arrivals(spark, data_dir, published_dir(spark, data_dir))
    return _publish_hourly(spark, data_dir, waits.hourly_waits(arrivals, tz=tz), tz)


def stored_hourly(spark: SparkSession, data_dir: str, tz: str = TIME_ZONE) -> DataFrame:
    """The published hourly wait table, built only if there is none from the data folder's present files and this code."""
    path = f"{published_dir(spark, data_dir)}/hourly_avg_wait_time"
    if read_text(spark, f"{path}.version") == _hourly_version(spark, data_dir, tz):
        table = read_if_present(spark, path)
        if table is not None:
            return table
    return _publish_hourly(spark, data_dir, hourly_frame(spark, data_dir, tz), tz)


def stored_summaries(spark: SparkSession, data_dir: str, tz: str = TIME_ZONE) -> DataFrame:
    """Daily summaries of the published hourly table: of new dates only, as long as the feeds and the code are the same."""
    hourly = stored_hourly(spark, data_dir, tz)
    version = _hourly_version(spark, data_dir, tz)
    path = f"{published_dir(spark, data_dir)}/wait_summaries-{version[:16]}"
    return trends.store_daily_summaries(hourly, path)


def run_home_station_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the lookup table of a data folder's home stations, in place of its previous version."""
    return replace_table(journeys.home_station_waits(stored_hourly(spark, data_dir)),
                         f"{published_dir(spark, data_dir)}/home_station_waits")
