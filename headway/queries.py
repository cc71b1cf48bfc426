"""Named jobs over a folder of landed tables, each returning a DataFrame.

Every function takes ``(spark, data_dir)``: ``data_dir`` holds the Parquet
tables (``feed_trips``, ``feed_stop_times``, ``gtfs_*``, ``arrival_offsets``).
Jobs that publish tables write them under fixed names in the shared checkpoint
folder, in place of their previous versions, and return the stored result.  Jobs on
hourly waits read the published hourly table, which the first of them builds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.config import prepare_session, run_dir
from headway.operators import arrivals as arr
from headway.operators import distribution as dist
from headway.operators import (episodes, ingest, journeys, matching, network, quality, reports, scenarios, schedule,
                               timetable, track, trends, waits)
from headway.operators.scenarios import explode_vertices, wait_curve_vertices
from headway.functions.labels import route_short_name
from headway.functions.timecols import epoch
from headway.plans import build
from headway.plans.publish import share_waits
from headway.sources.tables import Tables

DIST_KEYS = ["route_id", "stop_id", "local_hour", "day_type"]


def _s(spark: SparkSession) -> SparkSession:
    return prepare_session(spark)


# ---------------------------------------------------------------- ingestion

def decode_stop_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw stop-time sightings with their epoch columns as instants; every row kept."""
    _s(spark)
    return ingest.decode_stop_times(Tables(spark, data_dir).feed_stop_times).select(
        "trip_uid", "stop_id", "track", "arrival_time", "departure_time", "last_observed", "marked_past",
        "feed_date")


def trip_start_instants(spark: SparkSession, data_dir: str) -> DataFrame:
    """True start instant of each trip from its wall-clock start time."""
    _s(spark)
    from headway.functions.timecols import instant, localize_wall_clock

    raw = Tables(spark, data_dir).feed_trips.where(
        F.col("trip_uid").isNotNull() & F.col("start_time").isNotNull())
    pairs = raw.select("trip_uid", F.col("start_time").alias("start_wall")).distinct()
    return pairs.withColumn("start_time", instant(localize_wall_clock("start_wall")))


def trip_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """trip_uid values listed more than once within one daily trips file."""
    _s(spark)
    return ingest.key_violations(Tables(spark, data_dir).feed_trips, ["trip_uid"])


def stop_time_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """(trip_uid, stop_id) pairs listed more than once within one daily stop-times file."""
    _s(spark)
    return ingest.key_violations(Tables(spark, data_dir).feed_stop_times, ["trip_uid", "stop_id"])


def daily_trip_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one decoded trip row kept per daily file and trip_uid."""
    _s(spark)
    return ingest.dedup_trips(ingest.decode_trips(Tables(spark, data_dir).feed_trips))


def daily_stop_time_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one decoded stop-time row kept per daily file, trip and platform."""
    _s(spark)
    return ingest.dedup_stop_times(ingest.decode_stop_times(Tables(spark, data_dir).feed_stop_times))


def trip_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole trips ingestion into the stored trip history."""
    _s(spark)
    return build.run_history(spark, data_dir, build.published_dir(spark, data_dir), "trip").select(*ingest.TRIP_HISTORY_COLUMNS)


def stop_time_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole stop-times ingestion into the stored stop-time history."""
    _s(spark)
    return build.run_history(spark, data_dir, build.published_dir(spark, data_dir), "stop_time").select(*ingest.STOP_HISTORY_COLUMNS)


UPSERT_DAY = dt.date(2024, 11, 4)


def trip_history_upsert(spark: SparkSession, data_dir: str, day: dt.date = UPSERT_DAY) -> DataFrame:
    """Merge one day's deduplicated trips into the history of the files before it."""
    _s(spark)
    from headway.sources.sinks import replace_table

    raw = Tables(spark, data_dir).feed_trips
    out = run_dir(spark, "trip_history_upsert")
    before = replace_table(ingest.build_trip_history(raw.where(F.col("feed_date") < F.lit(day))),
                           f"{out}/history")
    batch = ingest.dedup_trips(ingest.decode_trips(raw.where(F.col("feed_date") == F.lit(day))))
    merged = replace_table(ingest.upsert_trips(before, batch), f"{out}/history")
    return merged.select(*ingest.TRIP_HISTORY_COLUMNS)


def stop_time_history_upsert(spark: SparkSession, data_dir: str, day: dt.date = UPSERT_DAY) -> DataFrame:
    """Merge one day's deduplicated stop times into the history of the files before it."""
    _s(spark)
    from headway.sources.sinks import replace_table

    raw = Tables(spark, data_dir).feed_stop_times
    out = run_dir(spark, "stop_time_history_upsert")
    before = replace_table(ingest.build_stop_time_history(raw.where(F.col("feed_date") < F.lit(day))),
                           f"{out}/history")
    batch = ingest.dedup_stop_times(ingest.decode_stop_times(raw.where(F.col("feed_date") == F.lit(day))))
    merged = replace_table(ingest.upsert_stop_times(before, batch), f"{out}/history")
    return merged.select(*ingest.STOP_HISTORY_COLUMNS)


def pending_feed_dates(spark: SparkSession, data_dir: str, today: dt.date = dt.date(2024, 11, 14),
                       first_date: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    """Dates the daily loader still has to load, given the trip history."""
    _s(spark)
    history = build.trip_history_frame(spark, data_dir)
    return ingest.pending_dates(spark, history, today, first_date)


def stop_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    _s(spark)
    return quality.stop_feed_quality(Tables(spark, data_dir).feed_stop_times)


def trip_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    _s(spark)
    return quality.trip_feed_quality(Tables(spark, data_dir).feed_trips)


def unknown_stop_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    _s(spark)
    return quality.unknown_stop_sightings(Tables(spark, data_dir).feed_stop_times,
                                          build.stops_cleaned_frame(spark, data_dir))


def orphan_stop_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    _s(spark)
    t = Tables(spark, data_dir)
    return quality.orphan_stop_sightings(t.feed_stop_times, t.feed_trips)


def late_trip_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    _s(spark)
    return quality.late_trip_updates(Tables(spark, data_dir).feed_trips)


# ---------------------------------------------------------------- schedule

def scheduled_stop_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    _s(spark)
    t = Tables(spark, data_dir)
    return schedule.scheduled_stop_visits(t.gtfs_trips, t.gtfs_stop_times)


def route_short_names(spark: SparkSession, data_dir: str) -> DataFrame:
    _s(spark)
    return Tables(spark, data_dir).gtfs_routes.select("route_id", route_short_name("route_id").alias("short_name"))


def route_stop_services(spark: SparkSession, data_dir: str) -> DataFrame:
    _s(spark)
    t = Tables(spark, data_dir)
    return schedule.route_stop_services(schedule.scheduled_stop_visits(t.gtfs_trips, t.gtfs_stop_times))


def named_stop_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    _s(spark)
    t = Tables(spark, data_dir)
    services = schedule.route_stop_services(schedule.scheduled_stop_visits(t.gtfs_trips, t.gtfs_stop_times))
    return schedule.named_stop_visits(services, t.gtfs_stops)


def stops_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stop dimension, stored in place of its previous version."""
    _s(spark)
    return build.run_stops_cleaned(spark, data_dir, build.published_dir(spark, data_dir))


def stop_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    _s(spark)
    return schedule.stop_labels(build.stops_cleaned_frame(spark, data_dir))


def stop_route_details(spark: SparkSession, data_dir: str) -> DataFrame:
    _s(spark)
    return schedule.stop_route_details(build.stops_cleaned_frame(spark, data_dir))


# ---------------------------------------------------------------- arrivals and hourly waits

def enrich_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    _s(spark)
    return arr.enrich_arrivals(build.stop_time_history_frame(spark, data_dir),
                               build.trip_history_frame(spark, data_dir),
                               build.stops_cleaned_frame(spark, data_dir))


def neighbor_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    _s(spark)
    return build.route_stop_arrivals_frame(spark, data_dir).select(
        "route_id", "stop_id", "trip_uid", "arrival_time", "prev_arrival_time", "next_arrival_time")


def route_stop_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched arrivals with neighbors, stored in place of the previous table."""
    _s(spark)
    return build.run_route_stop_arrivals(spark, data_dir, build.published_dir(spark, data_dir)).select(
        *arr.ARRIVAL_COLUMNS, "prev_arrival_time", "next_arrival_time")


def censored_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    _s(spark)
    return arr.censor_long_gaps(build.route_stop_arrivals_frame(spark, data_dir)).select(
        "route_id", "stop_id", "trip_uid", "arrival_time", "prev_arrival_time", "next_arrival_time")


def arrival_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    _s(spark)
    rows = build.route_stop_arrivals_frame(spark, data_dir).where(F.col("arrival_time").isNotNull())
    return arr.assign_period(rows).select("route_id", "stop_id", "trip_uid", "arrival_time", "start_timestamp",
                                          "arrival_date", "period_seconds")


def service_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    _s(spark)
    return arr.service_gaps(build.route_stop_arrivals_frame(spark, data_dir))


def hourly_avg_wait_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship hourly wait table, stored after the arrivals it is built from."""
    _s(spark)
    return build.run_hourly(spark, data_dir)


def period_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    _s(spark)
    return waits.period_arrivals(build.stored_hourly(spark, data_dir))


def wait_time_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    _s(spark)
    return waits.wait_time_ranges(build.stored_hourly(spark, data_dir))


def hourly_average_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    _s(spark)
    return waits.average_wait(build.stored_hourly(spark, data_dir))


def effective_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    _s(spark)
    return waits.effective_frequency(build.stored_hourly(spark, data_dir))


# ---------------------------------------------------------------- distributions

SLICE_STOP, SLICE_HOUR = "C03N", 8


def period_slice(spark: SparkSession, data_dir: str, route_id: str = "3", stop_id: str = SLICE_STOP,
                 hour: int = SLICE_HOUR, kind: str = "weekday") -> DataFrame:
    _s(spark)
    return dist.select_periods(build.stored_hourly(spark, data_dir), route_id, stop_id, hour, kind).select(
        "route_id", "stop_id", "start_timestamp", "arrival_date", "num_arrivals", "next_arrival_after_period",
        "avg_wait_seconds", "wait_time_ranges")


def _grouped_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.with_distribution_group(build.stored_hourly(spark, data_dir))


def observed_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    _s(spark)
    return dist.observed_periods(_grouped_hourly(spark, data_dir), DIST_KEYS)


def _distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.wait_distribution(_grouped_hourly(spark, data_dir), DIST_KEYS)


def distribution_knots(spark: SparkSession, data_dir: str) -> DataFrame:
    _s(spark)
    return dist.critical_points(_grouped_hourly(spark, data_dir), DIST_KEYS)


def wait_range_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    _s(spark)
    return dist.range_coverage(_grouped_hourly(spark, data_dir), DIST_KEYS)


def wait_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    _s(spark)
    return _distribution(spark, data_dir).select(*DIST_KEYS, "period_seconds", "knot_seconds", "pdf", "cdf")


def wait_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    _s(spark)
    return dist.wait_quantiles(_distribution(spark, data_dir), DIST_KEYS)


def quantile_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    _s(spark)
    return dist.quantile_labels(dist.wait_quantiles(_distribution(spark, data_dir), DIST_KEYS))


def trimmed_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    _s(spark)
    return dist.trim_distribution(_distribution(spark, data_dir)).select(
        *DIST_KEYS, "knot_seconds", "pdf", "cdf")


def _slices(hourly: DataFrame, slices: dict[tuple[str, str], tuple[str, str, int, str]]) -> DataFrame:
    """Periods of several named slices, tagged with (train, day_type) labels."""
    tagged = None
    for (train, kind), (route_id, stop_id, hour, day) in slices.items():
        part = dist.select_periods(hourly, route_id, stop_id, hour, day).withColumns(
            {"train": F.lit(train), "day_type": F.lit(kind)})
        tagged = part if tagged is None else tagged.unionByName(part)
    return tagged


def stacked_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distributions of two weekday 8 a.m. slices at one platform, stacked by train."""
    _s(spark)
    hourly = build.stored_hourly(spark, data_dir)
    slices = {("3", "weekday"): ("3", SLICE_STOP, SLICE_HOUR, "weekday"),
              ("3X", "weekday"): ("3X", SLICE_STOP, SLICE_HOUR, "weekday")}
    d = dist.wait_distribution(_slices(hourly, slices), ["train"])
    return d.select("train", "knot_seconds", "pdf", "cdf")


def slice_quartile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled wait quartiles of routes 3 and 3X at one platform at 8 a.m., weekday and weekend."""
    _s(spark)
    hourly = build.stored_hourly(spark, data_dir)
    slices = {(train, kind): (train, SLICE_STOP, SLICE_HOUR, kind)
              for train in ("3", "3X") for kind in ("weekday", "weekend")}
    keys = ["train", "day_type"]
    q = dist.quantile_labels(dist.wait_quantiles(dist.wait_distribution(_slices(hourly, slices), keys), keys))
    return q.select("train", "day_type", F.col("p").alias("cdf"), "time_seconds", "label")


# ---------------------------------------------------------------- reports

def hour_of_week_wait_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    _s(spark)
    return reports.hour_of_week_wait_profile(build.stored_hourly(spark, data_dir))


def route_daily_wait_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    _s(spark)
    return reports.route_daily_wait_summary(build.stored_hourly(spark, data_dir))


def censored_period_share(spark: SparkSession, data_dir: str) -> DataFrame:
    _s(spark)
    return reports.censored_period_share(build.stored_hourly(spark, data_dir))


def worst_wait_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    _s(spark)
    return reports.worst_wait_stops(build.stored_hourly(spark, data_dir))


def route_hour_effective_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    _s(spark)
    return reports.route_hour_effective_frequency(build.stored_hourly(spark, data_dir))


def weekday_weekend_wait_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    _s(spark)
    return reports.weekday_weekend_wait_gap(dist.wait_quantiles(_distribution(spark, data_dir), DIST_KEYS))


def approx_hourly_wait_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    _s(spark)
    return reports.approx_hourly_wait_quartiles(build.stored_hourly(spark, data_dir))


def average_wait_cross_check(spark: SparkSession, data_dir: str) -> DataFrame:
    _s(spark)
    return reports.average_wait_cross_check(build.stored_hourly(spark, data_dir))


def period_wait_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sawtooth wait curve vertices of every observed hourly period."""
    _s(spark)
    hourly = build.stored_hourly(spark, data_dir)
    start = epoch("start_timestamp")
    offsets = F.transform("arrivals_in_period", lambda a: epoch(a) - start)
    with_next = F.when(F.col("next_arrival_after_period").isNotNull(),
                       F.concat(offsets, F.array(epoch("next_arrival_after_period") - start))).otherwise(offsets)
    vertices = wait_curve_vertices(with_next, F.col("period_seconds"))
    return explode_vertices(hourly, ["route_id", "stop_id", "start_timestamp"], vertices)


# ---------------------------------------------------------------- timetable and journeys

def _planned(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).planned_stop_times


def excess_wait_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much longer riders wait than the timetable promises, per route, platform and hour."""
    _s(spark)
    planned = timetable.planned_hourly_waits(_planned(spark, data_dir), build.stops_cleaned_frame(spark, data_dir))
    return timetable.excess_wait_time(build.stored_hourly(spark, data_dir), planned)


def schedule_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes early or late per route and planned hour."""
    return timetable.schedule_adherence(enrich_arrivals(spark, data_dir), _planned(spark, data_dir))


def home_station_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup table of typical waits at every platform, stored in place of the previous one."""
    _s(spark)
    return build.run_home_station_waits(spark, data_dir)


def journey_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean wait and ride between any two platforms of a route, by hour and day type."""
    return journeys.journey_times(enrich_arrivals(spark, data_dir), build.stored_hourly(spark, data_dir))


def transfer_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Waits of riders who change routes at a platform, by routes and hour."""
    return journeys.transfer_waits(enrich_arrivals(spark, data_dir))


def earliest_arrival_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """When a rider who leaves a station at 8 a.m. could have reached every other station, on each date."""
    return network.earliest_arrivals(enrich_arrivals(spark, data_dir), Tables(spark, data_dir).gtfs_stops)


def segment_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed of each route between successive platforms along the track, by hour."""
    t = Tables(spark, data_dir)
    return track.segment_speeds(enrich_arrivals(spark, data_dir), t.gtfs_trips, t.gtfs_stop_times, t.gtfs_stops, t.gtfs_shapes)


def unmatched_trip_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The likely planned trip of each train whose trip id the timetable lacks."""
    _s(spark)
    return matching.align_unmatched_trips(build.trip_history_frame(spark, data_dir), _planned(spark, data_dir))


def missing_arrival_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """An estimated time for every observed stop without an arrival time."""
    _s(spark)
    return matching.estimate_missing_arrivals(build.stop_time_history_frame(spark, data_dir),
                                              build.trip_history_frame(spark, data_dir), _planned(spark, data_dir))


def service_delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned trips and stops against those that ran, per route and date."""
    _s(spark)
    return timetable.service_delivered(build.trip_history_frame(spark, data_dir), build.stop_time_history_frame(spark, data_dir),
                                       _planned(spark, data_dir))


def bunching_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches in which trains of a route reached a platform within two minutes of each other."""
    return episodes.bunching_episodes(enrich_arrivals(spark, data_dir))


def delay_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many trains behind a late one are late too, and how much of its delay is left each time."""
    return episodes.delay_propagation(enrich_arrivals(spark, data_dir), _planned(spark, data_dir))


def slice_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far apart the waits for any two routes at a platform lie."""
    _s(spark)
    return dist.slice_distance(_distribution(spark, data_dir))


def service_change_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates on which waits at a platform changed for good."""
    _s(spark)
    return trends.service_change_dates(build.stored_hourly(spark, data_dir))


def wait_rollup_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of each route's hourly waits over the past seven days, from stored daily summaries."""
    _s(spark)
    return trends.rolling_quartiles(build.stored_summaries(spark, data_dir))


def shared_wait_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly wait table as one text file for each date, and the list of what each file holds."""
    _s(spark)
    return share_waits(build.stored_hourly(spark, data_dir), f"{build.published_dir(spark, data_dir)}/shared_waits")


# ---------------------------------------------------------------- what-if scenarios

def scenario_average_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    _s(spark)
    return scenarios.scenario_average_wait(Tables(spark, data_dir).arrival_offsets)


def scenario_wait_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    _s(spark)
    return scenarios.scenario_wait_ranges(Tables(spark, data_dir).arrival_offsets)


def scenario_wait_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    _s(spark)
    return scenarios.scenario_wait_distribution(Tables(spark, data_dir).arrival_offsets).select(
        "scenario_id", "knot_seconds", "pdf", "cdf")


def scenario_wait_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    _s(spark)
    return scenarios.scenario_wait_curve(Tables(spark, data_dir).arrival_offsets)


def scenario_wait_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    _s(spark)
    return scenarios.scenario_wait_summary(Tables(spark, data_dir).arrival_offsets)


# ---------------------------------------------------------------- static schedule

def static_schedule_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the five schedule tables as snapshots, each in place of its previous version."""
    _s(spark)
    from headway.plans.schedule_load import load_static_schedule

    t = Tables(spark, data_dir)
    names = ["gtfs_routes", "gtfs_stops", "gtfs_shapes", "gtfs_trips", "gtfs_stop_times"]
    return load_static_schedule(spark, {n: getattr(t, n) for n in names}, build.published_dir(spark, data_dir))


# ---------------------------------------------------------------- incremental loading

def feed_catch_up(spark: SparkSession, data_dir: str, loaded_through: dt.date = dt.date(2024, 11, 3),
                  today: dt.date = dt.date(2024, 11, 12), first_date: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    """Resume the daily loader on histories holding the files through ``loaded_through``."""
    _s(spark)
    from headway.plans.catch_up import catch_up, initial_load

    t = Tables(spark, data_dir)
    folder = run_dir(spark, "feed_catch_up")
    before = F.col("feed_date") <= F.lit(loaded_through)
    initial_load(spark, t.feed_trips.where(before), t.feed_stop_times.where(before), folder)
    return catch_up(spark, t.feed_trips, t.feed_stop_times, folder, today, first_date)


def incremental_hourly_refresh(spark: SparkSession, data_dir: str, built_through: dt.date = dt.date(2024, 11, 6),
                               last_day: dt.date = dt.date(2024, 11, 10)) -> DataFrame:
    """Hourly table kept current day by day after a build over the files through ``built_through``."""
    _s(spark)
    from headway.plans.catch_up import initial_load
    from headway.plans.refresh import apply_batch, read_hourly, write_hourly
    from headway.sources.sinks import replace_table

    t = Tables(spark, data_dir)
    folder = run_dir(spark, "incremental_hourly_refresh")
    before = F.col("feed_date") <= F.lit(built_through)
    state = initial_load(spark, t.feed_trips.where(before), t.feed_stop_times.where(before), folder)
    dim = replace_table(build.stops_cleaned_frame(spark, data_dir), f"{folder}/stops_cleaned")
    hourly_path = f"{folder}/hourly_avg_wait_time"
    arrivals = arr.build_route_stop_arrivals(spark.read.parquet(state.stop_history),
                                             spark.read.parquet(state.trip_history), dim)
    write_hourly(waits.hourly_waits(arrivals), hourly_path)
    day = built_through + dt.timedelta(days=1)
    while day <= last_day:
        on_day = F.col("feed_date") == F.lit(day)
        apply_batch(spark, state, dim, hourly_path, t.feed_trips.where(on_day), t.feed_stop_times.where(on_day))
        day += dt.timedelta(days=1)
    return read_hourly(spark, hourly_path)


def route_headway_regularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of consecutive headways per route and platform, and the mean wait they imply."""
    _s(spark)
    return reports.headway_regularity(build.route_stop_arrivals_frame(spark, data_dir))
