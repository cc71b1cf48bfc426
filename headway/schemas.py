"""Explicit schemas of the raw feeds, the static schedule and the history tables.

Every read names its schema: inference would turn identifiers such as the
track ``01`` into numbers.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, TS, DBL = T.StringType(), T.LongType(), T.DateType(), T.TimestampType(), T.DoubleType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Raw daily trips file: epochs are bigint seconds, start_time is a local wall clock.
FEED_TRIPS = _struct(
    ("trip_uid", S), ("trip_id", S), ("route_id", S), ("direction_id", L), ("start_time", L),
    ("vehicle_id", S), ("last_observed", L), ("marked_past", L), ("num_updates", L),
    ("num_schedule_changes", L), ("num_schedule_rewrites", L), ("feed_date", D),
)

# Raw daily stop-times file: all four epochs are UTC seconds.
FEED_STOP_TIMES = _struct(
    ("trip_uid", S), ("stop_id", S), ("track", S), ("arrival_time", L), ("departure_time", L),
    ("last_observed", L), ("marked_past", L), ("feed_date", D),
)

TRIP_COLUMNS = [f.name for f in FEED_TRIPS.fields if f.name != "feed_date"]
STOP_TIME_COLUMNS = [f.name for f in FEED_STOP_TIMES.fields if f.name != "feed_date"]
STOP_TIME_EPOCHS = ["arrival_time", "departure_time", "last_observed", "marked_past"]
TRIP_EPOCHS = ["last_observed", "marked_past"]

# Merged trip history: one row per trip_uid.
TRIP_HISTORY = _struct(
    ("trip_uid", S), ("trip_id", S), ("route_id", S), ("direction_id", L), ("start_time", TS),
    ("vehicle_id", S), ("last_observed", TS), ("marked_past", TS), ("num_updates", L),
    ("num_schedule_changes", L), ("num_schedule_rewrites", L),
)

# Merged stop-time history: one row per (trip_uid, stop_id).
STOP_TIME_HISTORY = _struct(
    ("trip_uid", S), ("stop_id", S), ("track", S), ("arrival_time", TS), ("departure_time", TS),
    ("last_observed", TS), ("marked_past", TS),
)

# Static schedule, in the usual transit-feed layout.
GTFS_ROUTES = _struct(
    ("route_id", S), ("agency_id", S), ("route_short_name", S), ("route_long_name", S),
    ("route_desc", S), ("route_type", L), ("route_url", S), ("route_color", S),
    ("route_text_color", S), ("route_sort_order", L),
)
GTFS_STOPS = _struct(
    ("stop_id", S), ("stop_name", S), ("stop_lat", DBL), ("stop_lon", DBL),
    ("location_type", L), ("parent_station", S),
)
GTFS_TRIPS = _struct(
    ("trip_id", S), ("route_id", S), ("service_id", S), ("trip_headsign", S),
    ("direction_id", L), ("shape_id", S),
)
GTFS_STOP_TIMES = _struct(
    ("trip_id", S), ("arrival_time", S), ("departure_time", S), ("stop_id", S), ("stop_sequence", L),
)
GTFS_SHAPES = _struct(
    ("shape_id", S), ("shape_pt_sequence", L), ("shape_pt_lat", DBL), ("shape_pt_lon", DBL),
)

# Timetable of each service day: arrival_time is UTC epoch seconds.
PLANNED_STOP_TIMES = _struct(
    ("start_date", D), ("trip_id", S), ("route_id", S), ("stop_id", S), ("stop_sequence", L), ("arrival_time", L),
)

# What-if arrival patterns: offsets in seconds after the period start.
ARRIVAL_OFFSETS = _struct(
    ("scenario_id", L), ("scenario", S), ("period_seconds", L), ("arrival_offsets", T.ArrayType(L)),
)

TABLES = {
    "feed_trips": FEED_TRIPS,
    "feed_stop_times": FEED_STOP_TIMES,
    "gtfs_routes": GTFS_ROUTES,
    "gtfs_stops": GTFS_STOPS,
    "gtfs_trips": GTFS_TRIPS,
    "gtfs_stop_times": GTFS_STOP_TIMES,
    "gtfs_shapes": GTFS_SHAPES,
    "planned_stop_times": PLANNED_STOP_TIMES,
    "arrival_offsets": ARRIVAL_OFFSETS,
}

WAIT_RANGE = T.StructType([T.StructField("lo", L, True), T.StructField("hi", L, True)])

# Stored hourly wait table (partitioned by arrival_date).
HOURLY_TABLE = _struct(
    ("route_id", S), ("stop_id", S), ("stop_name", S), ("stop_name_full", S), ("arrival_date", D),
    ("start_timestamp", TS), ("period_seconds", L), ("arrivals_in_period", T.ArrayType(TS)),
    ("next_arrival_after_period", TS), ("num_arrivals", L), ("avg_wait_seconds", DBL),
    ("wait_time_ranges", T.ArrayType(WAIT_RANGE)),
)
