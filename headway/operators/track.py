"""Speeds between neighbouring platforms, measured along the drawn path of the line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.config import TIME_ZONE
from headway.functions.timecols import epoch, instant, local_hour

EARTH_METERS = 6_371_000.0


def great_circle(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Meters between two points given in degrees, on a sphere (haversine formula)."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    half = F.pow(F.sin((p2 - p1) / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2)
    return F.lit(2 * EARTH_METERS) * F.asin(F.least(F.lit(1.0), F.sqrt(half)))


def platform_runs(arrivals: DataFrame) -> DataFrame:
    """``route_id, from_stop_id, to_stop_id, t, seconds``: every run of a trip from one arrival to its next.

    Arrivals of a trip at the same second each start and end runs. A trip's calls are bounded by the length of its line.
    """
    call = F.struct(epoch("arrival_time").alias("t"), "stop_id")
    trips = arrivals.where(F.col("arrival_time").isNotNull() & F.col("route_id").isNotNull()).groupBy("trip_uid").agg(
        F.first("route_id").alias("route_id"), F.collect_list(call).alias("_calls"))
    after = F.array_min(F.transform(F.filter("_calls", lambda c: c["t"] > F.col("_from.t")), lambda c: c["t"]))
    return (trips.select("route_id", "_calls", F.explode("_calls").alias("_from")).withColumn("_next", after)
            .select("route_id", "_from", F.explode(F.filter("_calls", lambda c: c["t"] == F.col("_next"))).alias("_to"))
            .select("route_id", F.col("_from.stop_id").alias("from_stop_id"), F.col("_to.stop_id").alias("to_stop_id"),
                    F.col("_from.t").alias("t"), (F.col("_to.t") - F.col("_from.t")).alias("seconds")))


def path_positions(shapes: DataFrame, stops: DataFrame, served: DataFrame) -> DataFrame:
    """``shape_id, stop_id, at``: how many meters along each path the platforms served on it lie.

    A platform lies at the point of the path that is nearest to it, the first of them if tied. ``served`` lists
    ``shape_id, stop_id``.
    """
    along = Window.partitionBy("shape_id").orderBy("shape_pt_sequence")
    lat, lon = F.col("shape_pt_lat"), F.col("shape_pt_lon")
    step = F.coalesce(great_circle(F.lag(lat).over(along), F.lag(lon).over(along), lat, lon), F.lit(0.0))
    points = shapes.withColumn("_step", step).withColumn("at", F.sum("_step").over(along))
    away = great_circle(F.col("stop_lat"), F.col("stop_lon"), lat, lon)
    return (served.join(stops.select("stop_id", "stop_lat", "stop_lon"), "stop_id").join(points, "shape_id")
            .groupBy("shape_id", "stop_id").agg(F.min_by("at", F.struct(away, "shape_pt_sequence")).alias("at")))


def segment_speeds(arrivals: DataFrame, trips: DataFrame, stop_times: DataFrame, stops: DataFrame, shapes: DataFrame,
                   tz: str = TIME_ZONE) -> DataFrame:
    """Mean run time and speed of each route between successive platforms, by local hour of the first arrival.

    The distance is measured along a path that a scheduled trip of the route takes past both platforms; of several the
    shortest above 0 counts. Runs without such a path drop out. Runs are summed up before they meet the distances.
    """
    runs = platform_runs(arrivals).groupBy("route_id", "from_stop_id", "to_stop_id", local_hour(instant("t"), tz).alias("local_hour")).agg(
        F.count(F.lit(1)).alias("runs"), F.avg("seconds").alias("mean_seconds"))
    # Scheduled trips are reduced to the few different lists of platforms that they serve.
    patterns = (trips.select("trip_id", "route_id", "shape_id").where("shape_id is not null")
                .join(stop_times.select("trip_id", "stop_id"), "trip_id").groupBy("trip_id", "route_id", "shape_id")
                .agg(F.array_sort(F.collect_set("stop_id")).alias("_stops")).select("route_id", "shape_id", "_stops").distinct())
    served = patterns.select("shape_id", F.explode("_stops").alias("stop_id")).distinct()
    places = path_positions(shapes, stops, served)
    pairs = runs.select("route_id", "from_stop_id", "to_stop_id").distinct()
    passed = (pairs.join(patterns, "route_id").where(F.array_contains("_stops", F.col("from_stop_id")) & F.array_contains("_stops", F.col("to_stop_id")))
              .select("route_id", "from_stop_id", "to_stop_id", "shape_id").distinct())
    start = places.select("shape_id", F.col("stop_id").alias("from_stop_id"), F.col("at").alias("_start"))
    end = places.select("shape_id", F.col("stop_id").alias("to_stop_id"), F.col("at").alias("_end"))
    distances = (passed.join(start, ["shape_id", "from_stop_id"]).join(end, ["shape_id", "to_stop_id"])
                 .withColumn("_meters", F.abs(F.col("_end") - F.col("_start"))).where("_meters > 0")
                 .groupBy("route_id", "from_stop_id", "to_stop_id").agg(F.min("_meters").alias("distance_meters")))
    return runs.join(distances, ["route_id", "from_stop_id", "to_stop_id"]).select(
        "route_id", "from_stop_id", "to_stop_id", "local_hour", "runs", "distance_meters", "mean_seconds",
        (F.col("distance_meters") / F.col("mean_seconds") * 3.6).alias("speed_kmh"))
