"""What riders spend on a trip: waits by home station, rides between platforms and changes of train."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.config import DISTRIBUTION_KEYS, MAX_GAP_SECONDS, PERIOD_SECONDS, TIME_ZONE
from headway.functions.labels import hms_label
from headway.functions.timecols import day_type, epoch, instant, local_hour, period_start
from headway.operators.distribution import wait_distribution, wait_quantiles, with_distribution_group
from headway.operators.reports import hour_of_week_wait_profile


def home_station_waits(hourly: DataFrame) -> DataFrame:
    """Typical waits of every platform, route, day type and local hour, from the hourly wait table."""
    keys = list(DISTRIBUTION_KEYS)
    grouped = with_distribution_group(hourly)
    # Both parts are grouped alike and meet in one more grouping, which keeps NULL routes together.
    groups = grouped.groupBy(*keys).agg(
        F.first("stop_name_full", ignorenulls=True).alias("stop_name_full"), F.count(F.lit(1)).alias("periods"),
        (F.avg("avg_wait_seconds") * 2).alias("effective_headway_seconds"))
    quartiles = wait_quantiles(wait_distribution(grouped, keys), keys).select(*keys, "p", "time_seconds")

    def at(p: float) -> Column:
        return F.max(F.when(F.col("p") == p, F.col("time_seconds")))

    return groups.unionByName(quartiles, allowMissingColumns=True).groupBy(*keys).agg(
        F.max("stop_name_full").alias("stop_name_full"), F.max("periods").alias("periods"),
        F.max("effective_headway_seconds").alias("effective_headway_seconds"),
        at(0.25).alias("wait_p25_seconds"), at(0.5).alias("wait_p50_seconds"), at(0.75).alias("wait_p75_seconds"),
    ).select("stop_id", "stop_name_full", "route_id", "day_type", "local_hour", "periods", "effective_headway_seconds",
             "wait_p25_seconds", "wait_p50_seconds", "wait_p75_seconds",
             hms_label("wait_p50_seconds").alias("wait_p50_label"))


def journey_times(arrivals: DataFrame, hourly: DataFrame, tz: str = TIME_ZONE) -> DataFrame:
    """Mean wait plus mean ride between any two platforms that a trip serves one after the other.

    A trip calls at each platform once, so its list of calls is bounded by the length of the line. Rides are
    summed up where they are made. Hour and day type are those of the arrival at the origin.
    """
    calls = arrivals.where(F.col("arrival_time").isNotNull()).groupBy("trip_uid").agg(
        F.first("route_id").alias("route_id"),
        F.collect_list(F.struct("stop_id", epoch("arrival_time").alias("t"))).alias("_calls"))
    rides = (calls.select("route_id", "_calls", F.explode("_calls").alias("_from"))
             .select("route_id", "_from", F.explode(F.filter("_calls", lambda c: c["t"] > F.col("_from.t"))).alias("_to"))
             .select("route_id", F.col("_from.stop_id").alias("origin_stop_id"),
                     F.col("_to.stop_id").alias("destination_stop_id"),
                     local_hour(instant("_from.t"), tz).alias("local_hour"), day_type(instant("_from.t"), tz).alias("day_type"),
                     (F.col("_to.t") - F.col("_from.t")).alias("_ride")))
    keys = ["route_id", "origin_stop_id", "destination_stop_id", "local_hour", "day_type"]
    means = rides.groupBy(*keys).agg(F.count(F.lit(1)).alias("rides"), F.avg("_ride").alias("mean_ride_seconds"))
    waits = hour_of_week_wait_profile(hourly).select(
        F.col("route_id").alias("_route"), F.col("stop_id").alias("origin_stop_id"), "local_hour", "day_type",
        F.col("mean_avg_wait_seconds").alias("mean_wait_seconds")).alias("w")
    m = means.alias("m")
    same = F.col("m.route_id").eqNullSafe(F.col("w._route"))
    for key in ("origin_stop_id", "local_hour", "day_type"):
        same = same & (F.col(f"m.{key}") == F.col(f"w.{key}"))
    return m.join(waits, same, "left").select(
        *[F.col(f"m.{k}") for k in keys], "rides", "mean_ride_seconds", "mean_wait_seconds",
        (F.col("mean_ride_seconds") + F.col("mean_wait_seconds")).alias("mean_journey_seconds"))


def transfer_waits(arrivals: DataFrame, max_gap: int = MAX_GAP_SECONDS, period: int = PERIOD_SECONDS,
                   tz: str = TIME_ZONE) -> DataFrame:
    """Wait for the next train of every other route at the platform, by routes and local hour of arrival.

    Arrivals are first reduced to one sorted list per platform, route and hour. Such a list meets only the lists
    of the other routes in its own hour and the first arrival of each later hour that ``max_gap`` reaches, so no window
    or join spans a platform's whole history. Connections are found by binary search, so a busy hour costs little more
    than its number of trains.
    """
    t = epoch("arrival_time")
    hours = arrivals.where(F.col("arrival_time").isNotNull() & F.col("route_id").isNotNull()).groupBy(
        "stop_id", "route_id", period_start(t, period).alias("_hour")).agg(F.array_sort(F.collect_list(t)).alias("_times"))
    others = hours.groupBy("stop_id").agg(F.collect_set("route_id").alias("_routes")).where(F.size("_routes") > 1)
    leaving = (hours.join(others, "stop_id").withColumn("to_route_id", F.explode("_routes"))
               .where(F.col("to_route_id") != F.col("route_id"))
               .select("stop_id", F.col("route_id").alias("from_route_id"), "to_route_id", "_hour", "_times"))
    reach = F.array(*[F.lit(i * period) for i in range(-(-max_gap // period) + 1)])
    coming = (hours.select("stop_id", F.col("route_id").alias("to_route_id"), "_times", "_hour", F.explode(reach).alias("_back"))
              .groupBy("stop_id", "to_route_id", (F.col("_hour") - F.col("_back")).alias("_hour"))
              .agg(F.array_sort(F.flatten(F.collect_list(
                  F.when(F.col("_back") == 0, F.col("_times")).otherwise(F.slice("_times", 1, 1))))).alias("_next")))

    @F.pandas_udf("made bigint, total bigint, longest bigint")
    def connections(arriving: pd.Series, departing: pd.Series) -> pd.DataFrame:
        rows = []
        for times, following in zip(arriving, departing):
            if following is None:
                rows.append((0, 0, None))
                continue
            at = np.searchsorted(following, times)
            caught = at < len(following)
            wait = following[at[caught]] - times[caught]
            wait = wait[wait <= max_gap]
            rows.append((len(wait), int(wait.sum()), int(wait.max()) if len(wait) else None))
        return pd.DataFrame(rows, columns=["made", "total", "longest"]).astype("Int64")

    counted = leaving.join(coming, ["stop_id", "to_route_id", "_hour"], "left").select(
        "stop_id", "from_route_id", "to_route_id", local_hour(instant("_hour"), tz).alias("local_hour"),
        F.size("_times").alias("_n"), connections("_times", "_next").alias("_c"))
    return counted.groupBy("stop_id", "from_route_id", "to_route_id", "local_hour").agg(
        F.sum("_n").alias("transfers"), F.sum("_c.made").alias("_made"), F.sum("_c.total").alias("_sum"),
        F.max("_c.longest").alias("longest_wait_seconds"),
    ).select("stop_id", "from_route_id", "to_route_id", "local_hour", "transfers",
             (F.col("transfers") - F.col("_made")).alias("missed"),
             F.try_divide(F.col("_sum").cast("double"), F.col("_made").cast("double")).alias("mean_wait_seconds"),
             "longest_wait_seconds")
