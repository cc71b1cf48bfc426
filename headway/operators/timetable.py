"""Observed service against the timetable: punctuality and excess waits.

Planned stop times carry UTC epoch seconds; repeated rows count once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.config import TIME_ZONE
from headway.functions.timecols import epoch, instant, local_date, period_start
from headway.operators.waits import hourly_waits

PERIOD_KEYS = ["route_id", "stop_id", "start_timestamp"]


def planned_hourly_waits(planned: DataFrame, dimension: DataFrame, tz: str = TIME_ZONE) -> DataFrame:
    """The hourly wait table that riders would see if every train kept to the timetable."""
    rows = planned.where(F.col("arrival_time").isNotNull()).distinct()
    names = dimension.select("stop_id", "stop_name", "stop_name_full")
    return hourly_waits(rows.withColumn("arrival_time", instant("arrival_time")).join(names, "stop_id"), tz=tz)


def excess_wait_time(hourly: DataFrame, planned_hourly: DataFrame) -> DataFrame:
    """Observed minus planned mean wait of every series and hour found on either side.

    A side without the hour counts no arrivals and has no mean wait; the excess is NULL unless both have one.
    """
    none = F.lit(None).cast("double")
    observed = hourly.select(*PERIOD_KEYS, "num_arrivals", F.lit(0).cast("bigint").alias("planned_arrivals"),
                             "avg_wait_seconds", none.alias("planned_wait_seconds"))
    planned = planned_hourly.select(*PERIOD_KEYS, F.lit(0).cast("bigint").alias("num_arrivals"),
                                    F.col("num_arrivals").alias("planned_arrivals"), none.alias("avg_wait_seconds"),
                                    F.col("avg_wait_seconds").alias("planned_wait_seconds"))
    # Grouping instead of a full join keeps series with a NULL route together.
    return observed.unionByName(planned).groupBy(*PERIOD_KEYS).agg(
        F.sum("num_arrivals").alias("num_arrivals"), F.sum("planned_arrivals").alias("planned_arrivals"),
        F.max("avg_wait_seconds").alias("avg_wait_seconds"),
        F.max("planned_wait_seconds").alias("planned_wait_seconds"),
    ).withColumn("excess_wait_seconds", F.col("avg_wait_seconds") - F.col("planned_wait_seconds"))


def match_planned(arrivals: DataFrame, planned: DataFrame, tz: str = TIME_ZONE, keep: Sequence[str] = ()) -> DataFrame:
    """Arrivals that have a planned time, as ``route_id, stop_id`` and ``keep`` with ``observed`` and ``planned`` epoch seconds.

    An arrival meets the plan row of its trip id and platform on the local date its trip started.
    """
    plan = planned.where(F.col("arrival_time").isNotNull()).select(
        "trip_id", "stop_id", "start_date", F.col("arrival_time").alias("planned")).distinct()
    observed = arrivals.where(F.col("arrival_time").isNotNull()).select(
        "route_id", *keep, "trip_id", "stop_id", local_date("start_time", tz).alias("start_date"),
        epoch("arrival_time").alias("observed"))
    return observed.join(plan, ["trip_id", "stop_id", "start_date"]).select("route_id", "stop_id", *keep, "observed", "planned")


def schedule_adherence(arrivals: DataFrame, planned: DataFrame, tz: str = TIME_ZONE) -> DataFrame:
    """Minutes late per route and clock hour of the planned arrival. Arrivals without a planned time drop out."""
    late = F.col("observed") - F.col("planned")
    found = match_planned(arrivals, planned, tz).select(
        "route_id", instant(period_start(F.col("planned"))).alias("start_timestamp"), late.alias("_late"))
    minutes = F.col("matched_arrivals") * 60
    return found.groupBy("route_id", "start_timestamp").agg(
        F.count(F.lit(1)).alias("matched_arrivals"),
        F.count_if(F.col("_late") < 0).alias("early_arrivals"),
        F.count_if(F.col("_late") > 0).alias("late_arrivals"),
        F.sum("_late").alias("_sum"), F.sum(F.abs("_late")).alias("_off"),
    ).select("route_id", "start_timestamp", "matched_arrivals", "early_arrivals", "late_arrivals",
             (F.col("_sum") / minutes).alias("mean_minutes_late"), (F.col("_off") / minutes).alias("mean_minutes_off"))


def service_delivered(trips: DataFrame, stop_times: DataFrame, planned: DataFrame, tz: str = TIME_ZONE) -> DataFrame:
    """Planned trips and stops against those that ran, per route and date, and the trains that nobody had planned.

    A planned trip ran if a train has its id and date; its stops were served if any such train has them in its history, with
    or without times. Extra trains count under their own route, NULL included.
    """
    trip = ["service_date", "trip_id"]
    observed = trips.select("trip_uid", "trip_id", "route_id", local_date("start_time", tz).alias("service_date"))
    stops = planned.select(F.col("start_date").alias("service_date"), "trip_id", "route_id", "stop_id").distinct()
    ran = observed.select(*trip).distinct().withColumn("_ran", F.lit(True))
    served = (stop_times.select("trip_uid", "stop_id").join(observed, "trip_uid").select(*trip, "stop_id").distinct()
              .withColumn("_served", F.lit(True)))
    by_trip = (stops.join(served, [*trip, "stop_id"], "left").groupBy(*trip, "route_id")
               .agg(F.count(F.lit(1)).alias("planned_stops"), F.count("_served").alias("served_stops"))
               .join(ran, trip, "left").withColumn("run_trips", F.coalesce("_ran", F.lit(False)).cast("bigint")))
    planned_side = by_trip.select("route_id", "service_date", F.lit(1).alias("planned_trips"), "run_trips", "planned_stops",
                                  "served_stops", F.lit(0).alias("extra_trips"))
    extra = observed.join(stops.select(*trip).distinct(), trip, "left_anti").select(
        "route_id", "service_date", *[F.lit(0).alias(c) for c in ("planned_trips", "run_trips", "planned_stops", "served_stops")],
        F.lit(1).alias("extra_trips"))
    # A train can run a planned trip under another route, which then has a row of its own.
    counts = ["planned_trips", "run_trips", "planned_stops", "served_stops", "extra_trips"]
    met = observed.join(stops.select(*trip).distinct(), trip, "left_semi").select(
        "route_id", "service_date", *[F.lit(0).alias(c) for c in counts])
    return planned_side.unionByName(extra).unionByName(met).groupBy("route_id", "service_date").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in counts]).withColumn(
        "delivered_share", F.try_divide(F.col("served_stops").cast("double"), F.col("planned_stops").cast("double")))
