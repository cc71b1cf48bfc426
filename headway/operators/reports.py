"""Roll-ups of the hourly wait table for monitoring and comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.config import QUARTILES
from headway.operators.distribution import with_distribution_group
from headway.operators.scenarios import offset_average_wait
from headway.functions.timecols import epoch

GROUP = ["route_id", "stop_id", "local_hour", "day_type"]


def hour_of_week_wait_profile(hourly: DataFrame) -> DataFrame:
    """Typical wait per route, platform, local hour and day type over the observed days."""
    return with_distribution_group(hourly).groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("periods"),
        F.count_if(F.col("next_arrival_after_period").isNull()).alias("censored_periods"),
        F.avg("avg_wait_seconds").alias("mean_avg_wait_seconds"),
        F.avg("num_arrivals").alias("mean_arrivals"),
    )


def route_daily_wait_summary(hourly: DataFrame) -> DataFrame:
    """Per route and local date: hours, platforms, arrivals and mean hourly wait."""
    return hourly.groupBy("route_id", "arrival_date").agg(
        F.count(F.lit(1)).alias("periods"),
        F.count_distinct("stop_id").alias("stops"),
        F.sum("num_arrivals").alias("arrivals"),
        F.avg("avg_wait_seconds").alias("mean_avg_wait_seconds"),
    ).withColumn("mean_effective_headway_seconds", F.col("mean_avg_wait_seconds") * 2)


def censored_period_share(hourly: DataFrame) -> DataFrame:
    """Share of each series' hours without a next train within the gap limit."""
    return hourly.groupBy("route_id", "stop_id").agg(
        F.count(F.lit(1)).alias("periods"),
        F.count_if(F.col("next_arrival_after_period").isNull()).alias("censored_periods"),
        F.count_if(F.col("avg_wait_seconds").isNull()).alias("null_average_periods"),
    ).withColumn("censored_share", F.col("censored_periods") / F.col("periods"))


def worst_wait_stops(hourly: DataFrame, top: int = 10) -> DataFrame:
    """Per route, the ``top`` platforms with the longest mean hourly wait.

    The ranking window runs over one row per (route, platform), so a route's
    partition is bounded by its number of platforms.
    """
    per_stop = hourly.where(F.col("avg_wait_seconds").isNotNull()).groupBy("route_id", "stop_id").agg(
        F.avg("avg_wait_seconds").alias("mean_avg_wait_seconds"), F.count(F.lit(1)).alias("periods"))
    order = Window.partitionBy("route_id").orderBy(F.desc("mean_avg_wait_seconds"), F.asc("stop_id"))
    return per_stop.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "route_id", F.col("rank").cast("int").alias("rank"), "stop_id", "mean_avg_wait_seconds", "periods")


def route_hour_effective_frequency(hourly: DataFrame) -> DataFrame:
    """Per route, local hour and day type: mean effective against mean nominal headway."""
    rows = with_distribution_group(hourly).where(F.col("avg_wait_seconds").isNotNull())
    return rows.groupBy("route_id", "local_hour", "day_type").agg(
        F.count(F.lit(1)).alias("periods"),
        F.avg(F.col("avg_wait_seconds") * 2).alias("mean_effective_headway_seconds"),
        F.avg(F.col("period_seconds") / F.col("num_arrivals")).alias("mean_nominal_headway_seconds"),
    ).withColumn("excess_ratio", F.try_divide(F.col("mean_effective_headway_seconds"),
                                              F.col("mean_nominal_headway_seconds")))


def weekday_weekend_wait_gap(quantiles: DataFrame) -> DataFrame:
    """Median wait on weekdays against weekends per route, platform and local hour."""
    med = quantiles.where(F.col("p") == 0.5)
    out = med.groupBy("route_id", "stop_id", "local_hour").agg(
        F.max(F.when(F.col("day_type") == "weekday", F.col("time_seconds"))).alias("weekday_median_seconds"),
        F.max(F.when(F.col("day_type") == "weekend", F.col("time_seconds"))).alias("weekend_median_seconds"),
        F.count_if(F.col("day_type") == "weekday").alias("_wd"),
        F.count_if(F.col("day_type") == "weekend").alias("_we"),
    ).where((F.col("_wd") > 0) & (F.col("_we") > 0))
    return out.select("route_id", "stop_id", "local_hour", "weekday_median_seconds", "weekend_median_seconds",
                      (F.col("weekend_median_seconds") - F.col("weekday_median_seconds")).alias("median_gap_seconds"))


def approx_hourly_wait_quartiles(hourly: DataFrame, probs=QUARTILES, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of the hourly mean wait per series, for screening at scale.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    map-side, so a hot series costs no more memory than a quiet one.  Its rank
    error is at most n / ``accuracy``.
    """
    rows = hourly.where(F.col("avg_wait_seconds").isNotNull())
    agg = rows.groupBy("route_id", "stop_id").agg(
        F.count(F.lit(1)).alias("n_periods"),
        F.percentile_approx("avg_wait_seconds", list(probs), accuracy).alias("_q"))
    probs_col = F.array(*[F.lit(float(p)) for p in probs])
    return agg.select("route_id", "stop_id", "n_periods",
                      F.arrays_zip(probs_col.alias("p"), F.col("_q").alias("v")).alias("_z")).select(
        "route_id", "stop_id", F.explode("_z").alias("_e"), "n_periods").select(
        "route_id", "stop_id", F.col("_e.p").alias("p"), "n_periods", F.col("_e.v").alias("approx_wait_seconds"))


def average_wait_cross_check(hourly: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Hourly mean wait against the offset-based mean on every uncensored period."""
    rows = hourly.where(F.col("next_arrival_after_period").isNotNull())
    start = epoch("start_timestamp")
    offsets = F.concat(F.transform("arrivals_in_period", lambda a: epoch(a) - start),
                       F.array(epoch("next_arrival_after_period") - start))
    other = offset_average_wait(offsets, F.col("period_seconds"))
    out = rows.select("route_id", "stop_id", "start_timestamp", "avg_wait_seconds",
                      other.alias("offsets_avg_seconds"))
    diff = F.abs(F.col("avg_wait_seconds") - F.col("offsets_avg_seconds"))
    scale = F.greatest(F.abs(F.col("avg_wait_seconds")), F.abs(F.col("offsets_avg_seconds")))
    return out.withColumn("agree", diff <= F.lit(tolerance) * scale)


def headway_regularity(arrivals: DataFrame, max_gap: int = 7200) -> DataFrame:
    """How regular each series' headways are, and the wait they imply.

    Headways are the gaps between consecutive arrivals of a route at a platform,
    up to ``max_gap`` seconds (longer gaps are service breaks).  For riders who
    arrive at random, the mean wait is sum(h^2) / (2 sum(h)) = mean(h) (1 + cv^2) / 2,
    so irregular service (a high coefficient of variation) lengthens waits even
    at the same number of trains.  One partial aggregate per series.
    """
    from headway.operators.arrivals import censor_long_gaps

    gap = epoch("next_arrival_time") - epoch("arrival_time")
    rows = censor_long_gaps(arrivals, max_gap).where(
        F.col("arrival_time").isNotNull() & F.col("next_arrival_time").isNotNull()).select(
        "route_id", "stop_id", gap.alias("h"))
    agg = rows.groupBy("route_id", "stop_id").agg(
        F.count(F.lit(1)).alias("headways"),
        F.avg("h").alias("mean_headway_seconds"),
        F.stddev_pop("h").alias("stddev_headway_seconds"),
        F.sum(F.col("h") * F.col("h")).alias("_sq"),
        F.sum("h").alias("_sum"))
    return agg.select(
        "route_id", "stop_id", "headways", "mean_headway_seconds", "stddev_headway_seconds",
        F.try_divide(F.col("stddev_headway_seconds"), F.col("mean_headway_seconds")).alias("headway_cv"),
        F.try_divide(F.col("_sq").cast("double"), (F.col("_sum") * 2).cast("double")).alias("implied_wait_seconds"))
