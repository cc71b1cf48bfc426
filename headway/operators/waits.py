"""Hourly periods: arrivals, wait ranges and the average rider wait.

For a period [S, T) of length L with arrivals a1 <= ... <= an (a0 = S) and the
next arrival x after it (NULL when none, or when x - an exceeds the gap limit),
a rider arriving at a uniformly random instant waits for the next train.  The
trains split the period into wait ranges: [0, ai - a(i-1)] for each arrival,
and [x - T, x - an] for the riders of the period that x serves.  Over these
ranges the mean wait is

    sum(hi^2 - lo^2) / (2 * sum(hi - lo)),

which divides by L when x is known and by (an - S) when the period is
censored.  Sums are taken over whole seconds as integers and divided once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway.config import MAX_GAP_SECONDS, PERIOD_SECONDS, SERIES_KEYS, TIME_ZONE
from headway.functions.timecols import epoch, instant, local_date, period_start
from headway.operators.arrivals import BUCKET, SERIES
from headway.schemas import WAIT_RANGE

HOURLY_COLUMNS = ["route_id", "stop_id", "stop_name", "stop_name_full", "arrival_date", "start_timestamp",
                  "period_seconds", "arrivals_in_period", "next_arrival_after_period", "num_arrivals",
                  "avg_wait_seconds", "wait_time_ranges"]


def wait_ranges_expr(arrival_epochs: Column, start: Column, period: Column, nxt: Column) -> Column:
    """Wait ranges of one period from its sorted arrival epochs (array<bigint>).

    ``[0, ai - a(i-1)]`` per arrival with a0 = ``start``, then
    ``[x - T, x - an]`` when ``nxt`` (x) is not NULL.
    """
    zero = F.lit(0).cast("bigint")
    per_train = F.transform(arrival_epochs, lambda a, i: F.struct(
        zero.alias("lo"),
        (a - F.when(i == 0, start).otherwise(F.element_at(arrival_epochs, i))).alias("hi")))
    end = start + period
    last = F.element_at(arrival_epochs, -1)
    tail = F.array(F.struct((nxt - end).alias("lo"), (nxt - last).alias("hi")))
    ranges = F.when(nxt.isNotNull(), F.concat(per_train, tail)).otherwise(per_train)
    return ranges.cast(T.ArrayType(WAIT_RANGE))


def average_wait_expr(ranges: Column) -> Column:
    """Mean wait over a list of wait ranges; NULL when they cover no time."""
    num = F.aggregate(ranges, F.lit(0).cast("bigint"), lambda acc, r: acc + r["hi"] * r["hi"] - r["lo"] * r["lo"])
    den = F.aggregate(ranges, F.lit(0).cast("bigint"), lambda acc, r: acc + r["hi"] - r["lo"])
    return F.try_divide(num.cast("double"), (den * 2).cast("double"))


def hourly_waits(arrivals: DataFrame, keys: Sequence[str] = SERIES_KEYS, period: int = PERIOD_SECONDS,
                 max_gap: int = MAX_GAP_SECONDS, tz: str = TIME_ZONE) -> DataFrame:
    """The hourly wait table from enriched arrivals.

    One row per series and period with at least one arrival.  Rows without an
    arrival time are left out before the shuffle.  The next train after a period is
    the first one of the next period that has any, so arrivals are reduced to
    periods before they are put in order.  Each period's arrival list is bounded
    by how many trains one route can run through one platform in one period.
    """
    keys = list(keys)
    t = epoch("arrival_time")
    rows = arrivals.where(F.col("arrival_time").isNotNull()).select(
        F.struct(*keys).alias(SERIES), period_start(t, period).alias(BUCKET), t.alias("_t"), "stop_name", "stop_name_full")
    periods = rows.groupBy(SERIES, BUCKET).agg(
        F.first("stop_name", ignorenulls=True).alias("stop_name"),
        F.first("stop_name_full", ignorenulls=True).alias("stop_name_full"),
        F.array_sort(F.collect_list("_t")).alias("_arrivals"))
    following = F.lead(F.element_at("_arrivals", 1)).over(Window.partitionBy(SERIES).orderBy(BUCKET))
    grouped = periods.withColumn("_following", following).withColumn(
        "_next", F.when(F.col("_following") - F.element_at("_arrivals", -1) <= max_gap, F.col("_following")))
    start = F.col(BUCKET)
    ranges = wait_ranges_expr(F.col("_arrivals"), start, F.lit(period).cast("bigint"), F.col("_next"))
    return grouped.select(
        *[F.col(f"{SERIES}.{k}").alias(k) for k in keys],
        "stop_name",
        "stop_name_full",
        local_date(instant(start), tz).alias("arrival_date"),
        instant(start).alias("start_timestamp"),
        F.lit(period).cast("bigint").alias("period_seconds"),
        F.transform("_arrivals", lambda a: instant(a)).alias("arrivals_in_period"),
        instant("_next").alias("next_arrival_after_period"),
        F.size("_arrivals").cast("bigint").alias("num_arrivals"),
        ranges.alias("wait_time_ranges"),
    ).withColumn("avg_wait_seconds", average_wait_expr(F.col("wait_time_ranges"))).select(*HOURLY_COLUMNS)


def period_arrivals(hourly: DataFrame) -> DataFrame:
    return hourly.select("route_id", "stop_id", "start_timestamp", "stop_name", "stop_name_full",
                         "arrival_date", "arrivals_in_period", "num_arrivals", "next_arrival_after_period")


def wait_time_ranges(hourly: DataFrame) -> DataFrame:
    return hourly.select("route_id", "stop_id", "start_timestamp", "wait_time_ranges",
                         F.size("wait_time_ranges").cast("bigint").alias("num_ranges"))


def average_wait(hourly: DataFrame) -> DataFrame:
    """Mean wait per period, flagged censored when no next train counts."""
    return hourly.select("route_id", "stop_id", "start_timestamp", "avg_wait_seconds",
                         F.col("next_arrival_after_period").isNull().alias("censored"))


def effective_frequency(hourly: DataFrame) -> DataFrame:
    """Effective headway (twice the mean wait) beside the nominal one (period / trains)."""
    eff = F.col("avg_wait_seconds") * 2
    nominal = F.try_divide(F.col("period_seconds").cast("double"), F.col("num_arrivals").cast("double"))
    return hourly.select(
        "route_id", "stop_id", "start_timestamp", "num_arrivals", "avg_wait_seconds",
        eff.alias("effective_headway_seconds"), nominal.alias("nominal_headway_seconds"),
        F.try_divide(eff, nominal).alias("excess_ratio"))
