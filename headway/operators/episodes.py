"""Runs of successive arrivals: bunched trains, delays that pass from train to train, and silent platforms.

A run can cross hours and days, and a busy platform's history is too long for one task. So arrivals are
looked at by hour; what an hour needs to know of those before it is one row, found among the series' hours.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.config import MAX_GAP_SECONDS, PERIOD_SECONDS, SERIES_KEYS, TIME_ZONE, run_dir
from headway.functions.timecols import epoch, instant, period_start
from headway.operators.arrivals import BUCKET, SERIES
from headway.operators.timetable import match_planned
from headway.sources.sinks import replace_table

BUNCHED_SECONDS = 120
LATE_SECONDS = 300


def with_previous(rows: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Add ``previous``: the ``columns`` of the row before in the series of ``keys``, or NULL.

    ``order`` starts with the time in epoch seconds, by which the rows are also put into hours.
    """
    rows = rows.withColumns({SERIES: F.struct(*keys), BUCKET: period_start(F.col(order[0]), PERIOD_SECONDS)})
    hours = rows.groupBy(SERIES, BUCKET).agg(F.max_by(F.struct(*columns), F.struct(*order)).alias("_last"))
    before = hours.select(SERIES, BUCKET, F.lag("_last").over(Window.partitionBy(SERIES).orderBy(BUCKET)).alias("_before"))
    within = Window.partitionBy(SERIES, BUCKET).orderBy(*order)
    return (rows.withColumn("_lag", F.lag(F.struct(*columns)).over(within)).join(before, [SERIES, BUCKET])
            .withColumn("previous", F.coalesce("_lag", "_before")).drop("_lag", "_before"))


def with_first(rows: DataFrame, starts: Column, order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Add ``first``, the ``columns`` of the latest row up to this one that ``starts`` a run, and ``step``, the rows since.

    Takes rows of :func:`with_previous`. Rows before a series' first start have neither.
    """
    within = Window.partitionBy(SERIES, BUCKET).orderBy(*order)
    start = F.when(starts, F.struct(F.col("_n").alias("n"), *columns))
    rows = rows.withColumn("_n", F.row_number().over(within).cast("bigint")).withColumn(
        "_own", F.last(start, ignorenulls=True).over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    hours = rows.groupBy(SERIES, BUCKET).agg(F.count(F.lit(1)).alias("_rows"), F.max("_own").alias("_start"))
    earlier = Window.partitionBy(SERIES).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    passed = hours.withColumn("_passed", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    far = F.when(F.col("_start").isNotNull(), F.struct("_start", (F.col("_passed") + F.col("_start.n")).alias("n")))
    before = passed.select(SERIES, BUCKET, "_passed", F.last(far, ignorenulls=True).over(earlier).alias("_before"))
    return rows.join(before, [SERIES, BUCKET]).withColumns({
        "first": F.coalesce("_own", "_before._start"),
        "step": F.coalesce(F.col("_n") - F.col("_own.n"), F.col("_passed") + F.col("_n") - F.col("_before.n")),
    }).drop("_n", "_own", "_passed", "_before")


def bunching_episodes(arrivals: DataFrame, bunched: int = BUNCHED_SECONDS, max_gap: int = MAX_GAP_SECONDS) -> DataFrame:
    """Stretches of two or more trains of a route at a platform, each at most ``bunched`` seconds after the one before.

    ``wait_before_seconds`` is the wait for the first of them; NULL if nothing came in the ``max_gap`` seconds before.
    """
    rows = arrivals.where("arrival_time is not null").select(*SERIES_KEYS, "trip_uid", epoch("arrival_time").alias("t"))
    order = ["t", "trip_uid"]
    rows = with_previous(rows, SERIES_KEYS, order, ["t"])
    gap = F.col("t") - F.col("previous.t")
    rows = rows.withColumn("gap", F.when(gap <= max_gap, gap))
    runs = with_first(rows, F.coalesce(gap > bunched, F.lit(True)), order, ["t", "gap", "trip_uid"])
    return runs.groupBy(SERIES, "first").agg(F.max("t").alias("_last"), F.count(F.lit(1)).alias("trains")).where("trains > 1").select(
        *[F.col(f"{SERIES}.{k}").alias(k) for k in SERIES_KEYS], instant("first.t").alias("first_arrival"),
        instant("_last").alias("last_arrival"), "trains", F.col("first.gap").alias("wait_before_seconds"))


def delay_propagation(arrivals: DataFrame, planned: DataFrame, late: int = LATE_SECONDS, max_gap: int = MAX_GAP_SECONDS,
                      tz: str = TIME_ZONE) -> DataFrame:
    """How many late trains follow a late one, and what share of its delay each has, by route and place in the row.

    Trains are compared with the timetable (:func:`headway.operators.timetable.match_planned`) and follow each other at a
    platform. A late train within ``max_gap`` seconds of a late one continues its delay; any other late train starts one.
    The compared trains are stored first, as they are read several times.
    """
    rows = match_planned(arrivals.where("route_id is not null"), planned, tz, ["trip_uid"]).select(
        *SERIES_KEYS, "trip_uid", F.col("observed").alias("t"), (F.col("observed") - F.col("planned")).alias("late"))
    rows = replace_table(rows, f"{run_dir(rows.sparkSession, 'delay_propagation')}/compared")
    order = ["t", "trip_uid"]
    rows = with_previous(rows, SERIES_KEYS, order, ["t", "late"])
    goes_on = (F.col("previous.late") >= late) & (F.col("t") - F.col("previous.t") <= max_gap)
    starts = (F.col("late") >= late) & ~F.coalesce(goes_on, F.lit(False))
    return with_first(rows, starts, order, ["late"]).where(F.col("late") >= late).groupBy("route_id", "step").agg(
        F.count(F.lit(1)).alias("delays"), (F.avg("late") / 60).alias("mean_minutes_late"),
        F.avg(F.col("late") / F.col("first.late")).alias("mean_share_left"))


def platform_silences(arrivals: DataFrame, longest: int = MAX_GAP_SECONDS) -> DataFrame:
    """Times of more than ``longest`` seconds in which no train of any route came to a platform.

    ``alert_time`` is when the silence had lasted that long. A silence that still lasts at the latest arrival of any platform
    has no ``next_arrival`` and no length yet.
    """
    rows = arrivals.where("arrival_time is not null").select("stop_id", epoch("arrival_time").alias("t")).distinct()
    before = with_previous(rows, ["stop_id"], ["t"], ["t"]).where(F.col("t") - F.col("previous.t") > longest).select(
        "stop_id", F.col("previous.t").alias("_last"), F.col("t").alias("_next"))
    latest = rows.groupBy("stop_id").agg(F.max("t").alias("_last"))
    now = latest.agg(F.max("_last").alias("_now"))
    lasting = latest.join(F.broadcast(now), F.col("_now") - F.col("_last") > longest).select(
        "stop_id", "_last", F.lit(None).cast("bigint").alias("_next"))
    return before.unionByName(lasting).select(
        "stop_id", instant("_last").alias("last_arrival"), instant(F.col("_last") + longest).alias("alert_time"),
        instant("_next").alias("next_arrival"), (F.col("_next") - F.col("_last")).alias("silent_seconds"))
