"""Observed trains against the timetable where the two don't meet by id, and arrivals that the feed lacks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway.config import TIME_ZONE
from headway.functions.timecols import epoch, instant, local_date

#: Seconds that it costs to leave a train or a planned trip without a partner.
ALONE = 3600

COUPLES = "trip_uid string, planned_trip_id string, seconds_late bigint, cost bigint"


def couple_in_order(trains: np.ndarray, plans: np.ndarray, alone: int = ALONE) -> tuple[int, np.ndarray]:
    """The cheapest way to couple two ascending lists of start times without crossings.

    A couple costs the seconds between its starts, anything left over ``alone``. Returns the cost and, for each train, the
    place of its plan or -1.
    """
    n, m = len(trains), len(plans)
    skip = alone * np.arange(m + 1)
    cost = np.empty((n + 1, m + 1), np.int64)
    cost[0] = skip
    for i, start in enumerate(trains):
        best = cost[i] + alone
        best[1:] = np.minimum(best[1:], cost[i, :-1] + np.abs(plans - start))
        # Plans may be left over after any of these.
        cost[i + 1] = np.minimum.accumulate(best - skip) + skip
    plan = np.full(n, -1)
    i, j = n, m
    while i and j:
        if cost[i, j] == cost[i - 1, j - 1] + abs(plans[j - 1] - trains[i - 1]):
            i, j = i - 1, j - 1
            plan[i] = j
        elif cost[i, j] == cost[i - 1, j] + alone:
            i -= 1
        else:
            j -= 1
    return int(cost[n, m]), plan


def _direction(trip_id: str = "trip_id") -> Column:
    """The letter after the first two dots of a trip id, or NULL."""
    return F.nullif(F.regexp_extract(trip_id, r"\.\.(.)", 1), F.lit(""))


def align_unmatched_trips(trips: DataFrame, planned: DataFrame, tz: str = TIME_ZONE) -> DataFrame:
    """The likely planned trip of every observed train whose trip id the timetable of its date lacks.

    Trains and the planned trips that no train names are put in order by their starts, for each date, route and direction,
    and coupled in that order at the least cost (:func:`couple_in_order`). ``group_cost`` is that cost. Planned trips
    without any time can't be taken. A train without a route or direction stays alone and has no cost.

    A pair further apart than two lone trips cost is never coupled, so each group is cut wherever its starts leave such a
    gap, and the parts are coupled one by one.
    """
    observed = trips.select("trip_uid", "trip_id", "route_id", local_date("start_time", tz).alias("start_date"),
                            epoch("start_time").alias("_start"))
    ids = ["start_date", "trip_id"]
    trains = observed.join(planned.select(*ids).distinct(), ids, "left_anti").withColumn("_direction", _direction())
    plans = (planned.groupBy(*ids, "route_id").agg(F.min("arrival_time").alias("_start")).where("_start is not null")
             .join(observed.select(*ids).distinct(), ids, "left_anti").withColumn("_direction", _direction()))
    group = ["start_date", "route_id", "_direction"]
    known = F.col("route_id").isNotNull() & F.col("_direction").isNotNull() & F.col("start_date").isNotNull()
    both = trains.where(known).select(*group, "trip_uid", F.lit(None).cast("string").alias("planned"), "_start").unionByName(
        plans.where(known).select(*group, F.lit(None).cast("string").alias("trip_uid"), F.col("trip_id").alias("planned"), "_start"))

    def couple(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["_start", "trip_uid", "planned"])
        part = (rows["_start"].diff() > 2 * ALONE).cumsum()
        total, found = 0, []
        for _, near in rows.groupby(part):
            mine, theirs = near[near["planned"].isna()], near[near["planned"].notna()]
            cost, plan = couple_in_order(mine["_start"].to_numpy(), theirs["_start"].to_numpy())
            total += cost
            taken = theirs.iloc[plan[plan >= 0]]
            name, late = np.full(len(mine), None, object), np.full(len(mine), None, object)
            name[plan >= 0] = taken["planned"]
            late[plan >= 0] = mine["_start"].to_numpy()[plan >= 0] - taken["_start"].to_numpy()
            found.append(pd.DataFrame({"trip_uid": mine["trip_uid"], "planned_trip_id": name, "seconds_late": late}))
        return pd.concat(found).assign(cost=total)

    couples = both.groupBy(*group).applyInPandas(couple, COUPLES)
    return trains.join(couples, "trip_uid", "left").select(
        "trip_uid", "route_id", "start_date", "planned_trip_id", "seconds_late", F.col("cost").alias("group_cost"))


def rising_fit(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The never-decreasing function of ``x`` with the least squared distance from ``y``: its distinct x and values.

    Neighbours whose means fall are pooled until none do. Equal x share one value.
    """
    x, where = np.unique(x, return_inverse=True)
    weight = np.bincount(where)
    pools: list[list[float]] = []  # sum, weight and number of x of each pool
    for total, n in zip(np.bincount(where, y), weight):
        pools.append([total, n, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            total, n, width = pools.pop()
            pools[-1] = [pools[-1][0] + total, pools[-1][1] + n, pools[-1][2] + width]
    return x, np.repeat([total / n for total, n, _ in pools], [width for *_, width in pools])


def estimate_missing_arrivals(stop_times: DataFrame, trips: DataFrame, planned: DataFrame, tz: str = TIME_ZONE) -> DataFrame:
    """An estimate for every stop without an arrival time, from the timetable and the train's other arrivals.

    A train's arrivals give a curve over planned times that never runs backwards (:func:`rising_fit`), linear between
    them; before the first and after the last the train keeps its lead or lag. The estimate is the curve's value, or the
    departure if that is earlier or there is no value. Estimates are epoch seconds with fractions.
    """
    plan = planned.where("arrival_time is not null").select(
        "start_date", "trip_id", "stop_id", F.col("arrival_time").alias("_planned")).distinct()
    trip = trips.select("trip_uid", "trip_id", local_date("start_time", tz).alias("start_date"))
    # Only trips with a gap are looked up in the timetable; a trip's calls are bounded by the length of its line.
    call = F.struct("stop_id", epoch("arrival_time").alias("t"), epoch("departure_time").alias("left"))
    gaps = (stop_times.groupBy("trip_uid").agg(F.collect_list(call).alias("_calls"))
            .where(F.exists("_calls", lambda c: c["t"].isNull())))
    calls = gaps.join(trip, "trip_uid", "left").select("trip_uid", "trip_id", "start_date", F.inline("_calls"))
    rows = calls.join(plan, ["start_date", "trip_id", "stop_id"], "left").groupBy("trip_uid").agg(
        F.collect_list(F.struct("stop_id", "t", "left", "_planned")).alias("_calls"))
    known = F.filter("_calls", lambda c: c["t"].isNotNull() & c["_planned"].isNotNull())
    missing = F.filter("_calls", lambda c: c["t"].isNull())

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def read_curve(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for planned_at, arrived, asked in batches:
            out = []
            for x, y, at in zip(planned_at, arrived, asked):
                if not len(x):
                    out.append([None] * len(at))
                    continue
                # Counted from the first planned time, so that fractions of seconds stay exact.
                x, y, at, zero = x - x[0], y - x[0], np.array(at, float) - x[0], x[0]
                knots, fit = rising_fit(x, y)
                value = np.interp(at, knots, fit)
                value = np.where(at < knots[0], at - knots[0] + fit[0], np.where(at > knots[-1], at - knots[-1] + fit[-1], value))
                out.append([None if np.isnan(a) else v for a, v in zip(at, value + zero)])
            yield pd.Series(out)

    curve = rows.select("trip_uid", missing.alias("_missing"), read_curve(
        F.transform(known, lambda c: c["_planned"]), F.transform(known, lambda c: c["t"]),
        F.transform(missing, lambda c: c["_planned"])).alias("_value"))
    each = curve.select("trip_uid", F.explode(F.arrays_zip("_missing", "_value")).alias("_"))
    return each.select("trip_uid", "_._missing.stop_id", instant("_._missing._planned").alias("planned_arrival"),
                       F.least("_._value", F.col("_._missing.left").cast("double")).alias("estimated_epoch"))
