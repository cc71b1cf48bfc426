"""Journeys over the whole network: how soon a rider gets from any station to any other, changing trains."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.config import PERIOD_SECONDS, TIME_ZONE
from headway.functions.timecols import epoch, instant, local_date, localize_wall_clock
from headway.sources.sinks import materialize

SET_OUT = 8 * 3600
DAY = 86400


def _local_second(date: Column, second: int, tz: str) -> Column:
    """Epoch seconds at which clocks in ``tz`` show ``second`` seconds after midnight of ``date``."""
    return localize_wall_clock(F.unix_date(date).cast("bigint") * DAY + second, tz)


def day_rides(arrivals: DataFrame, stops: DataFrame, set_out: int = SET_OUT, tz: str = TIME_ZONE) -> DataFrame:
    """Direct rides between stations on each local date, from ``set_out`` seconds after midnight on.

    A trip is boarded at a platform's departure (or else arrival) and left at any strictly later arrival of the same
    date. Its calls are bounded by the length of the line.

    One row for each date, pair of stations and hour after setting out: the rides of that hour as ``board``, in order, and
    ``arrive``, and ``later``, the earliest arrival of the pair's rides in later hours. Rides that leave no later than
    another and don't arrive before it are left out. So the first ride that a rider can board is also the best.
    """
    station = stops.select("stop_id", F.coalesce("parent_station", "stop_id").alias("_station"))
    call = F.struct(F.coalesce("_station", "stop_id").alias("station"), epoch("arrival_time").alias("arrive"),
                    epoch(F.coalesce("departure_time", "arrival_time")).alias("board"))
    trips = arrivals.join(station, "stop_id", "left").groupBy("trip_uid").agg(F.collect_list(call).alias("_calls"))
    boarded = trips.select("_calls", F.explode("_calls").alias("_from")).where("_from.board is not null").withColumn(
        "journey_date", local_date(instant("_from.board"), tz)).withColumns({
            "_start": _local_second(F.col("journey_date"), set_out, tz), "_end": _local_second(F.date_add("journey_date", 1), 0, tz)})
    left = F.filter("_calls", lambda c: (c["arrive"] > F.col("_from.board")) & (c["arrive"] < F.col("_end"))
                    & (c["station"] != F.col("_from.station")))
    rides = boarded.where("_from.board >= _start").select(
        "journey_date", F.col("_from.station").alias("station"), F.col("_from.board").alias("board"),
        F.floor((F.col("_from.board") - F.col("_start")) / PERIOD_SECONDS).cast("int").alias("hour"), F.explode(left).alias("_to"))
    hours = rides.groupBy("journey_date", "station", F.col("_to.station").alias("destination"), "hour").agg(
        F.collect_list("board").alias("_board"), F.collect_list("_to.arrive").alias("_arrive"), F.min("_to.arrive").alias("best"))

    @F.pandas_udf("board array<bigint>, arrive array<bigint>")
    def worth_taking(boards: pd.Series, arrives: pd.Series) -> pd.DataFrame:
        rows = []
        for board, arrive in zip(boards, arrives):
            order = np.lexsort((-arrive, board))
            board, arrive = board[order], arrive[order]
            # The earliest arrival of the rides after each one.
            after = np.append(np.minimum.accumulate(arrive[::-1])[::-1][1:], np.iinfo(np.int64).max)
            rows.append((board[arrive < after], arrive[arrive < after]))
        return pd.DataFrame(rows, columns=["board", "arrive"])

    hours = hours.select("journey_date", "station", "destination", "hour", worth_taking("_board", "_arrive").alias("rides"), "best")
    days = hours.groupBy("journey_date", "station", "destination").agg(
        F.collect_list(F.struct("hour", "rides", "best")).alias("_hours"), F.max("hour").alias("_last"))
    each = days.withColumn("hour", F.explode(F.sequence(F.lit(0), "_last")))
    return each.select(
        "journey_date", "station", "destination", "hour",
        F.get(F.filter("_hours", lambda h: h["hour"] == F.col("hour")), F.lit(0))["rides"].alias("_rides"),
        F.array_min(F.transform(F.filter("_hours", lambda h: h["hour"] > F.col("hour")), lambda h: h["best"])).alias("later")).select(
            "journey_date", "station", "destination", "hour", "_rides.*", "later")


def earliest_arrivals(arrivals: DataFrame, stops: DataFrame, set_out: int = SET_OUT, tz: str = TIME_ZONE) -> DataFrame:
    """Earliest arrival from every station at every other on each local date, for riders who set out at ``set_out``.

    Riders wait as long as needed and change platforms within a station in no time. ``trains`` is the fewest trains
    that reach the station at its earliest arrival.

    Round n finds what n trains can reach: riders at stations that round n - 1 reached sooner than before take one more
    train from there. The search ends with the first round that reaches nothing sooner. A round costs one binary search for
    each station reached and destination from it, whatever the number of trains: riders who wait at a station in the same
    hour look through its rides together. It is stored, so a lost executor repeats one round.
    """
    @F.pandas_udf("array<bigint>")
    def caught(times: pd.Series, boards: pd.Series, arrives: pd.Series, laters: pd.Series) -> pd.Series:
        never = np.iinfo(np.int64).max
        rows = []
        for t, board, arrive, later in zip(times, boards, arrives, laters):
            later = never if pd.isna(later) else int(later)
            if board is None:
                found = np.full(len(t), later)
            else:
                found = np.minimum(np.append(arrive, never)[np.searchsorted(board, t)], later)
            rows.append([None if x == never else int(x) for x in found])
        return pd.Series(rows)

    rides = materialize(day_rides(arrivals, stops, set_out, tz).repartition("journey_date", "station", "hour"))
    key = ["journey_date", "origin_station", "station"]
    start = _local_second(F.col("journey_date"), set_out, tz)
    reached = rides.select("journey_date", "station").distinct().select(
        "journey_date", F.col("station").alias("origin_station"), "station", start.alias("t"), F.lit(0).alias("trains"))
    trains = 0
    while True:
        waiting = reached.where(F.col("trains") == trains).withColumn(
            "hour", F.floor((F.col("t") - start) / PERIOD_SECONDS).cast("int"))
        trains += 1
        place = ["journey_date", "station", "hour"]
        together = waiting.groupBy(*place).agg(F.collect_list(F.struct("origin_station", "t")).alias("_riders"))
        arrived = together.join(rides, place).select(
            "journey_date", F.col("destination").alias("station"),
            F.explode(F.arrays_zip(F.col("_riders.origin_station").alias("origin_station"),
                                   caught("_riders.t", "board", "arrive", "later").alias("t"))).alias("_")).select(
            "journey_date", "_.origin_station", "station", "_.t", F.lit(trains).alias("trains")).where("t is not null")
        # Of equal arrivals the one with fewer trains stays.
        reached = materialize(reached.unionByName(arrived).groupBy(*key).agg(F.min(F.struct("t", "trains")).alias("_best"))
                              .select(*key, "_best.*"))
        if reached.where(F.col("trains") == trains).isEmpty():
            break
    return reached.where("station <> origin_station").select(
        "journey_date", "origin_station", F.col("station").alias("destination_station"), instant("t").alias("arrival_time"),
        (F.col("t") - start).alias("journey_seconds"), F.col("trains").cast("bigint").alias("trains"))
