"""Observed arrivals: enrichment, neighbor lookup, gap censoring and periods.

A series is the arrivals of one route at one platform (direction is part of
the platform id, and ``6``/``6X`` are separate series).  Rider waits need the
previous and next arrival of every train in its series, across hour and day
boundaries.

A plain window over the whole series would put a busy platform's full history
into one task.  Instead the lookup runs per (series, hour): the previous
arrival of an hour's first train is the last arrival of the previous non-empty
hour, and the next arrival of its last train is the first arrival of the next
one.  Those two values come from a small per-hour summary, whose per-series
window is bounded by the number of hours rather than trains.  The hourly
aggregation that follows groups by the same (series, hour) columns and reuses
the window's shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.config import MAX_GAP_SECONDS, PERIOD_SECONDS, SERIES_KEYS, TIME_ZONE
from headway.functions.timecols import epoch, instant, local_date, period_start

BUCKET = "_period_start"
SERIES = "_series"
# First bucket of rows without a time: later than every real hour, yet still a valid instant.
NULL_BUCKET = 10 ** 12
# Rows without a time are dealt over so many buckets for each series.
NULL_BUCKETS = 1024

ARRIVAL_COLUMNS = ["route_id", "stop_id", "trip_uid", "trip_id", "direction_id", "start_time", "track",
                   "arrival_time", "departure_time", "last_observed", "marked_past", "stop_name",
                   "stop_name_full"]


def enrich_arrivals(stop_times: DataFrame, trips: DataFrame, dimension: DataFrame) -> DataFrame:
    """Stop-time history joined to its trips and to the stop dimension.

    Unknown trips and platforms drop out (inner joins).  Route, trip id,
    direction and start come from the trip; the four instants and the track from
    the stop-time row; the names from the dimension.  The two histories meet in a
    join on trip_uid; Spark picks each join's strategy from the sizes it finds.
    """
    st = stop_times.select("trip_uid", "stop_id", "track", "arrival_time", "departure_time",
                           "last_observed", "marked_past")
    tr = trips.select("trip_uid", "route_id", "trip_id", "direction_id", "start_time")
    names = dimension.select("stop_id", "stop_name", "stop_name_full")
    return st.join(tr, "trip_uid", "inner").join(names, "stop_id", "inner").select(*ARRIVAL_COLUMNS)


def neighbor_arrivals(df: DataFrame, keys: Sequence[str] = SERIES_KEYS, time_col: str = "arrival_time",
                      tiebreak: Sequence[str] = ("trip_uid",), bucket_seconds: int = PERIOD_SECONDS,
                      prev_col: str = "prev_arrival_time", next_col: str = "next_arrival_time",
                      whole_rows: bool = False) -> DataFrame:
    """Previous and next ``time_col`` of each row within its series, however far away.

    Order within a series is by time ascending with NULL last, then by
    ``tiebreak``; rows with a NULL time come last, dealt over many buckets, and
    the first of them sees the series' last arrival as previous.  One window per (series, hour) gives the neighbors inside the hour and
    marks each hour's first and last rows, and the per-hour summary supplies
    the neighbors across hours.  The result keeps the series struct
    ``_series`` and the hour ``_period_start`` (epoch seconds) with the
    partitioning on them, so an aggregation by (series, hour) needs no new
    shuffle.

    The rows and the summary read the same shuffle if they take the same columns of it.
    Set ``whole_rows`` where all columns of the result are used: the summary takes them all too then.
    """
    keys = list(keys)
    t = epoch(time_col)
    rows = df.withColumns({
        SERIES: F.struct(*[F.col(k) for k in keys]),
        BUCKET: F.coalesce(period_start(t, bucket_seconds), NULL_BUCKET + F.pmod(F.xxhash64(*tiebreak), F.lit(NULL_BUCKETS))),
    }).drop(*keys).repartition(SERIES, BUCKET)
    shuffled = rows.columns
    plain = rows.withColumn("_t", t)
    within = Window.partitionBy(SERIES, BUCKET).orderBy(
        F.col("_t").asc_nulls_last(), *[F.col(c).asc_nulls_last() for c in tiebreak])
    rows = plain.withColumns({
        "_lag": F.lag("_t").over(within),
        "_lead": F.lead("_t").over(within),
        "_first": F.row_number().over(within) == 1,
        "_last": F.lead(F.lit(1)).over(within).isNull(),
    })
    rank = F.struct(*[x for c in tiebreak for x in (F.col(c).isNull(), F.col(c))])
    if whole_rows:  # the last word among rows that are equal so far
        rank = F.struct(rank, F.xxhash64(*shuffled))
    per_bucket = plain.groupBy(SERIES, BUCKET).agg(F.min("_t").alias("_lo"), F.max("_t").alias("_hi"), F.min(rank).alias("_rank"))
    across = Window.partitionBy(SERIES).orderBy(F.least(BUCKET, F.lit(NULL_BUCKET)), "_rank")
    bounds = per_bucket.select(SERIES, BUCKET, F.lag("_hi").over(across).alias("_before"),
                               F.lead("_lo").over(across).alias("_after"))
    out = rows.join(bounds, [SERIES, BUCKET], "left")
    return out.withColumns({
        **{k: F.col(f"{SERIES}.{k}") for k in keys},
        prev_col: instant(F.when(F.col("_first"), F.col("_before")).otherwise(F.col("_lag"))),
        next_col: instant(F.when(F.col("_last"), F.col("_after")).otherwise(F.col("_lead"))),
    }).drop("_t", "_lag", "_lead", "_first", "_last", "_before", "_after")


def censor_long_gaps(df: DataFrame, max_gap: int = MAX_GAP_SECONDS, time_col: str = "arrival_time",
                     prev_col: str = "prev_arrival_time", next_col: str = "next_arrival_time") -> DataFrame:
    """NULL the neighbors that are strictly more than ``max_gap`` seconds away.

    Gaps are elapsed seconds; a gap of exactly ``max_gap`` is kept, and a NULL
    time or neighbor leaves the neighbor as it is.
    """
    t = epoch(time_col)
    return df.withColumns({
        next_col: F.when(epoch(next_col) - t > max_gap, F.lit(None)).otherwise(F.col(next_col)),
        prev_col: F.when(t - epoch(prev_col) > max_gap, F.lit(None)).otherwise(F.col(prev_col)),
    })


def assign_period(df: DataFrame, period: int = PERIOD_SECONDS, tz: str = TIME_ZONE,
                  time_col: str = "arrival_time") -> DataFrame:
    """Start of the half-open period holding each arrival, its local date and length."""
    start = instant(period_start(epoch(time_col), period))
    return df.withColumns({
        "start_timestamp": start,
        "arrival_date": local_date(start, tz),
        "period_seconds": F.lit(period).cast("bigint"),
    })


def build_route_stop_arrivals(stop_times: DataFrame, trips: DataFrame, dimension: DataFrame, whole_rows: bool = False) -> DataFrame:
    """Enriched arrivals with their neighbors (keeps the internal hour bucket).

    The names of a platform are the same in all its rows, so they are added after the rows were shuffled.
    """
    names = ["stop_name", "stop_name_full"]
    found = neighbor_arrivals(enrich_arrivals(stop_times, trips, dimension).drop(*names), whole_rows=whole_rows)
    added = [c for c in found.columns if c not in ARRIVAL_COLUMNS]
    return found.join(dimension.select("stop_id", *names), "stop_id").select(*ARRIVAL_COLUMNS, *added)


def service_gaps(arrivals: DataFrame, max_gap: int = MAX_GAP_SECONDS) -> DataFrame:
    """Gaps of more than ``max_gap`` seconds between consecutive arrivals of a series."""
    gap = epoch("next_arrival_time") - epoch("arrival_time")
    return arrivals.where(F.col("arrival_time").isNotNull() & F.col("next_arrival_time").isNotNull()
                          & (gap > max_gap)).select(
        "route_id", "stop_id", "trip_uid", F.col("arrival_time").alias("gap_start"),
        F.col("next_arrival_time").alias("gap_end"), gap.alias("gap_seconds"))
