"""Waits over many days: dates on which they changed for good, and quartiles from stored daily summaries."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway.config import QUARTILES
from headway.operators.distribution import with_distribution_group
from headway.sources.sinks import read_if_present, replace_table

#: Size of a stored quantile sketch; its ranks are right to about 0.2 %.
SKETCH_SIZE = 2048


def change_points(values: np.ndarray) -> list[int]:
    """Where to split a series so that its stretches vary least, at a price for each split.

    The price is 2 v ln(n), v being half the mean squared step between neighbours, which a lasting change hardly
    raises. Of equally good splittings the one with fewest splits counts, then the earliest.
    """
    n = len(values)
    if n < 2:
        return []
    values = values - values.mean()
    price = np.mean(np.diff(values) ** 2) * np.log(n)
    total, squares = np.r_[0, np.cumsum(values)], np.r_[0, np.cumsum(values ** 2)]
    equal = 1e-9 * (1 + squares[-1])  # differences that rounding can make
    cost, splits = np.zeros(n + 1), [()] * (n + 1)
    for end in range(1, n + 1):
        start = np.arange(end)
        spread = squares[end] - squares[:end] - (total[end] - total[:end]) ** 2 / (end - start)
        costs = cost[:end] + spread + np.where(start > 0, price, 0)
        cost[end] = costs.min()
        ways = [splits[s] + ((s,) if s else ()) for s in np.flatnonzero(costs <= cost[end] + equal).tolist()]
        splits[end] = min(ways, key=lambda way: (len(way), way))
    return list(splits[n])


CHANGES = T.ArrayType(T.StructType([
    T.StructField("change_date", T.DateType()), T.StructField("days_before", T.LongType()), T.StructField("days_after", T.LongType()),
    T.StructField("mean_before_seconds", T.DoubleType()), T.StructField("mean_after_seconds", T.DoubleType())]))


def service_change_dates(hourly: DataFrame) -> DataFrame:
    """Dates on which the mean wait of a route at a platform changed for good, on weekdays or weekends.

    Each date's hours are averaged first, so a series has one value for each date. See :func:`change_points`.
    """
    series = ["route_id", "stop_id", "day_type"]
    days = with_distribution_group(hourly).where("avg_wait_seconds is not null").groupBy(*series, "arrival_date").agg(
        F.avg("avg_wait_seconds").alias("wait"))
    whole = days.groupBy(*series).agg(F.array_sort(F.collect_list(F.struct("arrival_date", "wait"))).alias("_days"))

    @F.pandas_udf(CHANGES)
    def find(dates: pd.Series, waits: pd.Series) -> pd.Series:
        found = []
        for date, wait in zip(dates, waits):
            edges = [0, *change_points(wait), len(wait)]
            found.append([(date[b], b - a, c - b, wait[a:b].mean(), wait[b:c].mean()) for a, b, c in zip(edges, edges[1:], edges[2:])])
        return pd.Series(found)

    return whole.select(*series, F.inline(find("_days.arrival_date", "_days.wait")))


def store_daily_summaries(hourly: DataFrame, path: str) -> DataFrame:
    """Add a quantile sketch of the hourly waits of each route and date that the table at ``path`` lacks.

    Dates that have summaries keep them and aren't read. Returns the stored table ``arrival_date, route_id, sketch``.
    """
    spark = hourly.sparkSession
    stored = read_if_present(spark, path)
    hours = hourly.where("avg_wait_seconds is not null")
    if stored is not None:
        known = [r[0] for r in stored.select("arrival_date").distinct().collect()]
        hours = hours.where(~F.col("arrival_date").isin(known)) if known else hours
    new = hours.groupBy("arrival_date", "route_id").agg(F.kll_sketch_agg_double("avg_wait_seconds", F.lit(SKETCH_SIZE)).alias("sketch"))
    if stored is None:
        return replace_table(new, path, ["arrival_date"])
    # New partitions only; adding a date again is harmless, as a stopped write leaves whole partitions or none.
    new.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("arrival_date").parquet(path)
    return spark.read.parquet(path)


def rolling_quartiles(summaries: DataFrame, days: int = 7, probs: Sequence[float] = QUARTILES) -> DataFrame:
    """Approximate quantiles of each route's waits over the ``days`` dates up to every date, from daily summaries alone.

    Each is one of the waits, and its rank is right to well under 1 %. Dates run from the first summary's to the last's.
    """
    last = F.lit(summaries.agg(F.max("arrival_date")).first()[0]).cast("date")
    spans = summaries.select("route_id", "sketch", F.explode(F.sequence("arrival_date", F.least(F.date_add("arrival_date", days - 1), last)))
                             .alias("span_end"))
    merged = spans.groupBy("route_id", "span_end").agg(F.kll_merge_agg_double("sketch").alias("sketch"))
    quantiles = F.array(*[F.struct(F.lit(float(p)).alias("p"), F.kll_sketch_get_quantile_double("sketch", F.lit(float(p)))
                                   .alias("approx_wait_seconds")) for p in probs])
    return merged.select("route_id", "span_end", F.kll_sketch_get_n_double("sketch").alias("n_hours"), F.inline(quantiles)).select(
        "route_id", "span_end", "p", "n_hours", "approx_wait_seconds")
