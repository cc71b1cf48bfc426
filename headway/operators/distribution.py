"""Exact wait-time distributions pooled over periods, and their quantiles.

A group's wait ranges are pooled over its P periods of length L.  The knots
t0 < ... < tm are the distinct range endpoints; c_i counts ranges with
lo < t_i <= hi.  Then

    pdf_i = c_i / P (pdf_0 = pdf_1)
    cdf_i = sum_{j<=i} c_j (t_j - t_(j-1)) / (P L)   (cdf_0 = 0)

Coverage is found with a sweep line instead of a range join: every range adds
+1 at ``lo`` and -1 at ``hi``, the events are summed per (group, knot) with a
map-side combine, and a running sum over the knots before t gives c(t).  A
group's knots are bounded by the distinct wait lengths in whole seconds, not
by its number of periods, so the per-group window stays small however hot
the group is.  P and L travel with the events as one marker row per period,
which avoids a join on group keys that may be NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.config import DISTRIBUTION_KEYS, QUARTILES, TIME_ZONE, TRIM_HIGH, TRIM_LOW
from headway.functions.labels import hms_label
from headway.functions.timecols import day_type, local_hour


def with_distribution_group(hourly: DataFrame, tz: str = TIME_ZONE) -> DataFrame:
    """Add the local hour and weekday/weekend type of each period's start."""
    return hourly.withColumns({
        "local_hour": local_hour("start_timestamp", tz),
        "day_type": day_type("start_timestamp", tz),
    })


def select_periods(hourly: DataFrame, route_id: str, stop_id: str, hour: int, kind: str = "weekday",
                   tz: str = TIME_ZONE) -> DataFrame:
    """Periods of one route at one platform at one local hour, on weekdays or weekends.

    Apply after the next arrivals are known: slicing earlier would lose the
    next train of a period's last arrival.
    """
    return hourly.where((F.col("route_id") == route_id) & (F.col("stop_id") == stop_id)
                        & (local_hour("start_timestamp", tz) == hour)
                        & (day_type("start_timestamp", tz) == kind))


def observed_periods(hourly: DataFrame, keys: Sequence[str] = DISTRIBUTION_KEYS) -> DataFrame:
    """Periods per group, failing the job when a group mixes period lengths."""
    agg = hourly.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("periods"),
        F.min("period_seconds").alias("_lmin"), F.max("period_seconds").alias("_lmax"))
    # A filter, so that the check runs whichever columns are used.
    one_length = F.when(F.col("_lmin") != F.col("_lmax"), F.raise_error(
        F.lit("a distribution group mixes period lengths")).cast("boolean")).otherwise(F.lit(True))
    return agg.where(one_length).select(*keys, "periods", F.col("_lmin").cast("bigint").alias("period_seconds"))


def range_events(periods: DataFrame, keys: Sequence[str], ranges_col: str = "wait_time_ranges",
                 period_col: str = "period_seconds", weight_col: Column | None = None) -> DataFrame:
    """Sweep events of pooled ranges plus one marker per period.

    Output columns: keys, ``t`` (NULL on markers), ``d`` (+1/-1 coverage change),
    ``p`` (periods) and ``len`` (period length).  A range with lo >= hi covers
    no knot; its endpoints still become knots.
    """
    keys = list(keys)
    weight = weight_col if weight_col is not None else F.lit(1).cast("bigint")
    per_period = periods.select(*keys, F.col(ranges_col).alias("_r"), F.col(period_col).alias("len"),
                                weight.alias("p"))
    marker = per_period.select(*keys, F.lit(None).cast("bigint").alias("t"), F.lit(0).cast("bigint").alias("d"),
                               "p", "len")
    ranges = per_period.select(*keys, F.explode("_r").alias("_x"))
    covering = F.when(F.col("_x.lo") < F.col("_x.hi"), 1).otherwise(0).cast("bigint")
    events = ranges.select(*keys, F.explode(F.array(
        F.struct(F.col("_x.lo").alias("t"), covering.alias("d")),
        F.struct(F.col("_x.hi").alias("t"), (-covering).alias("d")))).alias("_e")).select(
        *keys, F.col("_e.t").alias("t"), F.col("_e.d").alias("d"),
        F.lit(0).cast("bigint").alias("p"), F.lit(None).cast("bigint").alias("len"))
    return marker.unionByName(events)


def distribution_from_events(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Knots with coverage, pdf and cdf per group from ``range_events`` rows.

    Columns: keys, period_seconds, knot_seconds, knot_index, covering, pdf, cdf.
    """
    keys = list(keys)
    per_knot = events.groupBy(*keys, "t").agg(
        F.sum("d").alias("d"), F.sum("p").alias("p"),
        F.min("len").alias("_lmin"), F.max("len").alias("_lmax"))
    whole = Window.partitionBy(*keys)
    ordered = whole.orderBy(F.col("t").asc_nulls_first())
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    step = per_knot.select(
        *keys, "t",
        F.sum("p").over(whole).alias("_periods"),
        F.min("_lmin").over(whole).alias("_lmin"),
        F.max("_lmax").over(whole).alias("_lmax"),
        F.coalesce(F.sum(F.when(F.col("t").isNotNull(), F.col("d"))).over(before), F.lit(0)).alias("covering"),
        (F.col("t") - F.lag("t").over(ordered)).alias("_width"),
    ).where(F.col("t").isNotNull())
    length = F.when(F.col("_lmin") != F.col("_lmax"),
                    F.raise_error(F.lit("a distribution group mixes period lengths"))).otherwise(F.col("_lmin"))
    knots = Window.partitionBy(*keys).orderBy("t")
    area = F.sum(F.coalesce(F.col("covering") * F.col("_width"), F.lit(0))).over(
        knots.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    index = F.row_number().over(knots) - 1
    scale = (F.col("_periods") * F.col("period_seconds")).cast("double")
    density = F.when(index == 0, F.lead("covering").over(knots)).otherwise(F.col("covering"))
    return step.select(
        *keys, length.cast("bigint").alias("period_seconds"), F.col("t").alias("knot_seconds"),
        index.cast("bigint").alias("knot_index"), F.col("covering").cast("bigint").alias("covering"),
        "_periods", area.alias("_area"), density.alias("_density"),
    ).select(
        *keys, "period_seconds", "knot_seconds", "knot_index", "covering",
        (F.col("_density") / F.col("_periods")).alias("pdf"),
        (F.col("_area") / scale).alias("cdf"),
    )


def wait_distribution(periods: DataFrame, keys: Sequence[str] = DISTRIBUTION_KEYS) -> DataFrame:
    """Exact pooled wait distribution of every group of periods at once."""
    return distribution_from_events(range_events(periods, keys), keys)


def critical_points(periods: DataFrame, keys: Sequence[str] = DISTRIBUTION_KEYS) -> DataFrame:
    """The knots of each group: distinct endpoints of its pooled ranges, numbered from 0."""
    return wait_distribution(periods, keys).select(*keys, "knot_seconds", "knot_index")


def range_coverage(periods: DataFrame, keys: Sequence[str] = DISTRIBUTION_KEYS) -> DataFrame:
    """For each knot t, the number of pooled ranges with lo < t <= hi."""
    return wait_distribution(periods, keys).select(*keys, "knot_seconds", "covering")


def wait_quantiles(dist: DataFrame, keys: Sequence[str] = DISTRIBUTION_KEYS,
                   probs: Sequence[float] = QUARTILES) -> DataFrame:
    """Invert each group's CDF at ``probs`` by linear interpolation between knots.

    For p, the segment starts at the last knot with cdf <= p; the result is
    interpolated towards the next knot, or is the last knot when none follows.
    A p equal to a flat stretch therefore returns the stretch's right end.
    Each (group, p) is one aggregate over the knots, combined map-side.
    """
    keys = list(keys)
    knots = Window.partitionBy(*keys).orderBy("knot_seconds")
    seg = dist.select(*keys, "knot_seconds", "cdf",
                      F.lead("knot_seconds").over(knots).alias("_t1"), F.lead("cdf").over(knots).alias("_c1"))
    prob_array = F.array(*[F.lit(float(p)) for p in probs])
    cand = seg.select("*", F.explode(prob_array).alias("p")).where(F.col("cdf") <= F.col("p"))
    best = cand.groupBy(*keys, "p").agg(F.max_by(
        F.struct("knot_seconds", "cdf", "_t1", "_c1"), F.col("knot_seconds")).alias("_s"))
    t0, c0, t1, c1 = (F.col(f"_s.{c}") for c in ("knot_seconds", "cdf", "_t1", "_c1"))
    time = F.when(t1.isNull(), t0.cast("double")).otherwise(
        t0 + (F.col("p") - c0) * (t1 - t0) / (c1 - c0))
    return best.select(*keys, "p", time.alias("time_seconds"))


def quantile_labels(quantiles: DataFrame) -> DataFrame:
    """Quantiles with an H:MM:SS label."""
    return quantiles.withColumn("label", hms_label("time_seconds"))


def trim_distribution(dist: DataFrame, lo: float = TRIM_LOW, hi: float = TRIM_HIGH) -> DataFrame:
    """Knots with lo < cdf < hi; nothing is renormalized."""
    return dist.where((F.col("cdf") > lo) & (F.col("cdf") < hi))


def compare_series(frames: dict[str, DataFrame], label_col: str = "train") -> DataFrame:
    """Tag each frame with its series label and stack them."""
    out = None
    for label, frame in frames.items():
        tagged = frame.select(F.lit(label).alias(label_col), "*")
        out = tagged if out is None else out.unionByName(tagged)
    return out


def slice_distance(dist: DataFrame) -> DataFrame:
    """How far apart the wait distributions of every two routes at a platform lie, by local hour and day type.

    ``largest_gap`` is the greatest difference of the two CDFs (Kolmogorov-Smirnov), ``area_seconds`` the area between
    them (Wasserstein). Each CDF is 0 before its first knot, linear between knots and constant after the last. A slice's
    knots are bounded by the distinct wait lengths in whole seconds.
    """
    place = ["stop_id", "local_hour", "day_type"]
    curves = dist.where("route_id is not null").groupBy(*place, "route_id").agg(
        F.array_sort(F.collect_list(F.struct("knot_seconds", "cdf"))).alias("_curve"))
    first, second = (curves.select(*place, F.col("route_id").alias(f"route_{x}"), F.col("_curve.knot_seconds").alias(f"_t{x}"),
                                   F.col("_curve.cdf").alias(f"_f{x}")) for x in "ab")

    @F.pandas_udf("largest_gap double, area_seconds double")
    def compare(ta: pd.Series, fa: pd.Series, tb: pd.Series, fb: pd.Series) -> pd.DataFrame:
        rows = []
        for a, f, b, g in zip(ta, fa, tb, fb):
            t = np.union1d(a, b)
            gap = np.interp(t, a, f, left=0) - np.interp(t, b, g, left=0)
            size, width = np.abs(gap), np.diff(t)
            # Where the curves cross between two knots, two triangles lie between them instead of one trapezium.
            total = size[:-1] + size[1:]
            crossed = gap[:-1] * gap[1:] < 0
            area = np.where(crossed, (size[:-1] ** 2 + size[1:] ** 2) / np.where(crossed, total, 1), total) * width / 2
            rows.append((size.max(), area.sum()))
        return pd.DataFrame(rows, columns=["largest_gap", "area_seconds"])

    pairs = first.join(second, place).where("route_a < route_b")
    return pairs.withColumn("_", compare("_ta", "_fa", "_tb", "_fb")).select(*place, "route_a", "route_b", "_.*")
