"""What-if arrival patterns: offsets from a period start, one pattern per row.

Each pattern is self-contained, so the per-pattern measures are array
expressions evaluated row by row with no shuffle.  Only the distribution,
which pools a pattern's ranges into knots, goes through the shared sweep-line
operator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway.operators.distribution import distribution_from_events, range_events, wait_quantiles
from headway.schemas import WAIT_RANGE


def _zero() -> Column:
    return F.lit(0).cast("bigint")


def sorted_offsets(c: str | Column = "arrival_offsets") -> Column:
    """Offsets in ascending order, ties kept; NULL becomes an empty array."""
    col = F.col(c) if isinstance(c, str) else c
    return F.array_sort(F.coalesce(col, F.array().cast("array<bigint>")))


def _previous(offsets: Column) -> Column:
    """The offset before each one, a0 = 0.

    Paired with the offsets through ``zip_with``: a lambda that looks into ``offsets`` itself would work out the whole
    array again for every element.
    """
    return F.slice(F.concat(F.array(_zero()), offsets), F.lit(1), F.size(offsets))


def offset_wait_ranges(offsets: Column, period: Column) -> Column:
    """``[max(0, ai - L), ai - a(i-1)]`` per offset, a0 = 0, in order."""
    return F.zip_with(offsets, _previous(offsets), lambda a, before: F.struct(
        F.greatest(_zero(), a - period).alias("lo"), (a - before).alias("hi"),
    )).cast(T.ArrayType(WAIT_RANGE))


def offset_average_wait(offsets: Column, period: Column) -> Column:
    """Mean wait dividing by the full period: [sum (ai - a(i-1))^2 - max(0, an - L)^2] / 2L.

    NULL for an empty pattern.
    """
    gaps = F.aggregate(F.zip_with(offsets, _previous(offsets), lambda a, before: a - before),
                       _zero(), lambda acc, g: acc + g * g)
    over = F.greatest(_zero(), F.element_at(offsets, -1) - period)
    value = (gaps - over * over).cast("double") / (period * 2).cast("double")
    return F.when(F.size(offsets) > 0, value)


def wait_curve_vertices(offsets: Column, period: Column) -> Column:
    """Sorted vertices of the sawtooth wait curve, as array<struct<time, wait, in_period>>.

    Per offset a peak (a(i-1), ai - a(i-1)) and a trough (ai, 0); when the last
    offset passes the period end L, the vertex (L, an - L) appears once inside
    and once after the period.  Sorted by time, wait, then inside first.
    """
    def vertex(time: Column, wait: Column) -> Column:
        return F.struct(time.alias("time"), wait.alias("wait"), (time > period).alias("_after"))

    peaks = F.zip_with(offsets, _previous(offsets), lambda a, before: vertex(before, a - before))
    troughs = F.transform(offsets, lambda a, i: vertex(a, _zero()))
    last = F.element_at(offsets, -1)
    boundary = F.when(
        (F.size(offsets) > 0) & (last > period),
        F.array(F.struct(period.alias("time"), (last - period).alias("wait"), F.lit(False).alias("_after")),
                F.struct(period.alias("time"), (last - period).alias("wait"), F.lit(True).alias("_after"))),
    ).otherwise(F.array().cast("array<struct<time:bigint,wait:bigint,_after:boolean>>"))
    return F.array_sort(F.concat(peaks, troughs, boundary))


def explode_vertices(df: DataFrame, keys: list[str], vertices: Column) -> DataFrame:
    """One row per vertex, numbered from 0 in sorted order."""
    return df.select(*keys, F.posexplode(vertices).alias("vertex", "_v")).select(
        *keys, F.col("vertex").cast("bigint").alias("vertex"),
        F.col("_v.time").cast("bigint").alias("time_seconds"),
        F.col("_v.wait").cast("bigint").alias("wait_seconds"),
        (~F.col("_v._after")).alias("in_period"))


def scenario_average_wait(scenarios: DataFrame) -> DataFrame:
    offsets = sorted_offsets()
    return scenarios.select("scenario_id", "scenario", "period_seconds",
                            offset_average_wait(offsets, F.col("period_seconds")).alias("avg_wait_seconds"))


def scenario_wait_ranges(scenarios: DataFrame) -> DataFrame:
    return scenarios.select("scenario_id", "period_seconds",
                            offset_wait_ranges(sorted_offsets(), F.col("period_seconds")).alias("wait_time_ranges"))


def scenario_wait_distribution(scenarios: DataFrame) -> DataFrame:
    """Distribution of each pattern as one period of its own length (P = 1)."""
    ranges = scenario_wait_ranges(scenarios)
    events = range_events(ranges, ["scenario_id"])
    return distribution_from_events(events, ["scenario_id"])


def scenario_wait_curve(scenarios: DataFrame) -> DataFrame:
    vertices = wait_curve_vertices(sorted_offsets(), F.col("period_seconds"))
    return explode_vertices(scenarios, ["scenario_id"], vertices)


def scenario_wait_summary(scenarios: DataFrame) -> DataFrame:
    """Trains in the period, mean wait, effective and nominal headway and median wait."""
    offsets = sorted_offsets()
    period = F.col("period_seconds")
    trains = F.size(F.filter(offsets, lambda a: (a >= 0) & (a < period))).cast("bigint")
    avg = offset_average_wait(offsets, period)
    base = scenarios.select(
        "scenario_id", "scenario",
        F.when(F.size(offsets) > 0, trains).alias("trains_in_period"),
        avg.alias("avg_wait_seconds"),
        (avg * 2).alias("effective_headway_seconds"),
        F.when(F.size(offsets) > 0, F.try_divide(period.cast("double"), trains.cast("double")))
        .alias("nominal_headway_seconds"),
    )
    medians = wait_quantiles(scenario_wait_distribution(scenarios), ["scenario_id"], [0.5]).select(
        "scenario_id", F.col("time_seconds").alias("median_wait_seconds"))
    return base.join(medians, "scenario_id", "left")
