"""Small builders for test inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Start of a test period: 2024-10-29 12:00 UTC, a Tuesday.
S0 = 1730203200


def arrivals_frame(spark: SparkSession, series: dict[tuple, list[int | None]], base: int = S0) -> DataFrame:
    """Arrival rows (route_id, stop_id, trip_uid, arrival_time, names) from offsets in seconds."""
    rows = []
    for (route, stop), offsets in series.items():
        for i, off in enumerate(offsets):
            t = None if off is None else dt.datetime.fromtimestamp(base + off, dt.timezone.utc).replace(tzinfo=None)
            rows.append((route, stop, f"{route}-{stop}-{i:04d}", t, "Name", "Name [x]"))
    schema = ("route_id string, stop_id string, trip_uid string, arrival_time timestamp, stop_name string, "
              "stop_name_full string")
    return spark.createDataFrame(rows, schema)


def periods_frame(spark: SparkSession, groups: dict[str, list[list[tuple[int, int]]]], period: int = 3600):
    """Rows of (g, period_seconds, wait_time_ranges), one per listed period."""
    rows = [(g, period, [{"lo": lo, "hi": hi} for lo, hi in ranges])
            for g, periods in groups.items() for ranges in periods]
    return spark.createDataFrame(rows, "g string, period_seconds bigint, "
                                       "wait_time_ranges array<struct<lo:bigint,hi:bigint>>")


def feed(spark, schema, *rows):
    """Made-up feed rows; columns that are not given are null or zero."""
    zero = {f.name: 0 for f in schema.fields if f.name.startswith("num_") or f.name in ("start_time", "last_observed")}
    return spark.createDataFrame([tuple({**zero, **r}.get(f.name) for f in schema.fields) for r in rows], schema)


def epoch_col(c: str):
    return F.unix_seconds(F.col(c))
