"""Column expressions for instants, wall clocks and periods.

All arithmetic is done on whole epoch seconds: subtracting instants through the
session's wall clock goes wrong across clock changes, and microsecond squares
of two-hour gaps overflow a long.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.config import PERIOD_SECONDS, TIME_ZONE


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch(c: str | Column) -> Column:
    """Whole epoch seconds of an instant column."""
    return F.unix_seconds(col_(c))


def instant(c: str | Column) -> Column:
    """Instant named by epoch seconds."""
    return F.timestamp_seconds(col_(c))


def decode_epochs(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Replace bigint epoch-second columns by the UTC instants they name."""
    return df.withColumns({c: instant(c) for c in cols})


def localize_wall_clock(c: str | Column, tz: str = TIME_ZONE, dst_shift: int = 3600) -> Column:
    """Instant at which clocks in ``tz`` showed the wall time that ``c`` encodes.

    ``c`` holds a local wall clock written as if it were UTC epoch seconds.  A
    skipped spring-forward wall time is read at the standard offset, and a wall
    time that occurs twice in autumn takes the later instant: the conversion
    yields the earlier one, so the later one is used whenever it maps back to
    the same wall clock.  Returns epoch seconds (bigint).
    """
    wall = instant(c)
    first = epoch(F.to_utc_timestamp(wall, tz))
    later = first + F.lit(dst_shift)
    later_wall = epoch(F.from_utc_timestamp(instant(later), tz))
    return F.when(later_wall == col_(c), later).otherwise(first)


def period_start(epoch_col: Column, period: int = PERIOD_SECONDS) -> Column:
    """Start (epoch seconds) of the half-open tumbling period holding ``epoch_col``."""
    return epoch_col - F.pmod(epoch_col, F.lit(period))


def local_date(ts: str | Column, tz: str = TIME_ZONE) -> Column:
    """Calendar date in ``tz`` of an instant."""
    return F.to_date(F.from_utc_timestamp(col_(ts), tz))


def local_hour(ts: str | Column, tz: str = TIME_ZONE) -> Column:
    """Hour of day (0-23) in ``tz`` of an instant."""
    return F.hour(F.from_utc_timestamp(col_(ts), tz))


def day_type(ts: str | Column, tz: str = TIME_ZONE) -> Column:
    """'weekend' for Saturday and Sunday in ``tz``, else 'weekday'."""
    dow = F.dayofweek(F.from_utc_timestamp(col_(ts), tz))
    return F.when(dow.isin(1, 7), F.lit("weekend")).otherwise(F.lit("weekday"))
