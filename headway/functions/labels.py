"""Display helpers: route short names and H:MM:SS labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from headway.functions.timecols import col_


def route_short_name(c: str | Column = "route_id") -> Column:
    """Route id less one trailing upper-case X: express ``6X`` is labelled ``6``."""
    return F.regexp_replace(col_(c), "X$", "")


def hms_label(seconds: str | Column) -> Column:
    """Label a duration in seconds as H:MM:SS.

    The value is cut to whole milliseconds toward zero, then rounded to whole
    seconds with halves going to the even second.  Hours are neither padded nor
    wrapped at 24.
    """
    millis = (col_(seconds) * F.lit(1000)).cast("bigint")
    secs = F.floor(F.bround(millis, -3) / 1000).cast("bigint")
    return F.format_string(
        "%d:%02d:%02d",
        F.floor(secs / 3600).cast("bigint"),
        F.floor(F.pmod(secs, F.lit(3600)) / 60).cast("bigint"),
        F.pmod(secs, F.lit(60)),
    )
