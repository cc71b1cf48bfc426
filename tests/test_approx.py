"""Approximate quartiles stay within the promised rank error of the exact ones."""

from __future__ import annotations

import math

from headway import queries
from headway.plans import build


def test_rank_error_bound(spark, sf001):
    approx = queries.approx_hourly_wait_quartiles(spark, sf001).collect()
    values = {}
    for r in build.hourly_frame(spark, sf001).where("avg_wait_seconds IS NOT NULL").select(
            "route_id", "stop_id", "avg_wait_seconds").collect():
        values.setdefault((r["route_id"], r["stop_id"]), []).append(r["avg_wait_seconds"])
    assert len(approx) == 3 * len(values)
    for r in approx:
        v = sorted(values[(r["route_id"], r["stop_id"])])
        n = len(v)
        assert r["n_periods"] == n
        exact_pos = math.ceil(r["p"] * n)
        positions = [i + 1 for i, x in enumerate(v) if x == r["approx_wait_seconds"]]
        assert any(abs(i - exact_pos) <= 0.01 * n + 1 for i in positions)
