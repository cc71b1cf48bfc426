"""Pooled wait distributions, quantiles and labels."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from helpers import periods_frame
from headway.functions.labels import hms_label
from headway.operators import distribution as dist

EVEN = [(0, 300), (0, 900), (0, 900), (0, 900), (300, 900)]
UNEVEN = [(0, 300), (0, 900), (0, 1560), (0, 240), (300, 900)]
CENSORED = [(0, 600), (0, 1200)]
GAP_2H = [(0, 1800), (5400, 7200)]

EXPECTED = {
    "even": ([EVEN], [0, 300, 900], [4, 4, 4], [0, 1 / 3, 1], [225, 450, 675]),
    "uneven": ([UNEVEN], [0, 240, 300, 900, 1560], [4, 4, 3, 3, 1], [0, 16 / 60, 19 / 60, 49 / 60, 1],
               [225, 520, 820]),
    "both": ([EVEN, UNEVEN], [0, 240, 300, 900, 1560], [4, 4, 3.5, 3.5, 0.5],
             [0, 32 / 120, 39 / 120, 109 / 120, 1], [225, 480, 5160 / 7]),
    "censored": ([CENSORED], [0, 600, 1200], [2, 2, 1], [0, 1 / 3, 1 / 2], [450, 1200, 1200]),
    "gap_2h": ([GAP_2H], [0, 1800, 5400, 7200], [1, 1, 0, 1], [0, 1 / 2, 1 / 2, 1], [900, 5400, 6300]),
}


@pytest.fixture(scope="module")
def computed(spark):
    frame = periods_frame(spark, {g: v[0] for g, v in EXPECTED.items()})
    d = dist.wait_distribution(frame, ["g"])
    q = dist.wait_quantiles(d, ["g"])
    return ({g: sorted((r["knot_seconds"], r["pdf"], r["cdf"], r["covering"]) for r in d.where(F.col("g") == g)
                       .collect()) for g in EXPECTED},
            {g: [r["time_seconds"] for r in sorted(q.where(F.col("g") == g).collect(), key=lambda r: r["p"])]
             for g in EXPECTED})


@pytest.mark.parametrize("group", sorted(EXPECTED))
def test_knots_pdf_cdf(computed, group):
    _, knots, pdf, cdf, _ = EXPECTED[group]
    rows = computed[0][group]
    assert [r[0] for r in rows] == knots
    assert [r[1] for r in rows] == pytest.approx(pdf)
    assert [r[2] for r in rows] == pytest.approx(cdf)
    assert rows[0][3] == 0


@pytest.mark.parametrize("group", sorted(EXPECTED))
def test_quartiles(computed, group):
    assert computed[1][group] == pytest.approx(EXPECTED[group][4])


def test_single_knot_group(spark):
    d = dist.wait_distribution(periods_frame(spark, {"one": [[(0, 0)]]}), ["g"]).collect()
    assert len(d) == 1 and d[0]["cdf"] == 0 and d[0]["pdf"] is None


def test_mixed_period_lengths_fail(spark):
    a = periods_frame(spark, {"g": [EVEN]}, period=3600)
    b = periods_frame(spark, {"g": [EVEN]}, period=1800)
    with pytest.raises(Exception, match="mixes period lengths"):
        dist.observed_periods(a.unionByName(b), ["g"]).collect()
    with pytest.raises(Exception, match="mixes period lengths"):
        dist.wait_distribution(a.unionByName(b), ["g"]).collect()


def test_coverage_matches_brute_force(spark):
    rng = random.Random(11)
    groups = {}
    for g in range(4):
        periods = []
        for _ in range(rng.randrange(1, 6)):
            periods.append([(0, rng.randrange(0, 2000)) for _ in range(rng.randrange(1, 6))]
                           + [(rng.randrange(0, 500), rng.randrange(200, 3000))])
        groups[f"g{g}"] = periods
    got = dist.wait_distribution(periods_frame(spark, groups), ["g"]).collect()
    for g, periods in groups.items():
        pooled = [r for p in periods for r in p]
        knots = sorted({v for r in pooled for v in r})
        rows = sorted((r for r in got if r["g"] == g), key=lambda r: r["knot_seconds"])
        assert [r["knot_seconds"] for r in rows] == knots
        cdf = 0.0
        for i, (t, row) in enumerate(zip(knots, rows)):
            c = sum(1 for lo, hi in pooled if lo < t <= hi)
            assert row["covering"] == c
            if i:
                cdf += c * (t - knots[i - 1]) / (len(periods) * 3600)
            assert row["cdf"] == pytest.approx(cdf, abs=1e-12)


def test_trim_is_strict(spark):
    d = dist.wait_distribution(periods_frame(spark, {"even": [EVEN]}), ["g"])
    kept = [r["knot_seconds"] for r in dist.trim_distribution(d).collect()]
    assert kept == [300]


@pytest.mark.parametrize("millis,label", [(500, "0:00:00"), (1500, "0:00:02"), (2500, "0:00:02"),
                                          (59500, "0:01:00"), (571000, "0:09:31"), (90001000, "25:00:01"),
                                          (1234.9, "0:00:01")])
def test_labels(spark, millis, label):
    row = spark.createDataFrame([(millis / 1000.0,)], "t double").select(hms_label("t").alias("l")).first()
    assert row["l"] == label
