"""Jobs over the sf0.01 tables against their reference SQL run by DuckDB."""

from __future__ import annotations

import pytest

from compare import assert_same, duck
from headway import queries, queries_sql

NAMES = [n for n in dir(queries_sql) if n.isupper() and not n.startswith("_") and hasattr(queries, n.lower())]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, sf001, con, name):
    job = getattr(queries, name.lower())
    assert_same(job(spark, sf001), con, getattr(queries_sql, name))


ODD_NAMES = ["TRIP_HISTORY", "STOP_TIME_HISTORY", "STOPS_CLEANED", "HOURLY_AVG_WAIT_TIME", "WAIT_QUANTILES",
             "STOP_FEED_QUALITY", "SCENARIO_WAIT_SUMMARY"]


@pytest.mark.parametrize("name", ODD_NAMES)
def test_job_matches_sql_on_odd_rows(spark, data_root, name):
    import os

    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables next to the scale folders")
    assert_same(getattr(queries, name.lower())(spark, odd), duck(odd), getattr(queries_sql, name))
