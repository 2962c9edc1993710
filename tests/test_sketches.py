"""Tests that approximate aggregations stay within their error bounds."""

import numpy as np
import pytest

from sitevec.plans import crawl, listings
from sitevec.plans.rules_sql import CLEAN_ROWS, utc_day
from tests.support import assert_rows_equal, rows


def test_approx_distinct_sites(spark, data):
    days = data.sql(f"""SELECT {utc_day("listed_at")} AS day, list(id) AS ids
        FROM {CLEAN_ROWS} GROUP BY 1 ORDER BY 1""")
    estimates = rows(
        listings.approx_distinct_sites(spark, data.dir).orderBy("listed_day")
    )
    seen_ids = set()
    for estimate, day in zip(estimates, days, strict=True):
        seen_ids.update(day["ids"])
        assert (estimate["listed_day"], estimate["n_rows"]) == (
            day["day"],
            len(day["ids"]),
        )
        assert estimate["day_sites"] == pytest.approx(
            len(set(day["ids"])), rel=0.05, abs=3
        )
        assert estimate["total_sites"] == pytest.approx(len(seen_ids), rel=0.05, abs=3)


def test_approx_heavy_sites(spark, data):
    expected = data.sql(f"""
        SELECT company_website, count(*) AS estimated_rows FROM {CLEAN_ROWS} GROUP BY 1
        HAVING 200 * count(*) >= (SELECT count(*) FROM company_rows)""")
    assert_rows_equal(listings.approx_heavy_sites(spark, data.dir), expected)


def test_approx_fetch_latency(spark, data):
    groups = data.sql(f"""
        SELECT {utc_day("fetched_at")} AS fetched_day, CASE WHEN status_code = 200 THEN 'ok'
            WHEN status_code IS NULL THEN 'no_answer' ELSE 'http_error' END AS outcome,
            count(*) AS n_requests, max(elapsed_ms) AS max_ms, list(elapsed_ms) AS times
        FROM site_responses WHERE elapsed_ms IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2""")
    estimates = rows(
        crawl.approx_fetch_latency(spark, data.dir).orderBy("fetched_day", "outcome")
    )
    for estimate, group in zip(estimates, groups, strict=True):
        latencies = np.array(group.pop("times"))
        assert group.items() <= estimate.items()
        for column, quantile in {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}.items():
            assert estimate[column] in latencies
            assert (latencies < estimate[column]).mean() <= quantile + 0.005
            assert (latencies <= estimate[column]).mean() >= quantile - 0.005
