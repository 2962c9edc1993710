"""DuckDB SQL equivalents of the final output tables of ``crawl``."""

from sitevec.plans.rules_sql import ATTEMPTS

FAILURE_WINDOWS = """
SELECT to_timestamp((floor(epoch_us(fetched_at) / 3600000000) - hours_back) * 3600) AS window_start,
    count(*) AS n_requests, count(*) FILTER (status_code IS DISTINCT FROM 200) AS n_failed,
    count(*) FILTER (status_code = 429) AS n_throttled, n_failed / n_requests AS failure_rate,
    n_requests >= 10 AND 2 * n_failed > n_requests AS alert
FROM (SELECT *, unnest(range(6)) AS hours_back FROM site_responses) GROUP BY 1
"""

FETCH_SESSIONS = f"""
WITH pauses AS (
    SELECT *, epoch_us(fetched_at) - lag(epoch_us(fetched_at)) OVER (
        PARTITION BY url ORDER BY attempt) AS pause
    FROM {ATTEMPTS}
), numbered AS (
    SELECT *, count(*) FILTER (pause > 60000000) OVER (PARTITION BY url ORDER BY attempt) AS burst
    FROM pauses
)
SELECT url, min(fetched_at) AS first_at, max(fetched_at) AS last_at, count(*) AS n_requests,
    min(attempt) FILTER (status_code = 200) - min(attempt) + 1 AS tries_to_success
FROM numbered GROUP BY url, burst
"""
