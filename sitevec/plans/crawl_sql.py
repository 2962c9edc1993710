"""DuckDB reference queries for the ``crawl`` jobs."""

from sitevec.plans.rules_sql import (
    ATTEMPTS,
    CLEAN_ROWS,
    FETCHED_PAGES,
    GOOD_PAGES,
    LATEST_PAGES,
    LISTED_SITES,
)

FETCH_PAGES = f"""
SELECT company_website, page.url IS NOT NULL AS fetched, coalesce(page.attempt, 3)::INT AS attempts,
    [0, 1, 3][attempts] AS waited_s, coalesce(page.status_code, third.status_code) AS status_code,
    page.html
FROM {LISTED_SITES}
LEFT JOIN {FETCHED_PAGES} AS page ON page.url = company_website
LEFT JOIN {ATTEMPTS} AS third ON third.url = company_website AND third.attempt = 3
"""

REDRIVE_FAILED_FETCHES = f"""
WITH successes AS (
    SELECT url, min(attempt) AS attempt, arg_min(response_id, attempt) AS response_id
    FROM {ATTEMPTS} WHERE status_code = 200 AND attempt <= 12 GROUP BY url
)
SELECT company_website, url IS NOT NULL AS recovered,
    ceil(coalesce(attempt, 12) / 3)::INT AS rounds, coalesce(attempt, 12)::INT AS attempts,
    response_id
FROM {LISTED_SITES} LEFT JOIN successes ON url = company_website
WHERE coalesce(attempt, 12) > 3
"""

ATTACH_PAGES = f"""
SELECT seq, company_name, company_website, response_id, fetched_at, html
FROM {CLEAN_ROWS} LEFT JOIN {LATEST_PAGES} ON url = company_website
"""

EXTRACT_TEXT = f"""
SELECT response_id, url, page_text AS scraped_text, length(page_text)::INT AS text_chars
FROM {GOOD_PAGES}
"""

REFRESH_DECISIONS = f"""
SELECT now.url, now.response_id, CASE WHEN length(now.page_text) < 100 THEN 'too_short'
    WHEN previous.url IS NULL THEN 'new' WHEN now.page_text = previous.page_text THEN 'unchanged'
    ELSE 'changed' END AS decision
FROM {LATEST_PAGES} AS now
LEFT JOIN {GOOD_PAGES} AS previous ON previous.url = now.url AND previous.recency = 2
"""

SHARED_PAGE_GROUPS = f"""
SELECT url, sha256(page_text) AS text_hash, count(*) OVER same AS n_sites,
    min(url) OVER same AS first_url
FROM {LATEST_PAGES} WHERE length(page_text) >= 100
WINDOW same AS (PARTITION BY page_text) QUALIFY n_sites >= 2
"""

PLAN_RECRAWL = f"""
WITH visits AS (
    SELECT company_website, max(fetched_at) AS last_attempt_at,
        max(fetched_at) FILTER (status_code = 200) AS last_success_at
    FROM {LISTED_SITES} LEFT JOIN site_responses ON url = company_website GROUP BY company_website
), judged AS (
    SELECT company_website, CASE
        WHEN sha256(company_website) NOT IN (SELECT id FROM stored_vectors) THEN 'not_stored'
        WHEN last_success_at IS NULL OR last_success_at
            < (SELECT max(fetched_at) FROM site_responses) - INTERVAL 720 HOURS THEN 'stale'
        END AS reason, last_attempt_at, last_success_at
    FROM visits
)
SELECT * FROM judged WHERE reason IS NOT NULL
"""

SITE_OUTAGES = f"""
WITH marked AS (
    SELECT *, min(attempt) FILTER (status_code = 200) OVER (
        PARTITION BY url ORDER BY attempt DESC) AS next_success
    FROM {ATTEMPTS}
), runs AS (
    SELECT url, next_success, arg_min(response_id, attempt) AS first_response_id,
        min(fetched_at) AS started_at, max(fetched_at) AS last_failed_at, count(*) AS n_failures,
        count(*) FILTER (status_code IS NULL) AS n_no_answer
    FROM marked WHERE status_code IS DISTINCT FROM 200 GROUP BY ALL HAVING n_failures >= 3
)
SELECT runs.* EXCLUDE (next_success), marked.fetched_at AS recovered_at
FROM runs LEFT JOIN marked ON marked.url = runs.url AND marked.attempt = runs.next_success
"""

RETRY_YIELD = f"""
SELECT retry.attempt::INT AS attempt, failure.status_code AS after_status, count(*) AS n_retried,
    count(*) FILTER (retry.status_code = 200) AS n_recovered,
    coalesce(sum(retry.elapsed_ms), 0)::BIGINT AS spent_ms,
    n_recovered / n_retried AS recovered_share
FROM {ATTEMPTS} AS retry
JOIN {ATTEMPTS} AS failure ON failure.url = retry.url AND failure.attempt = retry.attempt - 1
WHERE retry.attempt <= 6 AND NOT EXISTS (
    FROM {ATTEMPTS} WHERE url = retry.url AND attempt < retry.attempt AND status_code = 200)
GROUP BY 1, 2
"""
