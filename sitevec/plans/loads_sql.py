"""DuckDB reference SQL for the parts of ``loads`` that do not depend on the tokenizer or model."""

from sitevec.plans.rules_sql import (
    CLEAN_ROWS,
    COMPANY,
    FETCHED_PAGES,
    LATEST_COMPANIES,
    LATEST_PAGES,
    clean_company_rows,
)
from sitevec.plans.uploads_sql import READ_COMPANIES

LOADED_TEXTS = f"""
SELECT id, {COMPANY}, page_text
FROM {clean_company_rows(f"({READ_COMPANIES})")} JOIN {FETCHED_PAGES} ON url = company_website
WHERE length(page_text) >= 100
QUALIFY row_number() OVER (PARTITION BY id ORDER BY object_id DESC, record_no DESC) = 1
"""

CRAWLED_TEXTS = f"""
SELECT id, {COMPANY}, page_text
FROM {LATEST_COMPANIES} JOIN {LATEST_PAGES} ON url = company_website
WHERE length(page_text) >= 100
"""

MERGED_TEXTS = f"""
WITH written AS ({CRAWLED_TEXTS})
SELECT *, NULL AS embedding,
    if(id IN (SELECT id FROM stored_vectors), 'replaced', 'inserted') AS action
FROM written
UNION ALL
SELECT id, metadata.*, NULL, embedding,
    if(id IN (SELECT id FROM {CLEAN_ROWS}), 'kept_after_failure', 'untouched')
FROM stored_vectors ANTI JOIN written USING (id)
"""

INGEST_OUTCOMES = f"""
SELECT seq, id, company_website, length(page_text)::INT AS text_chars, CASE
    WHEN url IS NULL THEN 'fetch_failed' WHEN length(page_text) < 100 THEN 'text_too_short'
    WHEN seq < max(seq) OVER (PARTITION BY id) THEN 'superseded' ELSE 'stored' END AS outcome
FROM {CLEAN_ROWS} LEFT JOIN {FETCHED_PAGES} ON url = company_website
"""

INGEST_FUNNEL = f"""
SELECT list_id, count(*) AS n_rows,
    count(*) FILTER (outcome = 'fetch_failed') AS n_fetch_failed,
    count(*) FILTER (outcome = 'text_too_short') AS n_text_too_short,
    count(*) FILTER (outcome = 'superseded') AS n_superseded,
    count(*) FILTER (outcome = 'stored') AS n_stored,
    (n_superseded + n_stored) / n_rows AS searchable_share
FROM company_rows JOIN ({INGEST_OUTCOMES}) USING (seq) GROUP BY list_id
"""
