"""DuckDB SQL reference queries for the ``handover`` jobs."""

from sitevec.plans.rules_sql import COMPANY, LATEST_PAGES, site
from sitevec.plans.upkeep_sql import UPSERT_METADATA, UPSERT_VECTORS

EXPORT_STORE_CHANGES = f"""
WITH exported AS (
    SELECT 'vectors' AS store, id, metadata.*, embedding FROM stored_vectors
    UNION ALL SELECT 'metadata', id, {COMPANY}, NULL FROM stored_metadata
), upserted AS (
    SELECT 'vectors' AS store, id, {COMPANY}, embedding FROM ({UPSERT_VECTORS})
    UNION ALL SELECT 'metadata', id, {COMPANY}, NULL FROM ({UPSERT_METADATA})
), moved AS (
    SELECT *, if(company_website IS NULL, NULL, {site("company_website")}) AS new_site,
        coalesce(sha256(new_site), id) AS new_id
    FROM upserted
    QUALIFY row_number() OVER (PARTITION BY store, new_id ORDER BY id <> new_id, id) = 1
), gone AS (
    SELECT sha256(url) AS new_id FROM site_responses GROUP BY url
    HAVING len(list_filter(list(status_code ORDER BY fetched_at DESC, response_id DESC)[:3],
        lambda status: status IN (404, 410))) = 3
), final AS (
    SELECT store, new_id AS id, company_name, new_site AS company_website, employee_size, location,
        embedding
    FROM moved ANTI JOIN gone USING (new_id)
)
SELECT store, id, if(known, 'update', 'insert') AS change, {COMPANY}, embedding
FROM (FROM final EXCEPT FROM exported)
LEFT JOIN (SELECT store, id, true AS known FROM exported) USING (store, id)
UNION ALL BY NAME
SELECT store, id, 'delete' AS change FROM exported ANTI JOIN final USING (store, id)
"""

# Returns each page's text instead of its embedding.
MIGRATED_TEXTS = f"""
SELECT id, metadata.*, response_id, CASE WHEN response_id IS NULL THEN 'no_page'
    WHEN length(page_text) < 100 THEN 'text_too_short' ELSE 'migrated' END AS outcome, page_text
FROM stored_vectors LEFT JOIN {LATEST_PAGES} ON url = metadata.company_website
"""
