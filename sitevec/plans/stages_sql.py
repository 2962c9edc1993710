"""DuckDB reference SQL for the ``stages`` jobs."""

from sitevec.plans.queues_sql import READ_MESSAGES
from sitevec.plans.rules_sql import COMPANY, FETCHED_PAGES, clean_company_rows
from sitevec.plans.uploads_sql import REACHED_OBJECTS, READ_COMPANIES


def valid_messages(queue: str) -> str:
    """Return a subquery of the messages in ``queue`` whose status is ``ok``."""
    return f"(SELECT * FROM ({READ_MESSAGES}) WHERE status = 'ok' AND queue_name = '{queue}')"


CSV_TO_COMPANY_MESSAGES = f"""
SELECT object_id, record_no, {COMPANY} FROM {clean_company_rows(f"({READ_COMPANIES})")}
WHERE object_id IN ({REACHED_OBJECTS})
"""

SCRAPE_COMPANY_MESSAGES = f"""
SELECT delivery_id, record_no, {COMPANY}, page_text AS scraped_text
FROM {valid_messages("company")} JOIN {FETCHED_PAGES} ON company_website = url
WHERE length(page_text) >= 100
"""

STORE_VECTOR_MESSAGES = f"""
WITH winners AS (
    SELECT sha256(company_website) AS id, embeddings AS embedding, {COMPANY}
    FROM {valid_messages("vector")}
    QUALIFY row_number() OVER (
        PARTITION BY company_website ORDER BY delivery_id DESC, record_no DESC) = 1
)
SELECT *, if(id IN (SELECT id FROM stored_vectors), 'replaced', 'inserted') AS action FROM winners
UNION ALL
SELECT id, embedding, metadata.*, 'untouched' FROM stored_vectors ANTI JOIN winners USING (id)
"""

STORE_METADATA_MESSAGES = f"""
WITH winners AS (
    SELECT id, {COMPANY} FROM {valid_messages("metadata")}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY delivery_id DESC, record_no DESC) = 1
)
SELECT *, if(id IN (SELECT id FROM stored_metadata), 'replaced', 'inserted') AS action FROM winners
UNION ALL
SELECT *, 'untouched' FROM stored_metadata ANTI JOIN winners USING (id)
"""
