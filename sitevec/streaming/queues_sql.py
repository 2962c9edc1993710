"""DuckDB SQL equivalents of the final output tables of ``queues``."""

from sitevec.plans.queues_sql import ELEMENTS, READ_MESSAGES, string_at
from sitevec.plans.rules_sql import COMPANY, FETCHED_PAGES, collapse_whitespace

DRAINED_METADATA = f"""
WITH arriving AS (
    SELECT coalesce(id, sha256(company_website)) AS id, {COMPANY}, queue_name AS entry_queue,
        delivery_id, record_no
    FROM ({READ_MESSAGES}) LEFT JOIN {FETCHED_PAGES} ON url = company_website
    WHERE status = 'ok' AND CASE queue_name WHEN 'company' THEN length(page_text) >= 100
        WHEN 'embedding' THEN {collapse_whitespace("scraped_text")} <> ''
        ELSE queue_name IN ('vector', 'metadata') END
), items AS (
    SELECT id, {COMPANY}, entry_queue FROM arriving
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY delivery_id DESC, record_no DESC) = 1
    UNION ALL SELECT *, NULL FROM stored_metadata ANTI JOIN arriving USING (id)
)
SELECT *, id IN (
    SELECT id FROM stored_vectors UNION SELECT id FROM arriving WHERE entry_queue <> 'metadata'
) AS has_vector
FROM items
"""

MESSAGE_DELIVERIES = f"""
SELECT queue_name, {string_at("element", "messageId")} AS message_id,
    {string_at("element", "body")} AS body, list(delivery_id) AS delivery_ids
FROM {ELEMENTS} WHERE message_id IS NOT NULL AND body IS NOT NULL GROUP BY ALL
"""
