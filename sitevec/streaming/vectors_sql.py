"""DuckDB SQL equivalents of the output tables of ``vectors``."""

from sitevec.plans.rules_sql import COMPANY, VALID_WRITES, score, filter_usable_vectors
from sitevec.plans.searches_sql import REQUESTS

LATEST_SENT_VECTORS = f"""
SELECT id, seq, sent_at, {COMPANY}, embeddings, count(*) OVER (PARTITION BY id) AS n_writes
FROM {VALID_WRITES}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY sent_at DESC, seq DESC) = 1
"""

SAVED_SEARCH_ALERTS = f"""
SELECT request_id, company_website, min(seq) AS seq, arg_min(score, seq) AS score
FROM (
    SELECT request_id, company_website, seq, {score("q.vector", "c.vector")} AS score
    FROM {REQUESTS} AS q
    JOIN {filter_usable_vectors("embedded_companies", "embeddings")} AS c ON sent_at >= requested_at
    WHERE company_website IS NOT NULL
      AND (coalesce(len(size_bands), 0) = 0 OR list_contains(size_bands, employee_size))
      AND (q.location IS NULL OR q.location = c.location)
) WHERE score >= 0.5 GROUP BY request_id, company_website
"""

EMBEDDING_LAGS = """
SELECT text.seq, text.company_website, answer.seq AS embedded_seq,
    epoch_us(answer.sent_at) - epoch_us(text.sent_at) AS lag_us
FROM scraped_companies AS text
LEFT JOIN embedded_companies AS answer ON answer.company_website = text.company_website
    AND answer.sent_at BETWEEN text.sent_at AND text.sent_at + INTERVAL 1 HOUR
QUALIFY row_number() OVER (PARTITION BY text.seq ORDER BY answer.sent_at, answer.seq) = 1
"""
