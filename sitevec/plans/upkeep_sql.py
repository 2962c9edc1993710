"""DuckDB SQL equivalents of the jobs in ``upkeep``."""

from sitevec.plans.rules_sql import COMPANY, VALID_WRITES, WINNING_WRITES, site

UPSERT_BOTH_STORES = f"""
WITH winners AS {WINNING_WRITES}, vectors AS (
    SELECT id, embeddings AS embedding, seq FROM winners
    UNION ALL SELECT id, embedding, NULL FROM stored_vectors ANTI JOIN winners USING (id)
), items AS (
    SELECT id, {COMPANY} FROM winners
    UNION ALL SELECT * FROM stored_metadata ANTI JOIN winners USING (id)
)
SELECT id, embedding, {COMPANY}, vectors.id IS NOT NULL AS in_vectors,
    items.id IS NOT NULL AS in_metadata, seq
FROM vectors FULL JOIN items USING (id)
"""

UPSERT_VECTORS = f"""
SELECT id, embeddings AS embedding, {COMPANY} FROM {WINNING_WRITES}
UNION ALL SELECT id, embedding, metadata.* FROM stored_vectors ANTI JOIN {WINNING_WRITES} USING (id)
"""

UPSERT_METADATA = f"SELECT id, {COMPANY} FROM ({UPSERT_BOTH_STORES}) WHERE in_metadata"

PENDING_VECTOR_RECORDS = f"""
SELECT id, embeddings AS "values", struct_pack({COMPANY}) AS metadata FROM {WINNING_WRITES}
"""

PENDING_METADATA_RECORDS = f"SELECT id, {COMPANY} FROM {WINNING_WRITES}"

REPAIR_METADATA_STORE = f"""
WITH truth AS (SELECT * FROM stored_vectors WHERE metadata IS NOT NULL),
held AS (SELECT id, struct_pack({COMPANY}) AS item FROM stored_metadata)
SELECT id, metadata.*, CASE WHEN held.id IS NULL THEN 'inserted'
    WHEN metadata IS DISTINCT FROM item THEN 'corrected' ELSE 'unchanged' END AS action
FROM truth LEFT JOIN held USING (id)
UNION ALL
SELECT *, if(id IN (SELECT id FROM stored_vectors), 'unchanged', 'orphan')
FROM stored_metadata ANTI JOIN truth USING (id)
"""

REKEY_STORED_SITES = f"""
WITH records AS (
    SELECT 'vectors' AS store, id AS old_id, metadata.company_website AS url FROM stored_vectors
    UNION ALL SELECT 'metadata', id, company_website FROM stored_metadata
), moved AS (
    SELECT store, old_id, if(url IS NULL, old_id, sha256({site("url")})) AS id,
        if(url IS NULL, NULL, {site("url")}) AS company_website
    FROM records
)
SELECT *, row_number() OVER (PARTITION BY store, id ORDER BY old_id <> id, old_id) = 1 AS kept
FROM moved
"""

PURGE_DEAD_SITES = """
WITH sites AS (
    SELECT sha256(url) AS id, url, max(fetched_at) FILTER (status_code = 200) AS last_success_at,
        list(status_code ORDER BY fetched_at DESC, response_id DESC)[:3] AS latest
    FROM site_responses GROUP BY url
), gone AS (
    SELECT id, url, last_success_at, id IN (SELECT id FROM stored_vectors) AS from_vectors,
        id IN (SELECT id FROM stored_metadata) AS from_metadata
    FROM sites WHERE len([code FOR code IN latest IF code IN (404, 410)]) = 3
)
SELECT * FROM gone WHERE from_vectors OR from_metadata
"""

COMPACT_VECTOR_LOG = f"""
WITH writes AS (
    SELECT *, sent_at > max(sent_at) OVER () - INTERVAL 168 HOURS AS recent FROM {VALID_WRITES}
)
SELECT seq, id, sent_at, {COMPANY}, embeddings, seq = max(seq) OVER (PARTITION BY id) AS is_current
FROM writes QUALIFY recent OR seq = max(seq) OVER (PARTITION BY id, recent)
"""
