"""DuckDB reference queries for the ``audits`` jobs."""

from sitevec.plans.rules_sql import (
    CLEAN_ROWS,
    COMPANY,
    LATEST_COMPANIES,
    is_finite_vector,
    norm,
    score,
    filter_usable_vectors,
)
from sitevec.schemas import COMPANY_FIELDS

LOOKUP_METADATA = f"""
SELECT seq, id, stored_metadata.id IS NOT NULL AS found, {COMPANY}
FROM (SELECT seq, id FROM {CLEAN_ROWS}) LEFT JOIN stored_metadata USING (id)
"""

_DIFFERING = ", ".join(
    f"if(v.metadata.{name} IS DISTINCT FROM m.{name}, '{name}', NULL)"
    for name in COMPANY_FIELDS
)

RECONCILE_STORES = f"""
SELECT id, 'fields_differ' AS problem, concat_ws(',', {_DIFFERING}) AS differing_fields
FROM stored_vectors AS v JOIN stored_metadata AS m USING (id) WHERE differing_fields <> ''
UNION ALL SELECT id, 'vector_only', NULL FROM stored_vectors ANTI JOIN stored_metadata USING (id)
UNION ALL SELECT id, 'metadata_only', NULL FROM stored_metadata ANTI JOIN stored_vectors USING (id)
"""

AUDIT_STORED_VECTORS = f"""
SELECT id, len(embedding)::INT AS dims,
    if(dims = 0 OR {is_finite_vector("embedding")}, {norm("embedding")}, NULL) AS norm,
    CASE WHEN norm IS NULL THEN 'bad_values' WHEN dims <> 256 THEN 'wrong_dims'
        WHEN norm = 0 THEN 'zero' WHEN abs(norm - 1) > 0.01 THEN 'not_unit'
        ELSE 'ok' END AS verdict,
    coalesce(id = sha256(metadata.company_website), false) AS id_matches
FROM stored_vectors
"""

EMBEDDING_DRIFT = f"""
WITH newest AS (
    SELECT *, sha256(company_website) AS id FROM {filter_usable_vectors("embedded_companies", "embeddings")}
    QUALIFY row_number() OVER (PARTITION BY company_website ORDER BY seq DESC) = 1
)
SELECT id, company_website, seq, {score("newest.vector", "held.vector")} AS score,
    score < 0.8 AS drifted
FROM newest JOIN {filter_usable_vectors("stored_vectors", "embedding")} AS held USING (id)
"""

INDEX_COVERAGE = f"""
WITH companies AS (
    SELECT employee_size AS band, location AS place,
        id IN (SELECT id FROM stored_vectors) AS is_stored,
        unnest(['size_location', 'size', 'location', 'all']) AS grain
    FROM {LATEST_COMPANIES}
)
SELECT grain, if(grain LIKE 'size%', band, '*') AS employee_size,
    if(grain LIKE '%location', place, '*') AS location, count(*) AS n_companies,
    count(*) FILTER (is_stored) AS n_stored, n_stored / n_companies AS coverage
FROM companies GROUP BY 1, 2, 3
"""
