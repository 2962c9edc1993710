"""Brute-force DuckDB reference SQL for the ``searches`` jobs."""

from sitevec.plans.rules_sql import (
    is_finite_vector,
    norm,
    score,
    site,
    l2_normalize,
    filter_usable_vectors,
)

REQUESTS = filter_usable_vectors("search_requests", "query_vector")
_STORED = filter_usable_vectors("stored_vectors", "embedding")

_PAIRS = f"""(
    SELECT request_id, top_k, size_bands, q.location AS wanted_location, id, metadata,
        {score("q.vector", "s.vector")} AS score
    FROM {REQUESTS} AS q, {_STORED} AS s)"""

_RANK = (
    "row_number() OVER (PARTITION BY request_id ORDER BY score DESC, id)::INT AS rank"
)

SIMILAR_COMPANIES = f"""
SELECT * FROM (
    SELECT request_id, {_RANK}, id, score FROM {_PAIRS} QUALIFY rank <= coalesce(top_k, 10)
) LEFT JOIN stored_metadata USING (id)
"""

SIMILAR_COMPANIES_FILTERED = f"""
SELECT request_id, {_RANK}, id, score, metadata.* FROM {_PAIRS}
WHERE (coalesce(len(size_bands), 0) = 0 OR list_contains(size_bands, metadata.employee_size))
  AND (wanted_location IS NULL OR wanted_location = metadata.location)
QUALIFY rank <= coalesce(top_k, 10)
"""

LOOKALIKE_COMPANIES = f"""
WITH named AS (
    SELECT DISTINCT request_id, top_k, sha256({site("url")}) AS id
    FROM (SELECT *, unnest(example_websites) AS url FROM search_requests) WHERE url IS NOT NULL
), examples AS (
    SELECT request_id, top_k, list(id) AS ids, list({l2_normalize("vector")}) AS vectors
    FROM named JOIN {_STORED} USING (id) GROUP BY request_id, top_k
), means AS (
    SELECT *, [list_avg([v[i] FOR v IN vectors]) FOR i IN range(1, 257)] AS mean FROM examples
), pairs AS (
    SELECT request_id, top_k, id, metadata.company_name, len(ids)::INT AS n_examples,
        {score("mean", "vector")} AS score
    FROM means, {_STORED} WHERE {norm("mean")} > 0 AND NOT list_contains(ids, id)
)
SELECT request_id, {_RANK}, id, company_name, score, n_examples FROM pairs
QUALIFY rank <= coalesce(top_k, 10)
"""

MARKET_SIZE_BY_SEARCH = f"""
SELECT request_id, coalesce(metadata.employee_size, 'NA') AS employee_size,
    count(*) AS n_companies, count(DISTINCT nullif(metadata.location, 'NA')) AS n_locations,
    max(score) AS best_score
FROM {_PAIRS} WHERE score >= 0.5 GROUP BY 1, 2
"""

DIMENSION_CUT_RECALL = f"""
WITH whole AS (
    SELECT true AS asks, request_id AS id, query_vector AS vector FROM search_requests
    UNION ALL SELECT false, reply_id, embedding FROM model_replies
), heads AS (
    SELECT asks, id, dims, vector[:dims] AS head, {norm("vector[:dims]")} = 0 AS zero
    FROM (SELECT *, unnest([64, 128, 256, 512, 1536]) AS dims FROM whole)
    WHERE len(vector) = 1536 AND {is_finite_vector("vector")}
), best AS (
    SELECT q.id AS request_id, dims,
        list(r.id ORDER BY if(q.zero OR r.zero, 0, {score("q.head", "r.head")}) DESC, r.id)[:10]
            AS ids
    FROM heads AS q JOIN heads AS r USING (dims) WHERE q.asks AND NOT r.asks GROUP BY 1, 2
)
SELECT request_id, cut.dims, len(list_intersect(cut.ids, uncut.ids))::INT AS n_shared,
    n_shared / len(uncut.ids) AS recall
FROM best AS cut JOIN best AS uncut USING (request_id) WHERE cut.dims < 1536 AND uncut.dims = 1536
"""
