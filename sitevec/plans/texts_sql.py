"""DuckDB SQL equivalents of the jobs in ``texts``."""

from sitevec.plans.rules_sql import (
    COMPANY,
    collapse_whitespace,
    is_finite_vector,
    norm,
    l2_normalize,
)

_TIDY = f"(SELECT DISTINCT *, {collapse_whitespace('scraped_text')} AS tidy FROM scraped_companies)"

TIDY_TEXTS = (
    f"SELECT seq, tidy AS scraped_text, length(tidy)::INT AS text_chars FROM {_TIDY}"
)

LATEST_TEXTS = """
SELECT * FROM scraped_companies WHERE company_website IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY company_website ORDER BY seq DESC) = 1
"""

FILTER_MIN_TEXT = f"""
SELECT seq, {COMPANY}, tidy AS scraped_text, length(tidy)::INT AS text_chars
FROM {_TIDY} WHERE length(tidy) >= 100
"""

EMBED_TEXT = f"""
WITH hashes AS (
    SELECT seq, ('0x' || md5(unnest(string_split(tidy, ' ')))[:8])::BIGINT AS h
    FROM {_TIDY} WHERE tidy <> ''
), slots AS (
    SELECT seq, slot, sum(step)::DOUBLE AS total
    FROM (
        SELECT seq, h % 256 AS slot, if(h < 2147483648, 1, -1) AS step FROM hashes
        UNION ALL SELECT seq, unnest(range(256)), 0 FROM (SELECT DISTINCT seq FROM hashes)
    ) GROUP BY ALL
), vectors AS (SELECT seq, list(total ORDER BY slot) AS counts FROM slots GROUP BY seq)
SELECT seq, {l2_normalize("counts")} AS embedding, counts IS NULL AS failed
FROM {_TIDY} LEFT JOIN vectors USING (seq)
"""

REDUCE_EMBEDDINGS = f"""
SELECT reply_id, {COMPANY}, {l2_normalize("embedding[1:256]")} AS embeddings
FROM model_replies WHERE {is_finite_vector("embedding[1:256]")}
"""

SUCCESSFUL_REPLIES = f"""
SELECT reply_id, {COMPANY}, len(embedding)::INT AS dims
FROM model_replies WHERE {is_finite_vector("embedding[1:256]")}
"""

SHORTENED_REPLIES = f"""
SELECT reply_id, whole[1:256] AS embedding,
    {norm("whole[1:256]")} / nullif({norm("whole")}, 0) AS length_kept
FROM (SELECT reply_id, embedding AS whole FROM model_replies) WHERE {is_finite_vector("whole")}
"""

RESCALED_VECTORS = f"""
SELECT id, {l2_normalize("embedding")} AS embedding FROM stored_vectors WHERE {is_finite_vector("embedding")}
"""
