"""DuckDB reference SQL for the ``queues`` jobs."""

from sitevec.plans.rules_sql import utc_day
from sitevec.schemas import COMPANY_FIELDS

ELEMENTS = """(
    WITH parsed AS (SELECT *, try_cast(envelope AS JSON) AS whole FROM queue_deliveries)
    SELECT * EXCLUDE (records), generate_subscripts(records, 1)::INT AS record_no,
        unnest(records) AS element
    FROM (SELECT *, json_extract(whole, '$.Records[*]') AS records FROM parsed)
    UNION ALL
    SELECT *, 0, NULL FROM parsed WHERE json_type(whole, '$.Records') IS DISTINCT FROM 'ARRAY')"""


def string_at(value: str, path: str) -> str:
    """Return SQL that extracts the JSON string at ``path``, or null for any other type."""
    return (
        f"if(json_type({value}, '$.{path}') = 'VARCHAR', {value} ->> '$.{path}', NULL)"
    )


READ_MESSAGES = f"""
WITH bodies AS (
    SELECT *, try_cast({string_at("element", "body")} AS JSON) AS body FROM {ELEMENTS}
), checked AS (
    SELECT *, list_has_all(json_keys(body), {list(COMPANY_FIELDS)})
        AND json_type(body, '$.company_website') = 'VARCHAR'
        AND CASE queue_name
            WHEN 'embedding' THEN json_type(body, '$.scraped_text') = 'VARCHAR'
            WHEN 'metadata' THEN json_type(body, '$.id') = 'VARCHAR'
            WHEN 'vector' THEN json_array_length(body, '$.embeddings') > 0 AND list_has_all(
                ['DOUBLE', 'BIGINT', 'UBIGINT'], json_type(body, '$.embeddings[*]'))
            ELSE true END AS ok
    FROM bodies
)
SELECT delivery_id, record_no, queue_name,
    CASE WHEN record_no = 0 THEN 'bad_envelope' WHEN ok THEN 'ok' ELSE 'bad_message' END AS status,
    {", ".join(f"if(ok, body ->> '$.{name}', NULL) AS {name}" for name in COMPANY_FIELDS)},
    if(ok AND queue_name = 'embedding', body ->> '$.scraped_text', NULL) AS scraped_text,
    if(ok AND queue_name = 'vector', json_extract(body, '$.embeddings'), NULL)::DOUBLE[]
        AS embeddings,
    if(ok AND queue_name = 'metadata', body ->> '$.id', NULL) AS id
FROM checked
"""

QUEUE_HEALTH_DAILY = f"""
WITH records AS (
    SELECT *, {string_at("element", "messageId")} AS message_id,
        {string_at("element", "attributes.SentTimestamp")} AS sent
    FROM {ELEMENTS} JOIN ({READ_MESSAGES}) USING (delivery_id, record_no, queue_name)
), numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY queue_name, message_id ORDER BY delivered_at, delivery_id, record_no) AS nth
    FROM records
)
SELECT queue_name, {utc_day("delivered_at")} AS delivered_day,
    count(*) FILTER (status = 'ok') AS n_ok,
    count(*) FILTER (status <> 'ok') AS n_bad,
    count(message_id) FILTER (nth > 1) AS n_redelivered,
    max(floor(epoch_us(delivered_at) / 1000)::BIGINT
        - if(regexp_full_match(sent, '[0-9]{{1,15}}'), sent, NULL)::BIGINT) AS max_wait_ms
FROM numbered GROUP BY ALL
"""
