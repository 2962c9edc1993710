"""DuckDB SQL equivalents of the jobs in ``uploads``."""

from sitevec.schemas import COMPANY_FIELDS

_FILES = rf"""(
    WITH texts AS (
        SELECT *, regexp_replace(try(decode(file_bytes)), '^\x{{FEFF}}', '') AS text
        FROM csv_objects
    ), parsed AS (
        SELECT *, [
            [
                if(field LIKE '"%', replace(field[2:-3], '""', '"'), field[:-2])
                FOR field IN regexp_extract_all(line || ',', '("[^"]*"|[^",])*,')
            ]
            FOR line IN regexp_extract_all(text, '("[^"]*"|[^"\r\n])+')
        ] AS lines
        FROM texts
    )
    SELECT *, [name FOR name IN {list(COMPANY_FIELDS)} IF name NOT IN lines[1]] AS lacking,
        CASE WHEN object_key NOT LIKE '%.csv' THEN 'ignored' WHEN text IS NULL THEN 'bad_encoding'
            WHEN len(lines) = 0 THEN 'empty' WHEN len(lacking) > 0 THEN 'missing_columns'
            ELSE 'ok' END AS status
    FROM parsed)"""

_BOUND_FIELDS = ", ".join(
    f"coalesce(fields[len(header) + 1 - list_position(header[:-:-1], '{name}')], '') AS {name}"
    for name in COMPANY_FIELDS
)

READ_COMPANIES = f"""
SELECT object_id, record_no::INT AS record_no, {_BOUND_FIELDS}
FROM (
    SELECT object_id, lines[1] AS header, unnest(lines[2:]) AS fields,
        unnest(range(1, len(lines))) AS record_no
    FROM {_FILES} WHERE status = 'ok'
)
"""

AUDIT_CSV_FILES = f"""
SELECT object_id, status,
    if(status = 'missing_columns', array_to_string(lacking, ','), NULL) AS missing_columns,
    if(status = 'ok', len(lines) - 1, NULL) AS n_records,
    if(status = 'ok', len([l FOR l IN lines IF len(l) < len(lines[1])]), NULL) AS n_short,
    if(status = 'ok', len([l FOR l IN lines IF len(l) > len(lines[1])]), NULL) AS n_long
FROM {_FILES}
"""

DECODE_FILE_EVENTS = """
WITH notices AS (
    SELECT DISTINCT notice_id, json_extract(try_cast(payload AS JSON), '$.Records[*]') AS records
    FROM upload_notices
), elements AS (
    SELECT notice_id, generate_subscripts(records, 1) AS record_no, unnest(records) AS element
    FROM notices
    UNION ALL SELECT notice_id, 0, NULL FROM notices WHERE coalesce(len(records), 0) = 0
), checked AS (
    SELECT *, json_type(element, '$.s3.bucket.name') = 'VARCHAR'
        AND json_type(element, '$.s3.object.key') = 'VARCHAR' AS ok
    FROM elements
)
SELECT notice_id, record_no::INT AS record_no, if(ok, 'ok', 'bad_message') AS status,
    if(ok, element ->> '$.s3.bucket.name', NULL) AS bucket_name,
    if(ok, url_decode(replace(element ->> '$.s3.object.key', '+', ' ')), NULL) AS object_key
FROM checked
"""

REACHED_OBJECTS = f"""
SELECT object_id
FROM ({DECODE_FILE_EVENTS})
JOIN (SELECT DISTINCT notice_id, received_at FROM upload_notices) USING (notice_id)
JOIN csv_objects USING (bucket_name, object_key)
WHERE uploaded_at <= received_at
QUALIFY row_number() OVER (
    PARTITION BY notice_id, record_no ORDER BY uploaded_at DESC, object_id DESC) = 1
"""

FIND_MISSED_UPLOADS = f"""
SELECT * FROM (
    SELECT object_id, bucket_name, object_key, uploaded_at, row_number() OVER (
        PARTITION BY bucket_name, object_key ORDER BY uploaded_at DESC, object_id DESC
    ) > 1 AS overwritten
    FROM csv_objects WHERE object_key LIKE '%.csv'
) WHERE object_id NOT IN ({REACHED_OBJECTS})
"""
