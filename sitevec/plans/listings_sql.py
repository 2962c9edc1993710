"""DuckDB SQL reference queries for the ``listings`` jobs."""

from sitevec.plans.rules_sql import (
    CLEAN_ROWS,
    COMPANY,
    LATEST_COMPANIES,
    LISTED_SITES,
    collapse_whitespace,
    site,
    size_band,
)

CLEAN_COMPANIES = f"SELECT seq, id, {COMPANY} FROM {CLEAN_ROWS}"

LATEST_COMPANY_PER_SITE = f"SELECT id, {COMPANY}, seq, n_rows FROM {LATEST_COMPANIES}"

COMPANY_HISTORY = f"""
WITH changes AS (
    SELECT *, [{COMPANY}] IS DISTINCT FROM lag([{COMPANY}]) OVER listings AS changed
    FROM {CLEAN_ROWS} WINDOW listings AS (PARTITION BY id ORDER BY listed_at, seq)
), numbered AS (
    SELECT *, sum(changed::INT) OVER (PARTITION BY id ORDER BY listed_at, seq)::INT AS version
    FROM changes
)
SELECT id, version, {COMPANY}, min(listed_at) AS valid_from,
    lead(min(listed_at)) OVER (PARTITION BY id ORDER BY version) AS valid_to, count(*) AS n_rows
FROM numbered GROUP BY id, version, {COMPANY}
"""

LIST_QUALITY_PROFILE = f"""
WITH marked AS (
    SELECT *, company_website = 'https://www.' AS bare,
        seq = min(seq) OVER (PARTITION BY id) AS introduces,
        count(DISTINCT list_id) OVER (PARTITION BY id) = 1 AS only_here
    FROM {CLEAN_ROWS}
)
SELECT list_id, count(*) AS n_rows,
    count(*) FILTER (bare) AS n_no_website,
    count(*) FILTER (employee_size = 'NA') AS n_size_na,
    count(*) FILTER (location = 'NA') AS n_location_na,
    count(DISTINCT id) FILTER (NOT bare) AS n_sites,
    count(DISTINCT id) FILTER (NOT bare AND introduces) AS n_new_sites,
    count(DISTINCT id) FILTER (NOT bare AND only_here) AS n_only_here
FROM marked GROUP BY list_id
"""

# DuckDB lowercases one character at a time, so replace a word-final capital sigma first.
_LOWER_NAME = r"lower(regexp_replace(company_name, '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))"

SHARED_HOST_COLLISIONS = f"""
SELECT company_website, count(DISTINCT nullif({collapse_whitespace(_LOWER_NAME)}, '')) AS n_names,
    count(*) AS n_rows, arg_max_null(company_name, seq) AS winning_name
FROM {CLEAN_ROWS} GROUP BY company_website HAVING n_names >= 2
"""

RECOVER_MISSING_WEBSITES = rf"""
WITH marked AS (
    SELECT seq, company_name, company_website AS site,
        list_sort(list_distinct(regexp_extract_all({_LOWER_NAME}, '[\pL\pM\pN]+'))) AS words,
        count(*) OVER (PARTITION BY company_website) AS n_rows,
        site = 'https://www.' OR site IN (
            SELECT company_website FROM ({SHARED_HOST_COLLISIONS}) WHERE n_names > 10) AS shared
    FROM {CLEAN_ROWS}
), scored AS (
    SELECT lost.words, own.site, own.n_rows, len(list_intersect(lost.words, own.words)) AS common,
        len(lost.words) + len(own.words) - common AS either
    FROM (SELECT DISTINCT words, unnest(words) AS word FROM marked WHERE shared) AS lost
    JOIN (SELECT DISTINCT site, n_rows, words, unnest(words) AS word FROM marked WHERE NOT shared)
        AS own USING (word)
), best AS (
    SELECT words, first(site ORDER BY common / either DESC, n_rows DESC, site) AS found_site,
        max(common / either) AS score, count(DISTINCT site) AS n
    FROM scored WHERE 3 * common >= 2 * either GROUP BY words
)
SELECT seq, company_name, site AS listed_site, found_site, score, coalesce(n, 0) AS n_candidates
FROM marked LEFT JOIN best USING (words) WHERE shared
"""

SPLIT_SITE_KEYS = rf"""
WITH lowered AS (
    SELECT {site("company_website")} AS site, translate(trim(company_website, ' '),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS url
    FROM company_rows
), hosts AS (
    SELECT site, url.regexp_replace('^([a-z]+:)?//', '').regexp_replace('^(www\.)+', '')
        .regexp_replace('(?s)[/?#:].*', '') AS host
    FROM lowered
)
SELECT host, site AS company_website, count(*) AS n_rows,
    count(*) OVER (PARTITION BY host) AS n_sites
FROM hosts WHERE host <> '' GROUP BY host, site QUALIFY n_sites >= 2
"""

WEBSITE_SPELLINGS = f"""
SELECT raw, {site("raw")} AS company_website, count(*) AS n_rows
FROM (SELECT company_website AS raw FROM company_rows) GROUP BY raw
"""

SIZE_SPELLINGS = f"""
SELECT raw, {size_band("raw")} AS employee_size, n_rows
FROM (SELECT employee_size AS raw, count(*) AS n_rows FROM company_rows GROUP BY raw)
"""

LOCATION_SPELLINGS = """
SELECT raw, coalesce(nullif(raw, ''), 'NA') AS location, count(*) AS n_rows
FROM (SELECT location AS raw FROM company_rows) GROUP BY raw
"""

SITE_IDS = f"SELECT sha256(company_website) AS id, company_website FROM {LISTED_SITES}"
