"""DuckDB SQL fragments shared by the reference queries.

The ``*_sql`` modules are independent reference implementations that the tests compare the Spark
jobs against. They favour simplicity over scalability, and no job runs them.
"""

import html
import sys

COMPANY = "company_name, company_website, employee_size, location"

_WHITESPACE_CHARS = r"\x09-\x0D\x20\x{85}\p{Z}"
_DIGITS = "".join(filter(str.isdecimal, map(chr, range(sys.maxunicode))))

# SQL has no built-in HTML entity table, so ``page_text`` decodes only these and ``&amp;``.
_ENTITIES = "&copy; &middot; &nbsp; &mdash; &#8217; &#x20AC; &lt; &gt; &quot;".split()
_MARKUP_PATTERN = (
    r"(?is)<!--.*?-->|<script\b.*?</script\s*>|<style\b.*?</style\s*>"
    r"""|<template\b.*?</template\s*>|<[a-z/!?](?:"[^"]*"|[^>])*>"""
)


def site(url: str) -> str:
    """Return SQL that normalizes a URL to its canonical website."""
    stripped_url = rf"regexp_replace(regexp_replace(coalesce({url}, ''), '^https?://', ''), '^www\.', '')"
    return f"('https://www.' || split_part({stripped_url}, '/', 1))"


def size_band(size: str) -> str:
    """Return SQL that maps an employee count to its size band."""
    ascii_size = f"translate({size}, '{_DIGITS}', '{''.join(str(int(digit)) for digit in _DIGITS)}')"
    count = f"regexp_replace({ascii_size}, '[{_WHITESPACE_CHARS}_]', '', 'g')::DOUBLE"
    return f"""CASE
        WHEN {size} IN ('1-10', '11-50', '51-200', '201-500', '500+') THEN {size}
        WHEN regexp_full_match({size}, '[{_WHITESPACE_CHARS}]*[+-]?\\p{{Nd}}+(_\\p{{Nd}}+)*[{_WHITESPACE_CHARS}]*')
        THEN list_transform([{count}], lambda n: CASE WHEN n <= 10 THEN '1-10'
            WHEN n <= 50 THEN '11-50' WHEN n <= 200 THEN '51-200'
            WHEN n <= 500 THEN '201-500' ELSE '500+' END)[1]
        ELSE 'NA' END"""


def clean_company_rows(relation: str) -> str:
    """Return a subquery that normalizes the company fields and adds the ``id`` column."""
    return f"""(SELECT *, sha256(company_website) AS id FROM (SELECT * REPLACE (
        {site("company_website")} AS company_website,
        {size_band("employee_size")} AS employee_size,
        coalesce(nullif(location, ''), 'NA') AS location) FROM {relation}))"""


def collapse_whitespace(text: str) -> str:
    """Return SQL that collapses whitespace runs to single spaces and trims the result."""
    return rf"trim(regexp_replace({text}, '[{_WHITESPACE_CHARS}\x1C-\x1F]+', ' ', 'g'), ' ')"


def page_text(page_html: str) -> str:
    """Return SQL that extracts plain text from well-formed HTML."""
    text = f"regexp_replace(coalesce({page_html}, ''), '{_MARKUP_PATTERN}', ' ', 'g')"
    for entity in _ENTITIES:
        text = f"replace({text}, '{entity}', chr({ord(html.unescape(entity))}))"
    return collapse_whitespace(f"regexp_replace({text}, '&amp;?', '&', 'g')")


def utc_day(timestamp: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def is_finite_vector(vector: str) -> str:
    """Return a SQL predicate that checks a vector is non-empty and has only finite values."""
    invalid_values = f"list_filter({vector}, lambda x: x IS NULL OR NOT isfinite(x))"
    return f"(len({vector}) > 0 AND len({invalid_values}) = 0)"


def norm(vector: str) -> str:
    """Return SQL for the L2 norm of a vector."""
    return f"sqrt(list_reduce(list_prepend(0::DOUBLE, {vector}), lambda sum, x: sum + x * x))"


def l2_normalize(vector: str) -> str:
    """Return SQL that scales a vector to unit length, leaving zero vectors unchanged."""
    scaled = f"list_transform({vector}, lambda y: if(n = 0, y, y / n))"
    return f"list_transform([{norm(vector)}], lambda n: {scaled})[1]"


def filter_usable_vectors(relation: str, column: str) -> str:
    """Return a subquery of the rows whose first 256 values are finite and not all zero.

    Those values are added as the ``vector`` column.
    """
    finite_prefix = f"list_filter({column}[1:256], lambda x: isfinite(x))"
    return f"""(SELECT * FROM (SELECT *, {finite_prefix} AS vector FROM {relation})
        WHERE len(vector) = 256 AND len(list_filter(vector, lambda x: x <> 0)) > 0)"""


def score(left: str, right: str) -> str:
    """Return SQL for the cosine similarity of two vectors, rounded to six decimal places."""
    return f"round(list_cosine_similarity({left}, {right}), 6)"


CLEAN_ROWS = clean_company_rows("company_rows")

LATEST_COMPANIES = f"""(
    SELECT *, count(*) OVER (PARTITION BY id) AS n_rows FROM {CLEAN_ROWS}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1)"""

LISTED_SITES = (
    f"(SELECT DISTINCT {site('company_website')} AS company_website FROM company_rows)"
)

ATTEMPTS = """(
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at, response_id) AS attempt
    FROM site_responses)"""

FETCHED_PAGES = f"""(SELECT *, {page_text("html")} AS page_text FROM (
    SELECT * FROM {ATTEMPTS} WHERE attempt <= 3 AND status_code = 200
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY attempt) = 1))"""

GOOD_PAGES = f"""(
    SELECT *, {page_text("html")} AS page_text,
        row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, response_id DESC) AS recency
    FROM site_responses WHERE status_code = 200)"""

LATEST_PAGES = f"(SELECT * FROM {GOOD_PAGES} WHERE recency = 1)"

VALID_WRITES = f"""(
    SELECT DISTINCT ON (seq) *, sha256(company_website) AS id FROM embedded_companies
    WHERE company_website IS NOT NULL AND {is_finite_vector("embeddings")})"""

WINNING_WRITES = f"""(
    SELECT * FROM {VALID_WRITES}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1)"""
