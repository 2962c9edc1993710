"""Normalization and validation of company fields."""

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING = "NA"
SITE_PREFIX = "https://www."

# Headcount bands and their inclusive upper bounds; the last band is unbounded.
SIZE_BAND_UPPER_BOUNDS = {"1-10": 10, "11-50": 50, "51-200": 200, "201-500": 500}
UNBOUNDED_SIZE_BAND = "500+"
SIZE_BANDS = (*SIZE_BAND_UPPER_BOUNDS, UNBOUNDED_SIZE_BAND)

_HOST_PATTERN = r"\A(?:https?://)?(?:www\.)?([^/]*)"
_LENIENT_HOST_PATTERN = r"\A(?://|[a-z]+://)?(?:www\.)*+([^/?#:]*)"
_INTEGER_PATTERN = r"(?U)\A\s*+([+-]?[0-9]++(?:_[0-9]++)*+)\s*+\z"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def canonical_website(url: Column | str) -> Column:
    """``https://www.`` plus the URL's host; null counts as empty.

    Capitals, padding, ports and queries survive on purpose: ids are hashes of this string, so
    tidying it further would orphan the records that are already stored.
    """
    return F.concat(
        F.lit(SITE_PREFIX),
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_PATTERN, 1),
    )


def website_id(website: Column | str) -> Column:
    """Return the record key: the hex SHA-256 digest of the website, without normalization."""
    return F.sha2(website, 256)


def loose_host(url: Column | str) -> Column:
    """Extract the trimmed, lowercased host, without scheme, ``www.``, port or query string."""
    return F.regexp_extract(
        F.translate(F.trim(url), _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()),
        _LENIENT_HOST_PATTERN,
        1,
    )


def size_bucket(size: Column) -> Column:
    """Map an integer headcount to its size band, pass valid bands through, and default to ``NA``.

    Integers may have any magnitude, Unicode decimal digits, a sign, single underscores between
    digits and surrounding whitespace.
    """
    is_ascii = F.octet_length(size) == F.length(size)
    normalized = F.when(is_ascii, size).otherwise(
        F.translate(size, *_build_digit_translation())
    )
    digits = F.get(F.regexp_extract_all(normalized, F.lit(_INTEGER_PATTERN), 1), 0)
    headcount = F.replace(digits, F.lit("_")).cast("double")
    band_index = sum(
        (headcount > bound).cast("int") for bound in SIZE_BAND_UPPER_BOUNDS.values()
    )
    headcount_band = F.get(F.lit(list(SIZE_BANDS)), band_index)
    return F.coalesce(headcount_band, valid_size_band(size), F.lit(MISSING))


def valid_size_band(size: Column) -> Column:
    """Return the size if it exactly matches one of ``SIZE_BANDS``, otherwise null."""
    return F.when(size.isin(*SIZE_BANDS), size)


def default_location(location: Column) -> Column:
    """Replace a null or empty location with ``NA``. Whitespace-only values are left unchanged."""
    return F.when(location != "", location).otherwise(MISSING)


@cache
def _build_digit_translation() -> tuple[str, str]:
    """Return all non-ASCII decimal digits and their ASCII equivalents, for ``F.translate``."""
    digits = "".join(filter(str.isdecimal, map(chr, range(128, sys.maxunicode))))
    return digits, "".join(str(unicodedata.decimal(digit)) for digit in digits)
