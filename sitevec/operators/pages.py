"""Extract, normalize and filter the text of HTML pages for embedding."""

import html
import re
import sys
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitevec.functions.evaluation import evaluate_once
from sitevec.functions.text import collapse_whitespace, strip_markup
from sitevec.operators.batches import with_batch_column

# Minimum text length, in code points, for a page to be informative about its company.
MIN_TEXT_CHARS = 100

_TEMPLATE_TAG = re.compile("<(/?)template", re.IGNORECASE | re.ASCII)

# int() rejects thousands of decimal digits, so capture at most eight, which is already out of range.
_NUMERIC_REFERENCE = re.compile("&#(?:0*([0-9]{1,8})[0-9]*|[xX]([0-9A-Fa-f]+));?")


def extract_text(
    pages: DataFrame, input_col: str = "html", output_col: str = "scraped_text"
) -> DataFrame:
    """Replace each page's HTML with its plain text: the text nodes in order, joined by spaces.

    Scripts, styles, templates and comments are removed; navigation and footers are kept. Null
    becomes ``''``. Markup makes up most of a page, so it is stripped in the JVM. Only the remaining
    text is sent to Python, where the standard library decodes HTML character references.
    """
    stripped = pages.withColumn(
        output_col, strip_markup(F.coalesce(input_col, F.lit("")))
    ).drop(input_col)
    return with_batch_column(
        stripped, output_col, "string", _decode_and_normalize_texts, output_col
    )


def _decode_and_normalize_texts(texts: pa.Array) -> pa.Array:
    decoded = (_unescape(_strip_templates(text)) for text in texts.to_pylist())
    return pa.array([" ".join(text.split()) for text in decoded], pa.string())


def _unescape(text: str) -> str:
    """Decode like ``html.unescape``, but preserve the control characters that HTML5 keeps."""
    head, *rest = _NUMERIC_REFERENCE.split(text)
    decoded = [html.unescape(head)]
    for decimal, hexadecimal, trailing_text in batched(rest, 3):
        code_point = min(
            int(decimal) if decimal else int(hexadecimal, 16), sys.maxunicode + 1
        )
        decoded += [
            html.unescape(f"&#{code_point};") or chr(code_point),
            html.unescape(trailing_text),
        ]
    return "".join(decoded)


def _strip_templates(text: str) -> str:
    head, *rest = _TEMPLATE_TAG.split(text)
    parts, depth = [head], 0
    for is_closing_tag, trailing_text in zip(rest[::2], rest[1::2]):
        depth = max(depth - 1, 0) if is_closing_tag else depth + 1
        if not depth:
            parts.append(trailing_text)
    return "".join(parts)


def has_min_length(min_chars: int = MIN_TEXT_CHARS) -> Column:
    """Return whether ``scraped_text`` has at least ``min_chars`` code points. Never null."""
    return F.coalesce(F.length("scraped_text") >= min_chars, F.lit(False))


def normalize_texts(df: DataFrame) -> DataFrame:
    """Collapse whitespace in ``scraped_text`` and add its code point count as ``text_chars``."""
    normalized = df.withColumn(
        "scraped_text", evaluate_once(collapse_whitespace("scraped_text"))
    )
    return normalized.withColumn("text_chars", F.length("scraped_text"))


def filter_min_text(df: DataFrame, min_chars: int = MIN_TEXT_CHARS) -> DataFrame:
    """Normalize the text and keep the rows with at least ``min_chars`` code points."""
    return normalize_texts(df).filter(has_min_length(min_chars))
