"""Text helpers for whitespace, word extraction, HTML stripping and URL decoding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space plus U+001C to U+001F, matching the code points that ``str.split`` splits on.
_WHITESPACE_CHARS = r"\s\x1C-\x1F"

# All repetition is possessive or lazy, so no input can overflow the regex engine's stack.
_TAG_NAME_END = r"(?=[\s/>])"
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))*+"""
_COMMENT = r"!--(?:-?>|.*?(?:--!?>|\z))"
_SCRIPT_OR_STYLE = (
    rf"(script|style){_TAG_NAME_END}{_ATTRIBUTES}>.*?(?:</\1{_TAG_NAME_END}[^>]*+>?|\z)"
)
_TEMPLATE_TAG = rf"/?template{_TAG_NAME_END}(?<=(</?template)){_ATTRIBUTES}>?"
_TAG = rf"/?[a-z]{_ATTRIBUTES}>?"
_DECLARATION = r"[!?/][^>]*+>?"
_MARKUP = (
    rf"(?is)<(?:{_COMMENT}|{_SCRIPT_OR_STYLE}|{_TEMPLATE_TAG}|{_TAG}|{_DECLARATION})"
)


def collapse_whitespace(text: Column | str) -> Column:
    """Collapse each run of whitespace to a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, f"(?U)[{_WHITESPACE_CHARS}]++", " "))


def has_word(text: Column | str) -> Column:
    """Check whether the text contains a non-whitespace character."""
    return F.regexp_like(text, F.lit(f"(?U)[^{_WHITESPACE_CHARS}]"))


def extract_lowercase_words(text: Column | str) -> Column:
    """Lowercase the text and extract all runs of two or more letters."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}[\p{L}\p{M}]++"), 0)


def strip_markup(html: Column | str) -> Column:
    """Replace every HTML tag, comment, declaration, script and style sheet with a space.

    A regex cannot match nested templates, so their tags are left in the output as the markers
    ``<template`` and ``</template``. Character references are not decoded.
    """
    return F.regexp_replace(html, _MARKUP, " $2 ")


def decode_object_key(key: Column) -> Column:
    """Decode a form-encoded key once. A ``%`` not followed by two hex digits is left unchanged."""
    return F.url_decode(F.regexp_replace(key, "%(?![0-9A-Fa-f]{2})", "%25"))
