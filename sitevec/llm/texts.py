"""Helpers for iterating over texts of any length within a task."""

import re
from collections.abc import Iterator

import pyarrow as pa

TEXT_CHUNK_BYTES = 1 << 16

WHITESPACE = re.compile(rb"\s")
LINE_END = re.compile(rb"\r\n?|\n")


def iter_utf8_values(texts: pa.Array) -> Iterator[bytes]:
    """Yield each text as UTF-8 bytes, treating null as empty."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def iter_text_chunks(
    text: bytes, boundary: re.Pattern[bytes] = WHITESPACE
) -> Iterator[bytes]:
    """Yield chunks of about ``TEXT_CHUNK_BYTES``, splitting only after a ``boundary`` match."""
    start = 0
    while start < len(text):
        match = boundary.search(text, start + TEXT_CHUNK_BYTES)
        end = match.end() if match else len(text)
        yield text[start:end]
        start = end
