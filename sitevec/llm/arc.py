"""Convert legacy ARC web archives (versions 1 and 2) to WARC records."""

import re
from collections.abc import Iterator, Sequence
from datetime import datetime
from typing import BinaryIO

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitevec.llm.archives import parse_archives, read_block, read_lines
from sitevec.llm.frames import join_lookup
from sitevec.llm.warc import REVISIT_PROFILE, labelled_digest
from sitevec.schemas import INT, STRING

# Header line patterns by ARC version. Old crawlers left spaces in URLs and content types.
_HEADER_PREFIX = rb"(?P<url>\S.*?) (?P<ip_address>\S+) (?P<date>\d{12}(?:\d\d)?) (?P<content_type>.*?) "
HEADER_PATTERNS = {
    1: re.compile(_HEADER_PREFIX + rb"(?P<length>\d{1,18})\r?\n"),
    2: re.compile(
        _HEADER_PREFIX
        + rb"(?P<status>\d+|-) (?P<checksum>\S+) (?P<location>\S+) (?:\d+|-) \S+ "
        rb"(?P<length>\d{1,18})\r?\n"
    ),
}
FIELDS = ("url", "ip_address", "date", "content_type", "status", "checksum", "location")

VERSION_BLOCK_PREFIX = "filedesc:"


def read_arc(archives: DataFrame) -> DataFrame:
    """Parse plain or gzipped ARC files from ``path, content`` rows, ignoring other columns.

    Each record has ``path, offset, version``, the header ``FIELDS`` (with the date in ISO format
    and ``-`` as null), its block split into ``http_head`` and ``payload``, and ``error``, which is
    null for valid records. The version block determines the format of subsequent headers and is
    also returned as a record. Blocks are read by declared length, so they may be empty or contain
    arbitrary bytes. A malformed section yields one error row, and parsing resumes at the next
    valid header line.
    """
    return parse_archives(
        archives, _records, version=INT, **dict.fromkeys(FIELDS, STRING)
    )


def _records(stream: BinaryIO) -> Iterator[dict]:
    version, offset, resyncing = 1, 0, False
    for line in read_lines(stream):
        start, offset = offset, offset + len(line)
        if line.isspace():
            continue
        is_version_block = line.startswith(VERSION_BLOCK_PREFIX.encode())
        header = (
            _parse_header(line, 2) or _parse_header(line, 1)
            if is_version_block
            else _parse_header(line, version)
        )
        if not header:
            if not resyncing:
                yield {"offset": start, "error": "bad header line"}
            resyncing = True
            continue
        length = int(header.pop("length"))
        resyncing = False
        block = read_block(stream, length)
        offset += length
        if is_version_block:
            if not (version_match := re.match(rb"[12]\b", block["payload"])):
                yield {"offset": start, **header, **block, "error": "unknown version"}
                return
            version = int(version_match[0])
        yield {"offset": start, "version": version, **header, **block}


def _parse_header(line: bytes, version: int) -> dict[str, str | None] | None:
    if not (match := HEADER_PATTERNS[version].fullmatch(line)):
        return None
    fields = {
        name: value.decode(errors="replace")
        for name, value in match.groupdict().items()
    }
    try:
        date = datetime.fromisoformat(f"{fields['date'][:8]}T{fields['date'][8:]}")
    except ValueError:
        return None
    populated_fields = {
        name: value for name, value in fields.items() if value not in ("", "-")
    }
    return populated_fields | {"date": f"{date.isoformat()}Z"}


def arc_to_warc(
    records: DataFrame,
    min_revisit_bytes: int = 100,
    order: Sequence[Column | str] = ("date",),
) -> DataFrame:
    """Convert error-free ``read_arc`` records to ``headers, block`` rows for ``write_warc``.

    Version blocks become ``warcinfo`` records, HTTP and DNS responses become ``response``, and
    everything else becomes ``resource``. Record ids are hashed from location and content, so they
    are the same across reruns and for an archive that is listed twice. Digests are SHA-256.

    HTTP responses with identical payloads of at least ``min_revisit_bytes`` are deduplicated. The
    first by ``order`` remains a response, with ties broken by path and offset. The rest become
    ``revisit`` records that refer to it and keep only the HTTP headers. The input is scanned twice:
    once to compute digests and once to convert.
    """
    is_http = F.length("http_head") > 0
    is_warcinfo = F.col("url").startswith(VERSION_BLOCK_PREFIX)
    digest = F.col("digest")
    is_dedup_candidate = is_http & (F.length("payload") >= min_revisit_bytes)
    sort_keys = (
        F.col(key) if isinstance(key, str) else key
        for key in [*order, "path", "offset"]
    )
    valid_df = records.filter(F.isnull("error")).select(
        *(
            "path",
            "offset",
            "url",
            "ip_address",
            "date",
            "content_type",
            "http_head",
            "payload",
        ),
        F.struct(*(key.alias(f"key{i}") for i, key in enumerate(sort_keys))).alias(
            "place"
        ),
        labelled_digest(F.col("payload")).alias("digest"),
    )
    with_ids_df = valid_df.withColumn(
        "id", _record_id("path", "offset", "url", "date", "digest")
    )
    originals_df = (
        with_ids_df.filter(is_dedup_candidate)
        .groupBy("digest")
        .agg(
            F.min(F.struct("place", "id", "url", "date")).alias("first"),
            F.count("*").alias("n"),
        )
    )
    joined_df = join_lookup(
        with_ids_df, originals_df.filter(F.col("n") > 1), "digest", "id"
    )

    is_revisit = F.coalesce(
        is_dedup_candidate & (F.col("first.id") != F.col("id")), F.lit(False)
    )
    is_response = is_http | F.col("url").startswith("dns:")
    headers = {
        "WARC-Type": F.when(is_warcinfo, "warcinfo")
        .when(is_revisit, "revisit")
        .when(is_response, "response")
        .otherwise("resource"),
        "WARC-Record-ID": F.col("id"),
        "WARC-Date": F.col("date"),
        "WARC-Target-URI": F.when(~is_warcinfo, _escape_uri(F.col("url"))),
        "WARC-IP-Address": F.when(
            ~is_warcinfo, F.nullif("ip_address", F.lit("0.0.0.0"))
        ),
        "WARC-Payload-Digest": F.when(~is_warcinfo, digest),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, F.col("first.id")),
        "WARC-Refers-To-Target-URI": F.when(
            is_revisit, _escape_uri(F.col("first.url"))
        ),
        "WARC-Refers-To-Date": F.when(is_revisit, F.col("first.date")),
        "Content-Type": F.when(is_http, "application/http; msgtype=response")
        .when(F.col("content_type").contains("/"), F.col("content_type"))
        .otherwise("application/octet-stream"),
    }
    block = F.when(is_revisit, F.col("http_head")).otherwise(
        F.concat("http_head", "payload")
    )
    return joined_df.select(
        F.map_from_arrays(F.lit(list(headers)), F.array(*headers.values())).alias(
            "headers"
        ),
        block.alias("block"),
    )


def _escape_uri(url: Column) -> Column:
    return F.replace(url, F.lit(" "), F.lit("%20"))


def _record_id(*key_columns: str) -> Column:
    """Build a name-based version 8 UUID in the URN format used for WARC record ids."""
    hex_digest = F.sha2(F.concat_ws("\n", *key_columns), 256)
    groups = (
        F.substring(hex_digest, 12 * i + 1, size)
        for i, size in enumerate((8, 4, 3, 3, 12))
    )
    return F.format_string("<urn:uuid:%s-%s-8%s-8%s-%s>", *groups)
