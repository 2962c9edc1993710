"""Reader and writer for WARC 1.1 files (ISO 28500)."""

import gzip
import re
from collections.abc import Iterator
from itertools import takewhile
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from sitevec.llm.archives import parse_archives, read_block, read_lines
from sitevec.llm.texts import iter_utf8_values
from sitevec.operators.batches import Batches, map_batches
from sitevec.schemas import STRING
from sitevec.sources import files

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CRLF = "\r\n"


def labelled_digest(content: Column) -> Column:
    """Return the lowercase hex SHA-256 digest, prefixed with ``sha256:``."""
    return F.concat(F.lit("sha256:"), F.sha2(content, 256))


def write_warc(
    records_df: DataFrame,
    output_dir: str,
    records_per_file: int = 10_000,
    compression_level: int = 1,
) -> None:
    """Write rows of ``headers`` (a map) and ``block`` to a new directory as ``*.warc.gz`` files.

    Block digest and content length headers are added. Null headers are omitted, line breaks in
    header values become spaces, and a null block is written as empty. Each record is a separate
    gzip member, as archive tools expect. Files are committed by Spark's text writer, so failed
    tasks leave no partial output.
    """

    def compress(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                records = iter_utf8_values(batch["value"].slice(start, 256))
                yield pa.record_batch(
                    {
                        "value": [
                            _gzip_member(record, compression_level)
                            for record in records
                        ]
                    }
                )

    block = F.coalesce("block", F.lit(b""))
    header_lines = F.transform(
        F.map_entries("headers"),
        lambda field: F.concat(
            field["key"], F.lit(": "), F.translate(field["value"], CRLF, "  ")
        ),
    )
    header = F.concat_ws(
        CRLF,
        F.lit("WARC/1.1"),
        header_lines,
        F.concat(F.lit("WARC-Block-Digest: "), labelled_digest(block)),
        F.concat(F.lit("Content-Length: "), F.length(block), F.lit(2 * CRLF)),
    )
    serialized = F.concat(header.cast("binary"), block, F.lit(2 * CRLF.encode())).alias(
        "value"
    )
    compressed_df = map_batches(records_df.select(serialized), compress, "value binary")
    writer = compressed_df.select(F.col("value").cast("string")).write
    writer.option("maxRecordsPerFile", records_per_file).text(
        output_dir, "none", lineSep="\0"
    )
    for name in files.glob_paths(
        spark := records_df.sparkSession, output_dir, "part-*.txt"
    ):
        files.rename(
            spark,
            f"{output_dir}/{name}",
            f"{output_dir}/{name.removesuffix('.txt')}.warc.gz",
        )


def _gzip_member(content: bytes, compression_level: int) -> bytes:
    """Gzip the content and drop the final zero byte, which the writer's line separator restores.

    That byte is the most significant byte of the uncompressed size. If it is non-zero, an empty
    gzip member is appended first so that the output still ends in zero.
    """
    member = gzip.compress(content, compression_level, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def read_warc(archives: DataFrame) -> DataFrame:
    """Parse ``path, content`` archives into ``path, offset, headers, http_head, payload, error``.

    Returns one row per record. Header names are lowercased, and a repeated header keeps its last
    value. Each malformed section yields one error row, and parsing resumes at the next record.
    """
    return parse_archives(archives, _records, headers=MapType(STRING, STRING))


def _records(stream: BinaryIO) -> Iterator[dict]:
    lines, resyncing = read_lines(stream), False
    for first_line in lines:
        if first_line.isspace():
            continue
        offset = stream.tell() - len(first_line)
        headers = _parse_headers(lines) if first_line.startswith(b"WARC/") else {}
        if (length := headers.get("content-length", "")).isdecimal() and len(
            length
        ) < 19:
            is_http = headers.get("content-type", "").startswith("application/http")
            yield {
                "offset": offset,
                "headers": headers,
                **read_block(stream, int(length), is_http),
            }
            resyncing = False
        elif not resyncing:
            yield {"offset": offset, "error": "bad record header"}
            resyncing = True


def _parse_headers(lines: Iterator[bytes]) -> dict[str, str]:
    header_text = b"".join(takewhile(bytes.strip, lines)).decode(errors="replace")
    fields = (
        line.partition(":")
        for line in re.sub(r"\r?\n[ \t]+", " ", header_text).split("\n")
    )
    return {name.lower(): value.strip() for name, colon, value in fields if colon}
