"""Shared ARC and WARC helpers for reading length-prefixed records from plain or gzipped streams."""

import gzip
import io
import re
import zlib
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, DataType

from sitevec.llm.texts import iter_utf8_values
from sitevec.operators.batches import Batches, map_batches
from sitevec.schemas import LONG, STRING, make_struct
from sitevec.sources.buckets import resolve_file_system

# Tasks emit records in batches of about this size, regardless of the archive's uncompressed size.
BATCH_BYTES = 8 << 20

# An archive loaded as a single column value takes several times its size in memory.
MAX_WHOLE_BYTES = 128 << 20

_HTTP_HEAD = re.compile(rb"HTTP/\d[^\n]*+\n(?:(?!\r?\n)[^\n]*+\n)*+\r?\n")

Parser = Callable[[BinaryIO], Iterator[dict]]


def read_archive_files(
    spark: SparkSession,
    folder: str,
    pattern: str = "*",
    max_whole_bytes: int = MAX_WHOLE_BYTES,
) -> DataFrame:
    """Recursively read matching files of any size as ``path, content, open_by_path`` rows.

    Files larger than ``max_whole_bytes`` have null content. The parsing task streams them through
    PyArrow instead, which yields the same records but requires PyArrow to support the file system.
    """
    files_df = spark.read.load(
        folder, "binaryFile", recursiveFileLookup=True, pathGlobFilter=pattern
    )
    is_large = F.col("length") > max_whole_bytes
    small_files_df = files_df.where(~is_large).select(
        "path", "content", F.lit(False).alias("open_by_path")
    )
    return small_files_df.union(
        files_df.where(is_large).select("path", F.lit(None), F.lit(True))
    )


def parse_archives(archives: DataFrame, parse: Parser, **fields: DataType) -> DataFrame:
    """Parse ``path, content`` rows into records with ``path, offset``, the parser's ``fields``, and
    ``http_head, payload, error``. Offsets are in uncompressed bytes.

    Null or empty content yields no records, unless ``read_archive_files`` set ``open_by_path``.
    A corrupt gzip stream ends with an error row.
    """
    block_fields = {"http_head": BinaryType(), "payload": BinaryType()}
    schema = make_struct(
        path=STRING, offset=LONG, **fields, **block_fields, error=STRING
    )

    def parse_stream(stream: io.BufferedReader) -> Iterator[dict]:
        with stream:
            is_gzip = stream.peek(2).startswith(b"\x1f\x8b")
            try:
                yield from parse(gzip.open(stream) if is_gzip else stream)
            except (EOFError, gzip.BadGzipFile, zlib.error):
                yield {"error": "broken gzip stream"}

    def parse_batches(batches: Batches) -> Batches:
        rows = []
        buffered_bytes = 0
        arrow_schema = to_arrow_schema(schema)
        for batch in batches:
            for path, stream in _open_streams(batch):
                for record in parse_stream(stream):
                    rows.append(record | {"path": path})
                    buffered_bytes += 1024 + len(record.get("payload", b""))
                    if buffered_bytes > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    if ("open_by_path", "boolean") not in archives.dtypes:
        archives = archives.withColumn("open_by_path", F.lit(False))
    return map_batches(
        archives.select("path", "content", "open_by_path"), parse_batches, schema
    )


def _open_streams(
    batch: pa.RecordBatch,
) -> Iterator[tuple[str | None, io.BufferedReader]]:
    paths = batch["path"].to_pylist()
    open_by_path_flags = batch["open_by_path"].to_pylist()
    for path, content, open_by_path in zip(
        paths, iter_utf8_values(batch["content"]), open_by_path_flags
    ):
        if open_by_path:
            fs, fs_path = resolve_file_system(path)
            yield path, io.BufferedReader(fs.open_input_file(fs_path), BATCH_BYTES)
        else:
            yield path, io.BufferedReader(io.BytesIO(content))


def read_lines(stream: BinaryIO) -> Iterator[bytes]:
    """Iterate over lines from the current position, splitting any longer than ``BATCH_BYTES``."""
    return iter(lambda: stream.readline(BATCH_BYTES), b"")


def read_block(stream: BinaryIO, length: int, is_http: bool = True) -> dict:
    """Read ``length`` bytes as ``http_head`` and ``payload``, setting ``error`` if truncated."""
    chunks, remaining = [], length
    while remaining and (chunk := stream.read(min(remaining, BATCH_BYTES))):
        chunks.append(chunk)
        remaining -= len(chunk)
    block = b"".join(chunks)
    payload_start = match.end() if is_http and (match := _HTTP_HEAD.match(block)) else 0
    error = "cut-off record" if remaining else None
    return {
        "http_head": block[:payload_start],
        "payload": block[payload_start:],
        "error": error,
    }
