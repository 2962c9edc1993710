"""Landing directory I/O and event notification parsing for uploaded files."""

import re
from collections.abc import Iterable, Iterator
from itertools import chain, count, takewhile

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from sitevec import schemas
from sitevec.functions.json import parse_object, string_value
from sitevec.functions.order import time_sort_key, utc_date
from sitevec.functions.text import decode_object_key
from sitevec.operators.ordered import forward_fill
from sitevec.session import get_parallelism, preferring, ship_package
from sitevec.sources import files
from sitevec.sources.buckets import PATH_BITS, Buckets, new_file, open_versions
from sitevec.sources.csv_records import CSV_SUFFIX

_CSV_READ_OPTIONS = {"pathGlobFilter": f"*{CSV_SUFFIX}", "recursiveFileLookup": "true"}
_HIDDEN_NAME_PATTERN = re.compile(r"(?:^|/)(?:\.|_[^=/]*(?:/|$))")
_LANDED_NAME_PATTERN = r"/upload_(-?\d+)_(-?\d+)_[^/]*$"


def land_uploads(objects: DataFrame, folder: str) -> None:
    """Write a table of uploaded objects as files under ``folder``, from the executors.

    Files are named ``<day>/upload_<object id>_<upload time>_<key>``. Spark's file sources read each
    path only once and ignore names starting with ``_`` or ``.``; this naming makes every version of
    every key visible. They also skip zero-byte files, so an empty upload is written as one blank
    line and can still be reported. Writes are atomic and idempotent across task retries.
    """
    ship_package(objects.sparkSession)
    files.make_folder(objects.sparkSession, folder)
    root = files.qualify_path(objects.sparkSession, folder)
    sanitized_key = F.right(
        F.regexp_replace("object_key", "[^A-Za-z0-9.]", "-"), F.lit(100)
    )
    name_col = F.concat_ws(
        "_", F.lit("upload"), "object_id", F.unix_micros("uploaded_at"), sanitized_key
    )

    def write_partition(uploads: Iterable[Row]) -> None:
        for day, file_name, content in uploads:
            with new_file(f"{root}/{day}/{file_name}") as file:
                file.write(content or b"\n")

    objects.select(utc_date("uploaded_at"), name_col, "file_bytes").foreachPartition(
        write_partition
    )


def small_file_settings(spark: SparkSession) -> dict[str, str]:
    """Return Spark settings that pack many small files into each task.

    By default, Spark reads at most 32 files per task, and a stream launches a separate listing
    task for each new file.
    """
    return {
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            get_parallelism(spark)
        ),
    }


def read_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read ``*.csv`` files as ``object_id, object_key, uploaded_at, file_bytes``."""
    with preferring(spark, small_file_settings(spark)):
        visible_df = _to_uploads(
            spark.read.load(
                folder, "binaryFile", schemas.BINARY_FILE_SCHEMA, **_CSV_READ_OPTIONS
            )
        )
    if not (hidden_keys := list(_list_hidden_keys(spark, folder))):
        return visible_df
    hidden_keys_df = spark.createDataFrame(
        pa.table({"bucket_name": [""] * len(hidden_keys), "object_key": hidden_keys})
    )
    return visible_df.unionByName(
        open_versions(Buckets(folder).versions(hidden_keys_df))
    )


def _list_hidden_keys(spark: SparkSession, folder: str) -> Iterator[str]:
    """Recursively list the ``*.csv`` files that Spark's file sources skip as hidden paths."""
    paths_by_depth = (
        files.glob_paths(spark, folder, "/".join("*" * depth)) for depth in count(1)
    )
    keys = chain.from_iterable(takewhile(bool, paths_by_depth))
    return (
        key
        for key in keys
        if key.endswith(CSV_SUFFIX) and _HIDDEN_NAME_PATTERN.search(key)
    )


def stream_uploads(
    spark: SparkSession, folder: str, max_files: int = 100_000
) -> DataFrame:
    """Stream files that appear at new, non-hidden paths, up to ``max_files`` per micro-batch.

    To also pick up overwritten files and names starting with ``_``, consume their notifications.
    """
    reader = spark.readStream.option("maxFilesPerTrigger", max_files)
    # By default Spark ignores files a week older than the newest, which could drop late arrivals.
    reader = reader.option("maxFileAge", "36500d")
    return _to_uploads(
        reader.load(
            folder, "binaryFile", schemas.BINARY_FILE_SCHEMA, **_CSV_READ_OPTIONS
        )
    )


def _to_uploads(binary_files: DataFrame) -> DataFrame:
    """Parse the id and upload time from landed file names, falling back to modification time."""
    landed_id, landed_at = (
        F.regexp_extract("path", _LANDED_NAME_PATTERN, group).try_cast("long")
        for group in (1, 2)
    )
    path_hash = F.crc32(F.col("path").cast("binary")) % (1 << PATH_BITS)
    fallback_id = F.shiftleft(F.unix_millis("modificationTime"), PATH_BITS) + path_hash
    return binary_files.select(
        F.coalesce(landed_id, fallback_id).alias("object_id"),
        F.col("path").alias("object_key"),
        F.coalesce(F.timestamp_micros(landed_at), "modificationTime").alias(
            "uploaded_at"
        ),
        F.col("content").alias("file_bytes"),
        F.col("length").alias("n_bytes"),
    )


def decode_file_events(notifications: DataFrame) -> DataFrame:
    """Explode notifications into one row per file event, with its bucket and decoded key.

    Adds ``record_no, status, bucket_name, object_key``. A payload without records yields one row
    with ``record_no`` 0. That row, and any row missing a bucket or key, is a ``bad_message``.
    Only those rows retain the ``payload``, to avoid duplicating it for every record.
    """
    records = parse_object("payload", schemas.ENVELOPE_SCHEMA)["Records"]
    events = notifications.select(
        "*", F.posexplode_outer(records).alias("_index", "_element")
    )
    s3_event = F.col("_element").try_cast(schemas.FILE_EVENT_SCHEMA)["s3"]
    parsed = events.withColumns(
        {
            "_bucket": string_value(s3_event["bucket"]["name"]),
            "_key": string_value(s3_event["object"]["key"]),
        }
    )
    is_valid = F.col("_bucket").isNotNull() & F.col("_key").isNotNull()
    return parsed.withColumn("payload", F.when(~is_valid, F.col("payload"))).select(
        *notifications.columns,
        F.zeroifnull(F.col("_index") + 1).alias("record_no"),
        F.when(is_valid, "ok").otherwise("bad_message").alias("status"),
        F.when(is_valid, F.col("_bucket")).alias("bucket_name"),
        F.when(is_valid, decode_object_key(F.col("_key"))).alias("object_key"),
    )


def resolve_versions(events: DataFrame, objects: DataFrame) -> DataFrame:
    """As-of join each ``ok`` event to the ``object_id`` stored at its key when it was received.

    The id is null if no object existed at that time. File contents are not read.
    """
    join_keys = ["bucket_name", "object_key"]
    # On equal timestamps, uploads (0) sort before notifications (1).
    versions = objects.select(
        *join_keys,
        "object_id",
        time_sort_key("uploaded_at", F.lit(0), "object_id").alias("position"),
    )
    valid_events = events.filter(F.col("status") == "ok").withColumn(
        "position", time_sort_key("received_at", F.lit(1), "notice_id", "record_no")
    )
    timeline = valid_events.unionByName(versions, allowMissingColumns=True)
    resolved = forward_fill(timeline, join_keys, "object_id")
    return resolved.filter(F.col("status").isNotNull()).drop("position")
