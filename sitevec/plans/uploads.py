"""Jobs that read and validate uploaded company lists and their notifications."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitevec.operators.keyed import latest_by_key
from sitevec.session import preferring
from sitevec.sources import csv_records, huge_csv, uploads
from sitevec.sources.inputs import read_deduplicated, read_repartitioned, read_table
from sitevec.sources.outputs import Outputs


def accept_records(parsed: DataFrame, out: Outputs) -> DataFrame:
    """Extract the company records from the output of ``parse_or_defer``.

    Unreadable files are recorded in the ``unreadable_files`` table. Both outputs are derived from
    the saved ``parsed_files`` table so that each file is opened only once.
    """
    with preferring(out.spark, uploads.small_file_settings(out.spark)):
        saved = out.save("parsed_files", parsed)
    if (parsed_huge_files := huge_csv.parse_deferred(saved)) is not None:
        non_deferred = saved.filter(F.col("status") != huge_csv.DEFERRED)
        saved = non_deferred.unionByName(
            out.save("parsed_huge_files", parsed_huge_files)
        )
    out.save("unreadable_files", csv_records.unreadable_files(saved))
    return csv_records.filter_company_records(saved)


def read_companies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read the raw company records from all uploaded CSV files, regardless of column layout.

    Uploads are written to a landing folder and read from there as files. Unreadable files are
    recorded in the ``unreadable_files`` table with the failure reason.
    """
    out = Outputs.of("read_companies", spark, out_dir)
    uploads.land_uploads(
        read_repartitioned(spark, data_dir, "csv_objects"), out.path("uploads")
    )
    files = uploads.read_uploads(spark, out.path("uploads"))
    return accept_records(huge_csv.parse_or_defer(files), out).drop(
        "uploaded_at", "object_key"
    )


def decode_file_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the bucket and decoded object key of each file in the upload notifications.

    Malformed notifications are also written to the ``bad_notices`` table with their payload.
    """
    events = uploads.decode_file_events(
        read_deduplicated(spark, data_dir, "upload_notices")
    )
    malformed = events.filter(F.col("status") != "ok").select(
        "notice_id", "record_no", "payload"
    )
    out = Outputs.of("decode_file_events", spark, out_dir)
    out.save("bad_notices", malformed)
    return events.select(
        "notice_id", "record_no", "status", "bucket_name", "object_key"
    )


def audit_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each upload's status and how many of its records have too few or too many fields.

    ``status`` takes the same values as in ``inspect_files``. Counts are null unless it is ``ok``.
    """
    parsed = csv_records.parse_files(read_repartitioned(spark, data_dir, "csv_objects"))
    is_readable = F.col("status") == "ok"
    surplus = F.col("surplus_fields")
    conditions = {
        "n_records": surplus.isNotNull(),
        "n_short": surplus < 0,
        "n_long": surplus > 0,
    }
    return parsed.groupBy("object_id", "status", "missing_columns").agg(
        *[
            F.when(is_readable, F.count_if(condition)).alias(name)
            for name, condition in conditions.items()
        ]
    )


def find_missed_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find CSV file versions with no matching notification and flag those since overwritten.

    The companies in these versions were never loaded. A notification matches only the version
    that was current for its object key when the notification was received.
    """
    objects = (
        read_table(spark, data_dir, "csv_objects")
        .drop("file_bytes")
        .filter(F.col("object_key").endswith(csv_records.CSV_SUFFIX))
    )
    events = uploads.decode_file_events(read_table(spark, data_dir, "upload_notices"))
    notified_ids = (
        uploads.resolve_versions(events, objects).select("object_id").distinct()
    )
    latest_versions = latest_by_key(
        objects, ["bucket_name", "object_key"], "uploaded_at", "object_id"
    )
    return (
        objects.join(notified_ids, "object_id", "left_anti")
        .join(
            latest_versions.select("object_id", F.lit(False).alias("overwritten")),
            "object_id",
            "left",
        )
        .fillna({"overwritten": True})
    )
