"""Streaming ingestion of CSV uploads, discovered by directory listing or by notifications."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType

from sitevec.functions.order import utc_date
from sitevec.operators.companies import clean_companies
from sitevec.operators.embedding import Embedder
from sitevec.operators.fetch import RecordedWeb, Transport
from sitevec.plans import stages
from sitevec.plans.loads import load_files, get_stored_companies
from sitevec.plans.uploads import accept_records
from sitevec.schemas import COMPANY_FIELDS, INT, LONG, STRING, make_struct
from sitevec.sources import huge_csv
from sitevec.sources.buckets import Buckets, UploadTable
from sitevec.sources.inputs import read_table, stream_table
from sitevec.sources.messages import get_queue_table
from sitevec.sources.outputs import Outputs, Table
from sitevec.sources.stores import Stores
from sitevec.sources.uploads import stream_uploads
from sitevec.streaming.runs import (
    deliver_batches,
    await_all,
    get_inbox_path,
    start_foreach_batch,
)

LANDED_COMPANY_SCHEMA = make_struct(
    object_id=LONG,
    record_no=INT,
    upload_day=DateType(),
    **dict.fromkeys(COMPANY_FIELDS, STRING)
)


def start_loading(
    spark: SparkSession,
    uploads_dir: str,
    stores_dir: str,
    checkpoint: str,
    out: Outputs,
    transport: Transport,
    embedder: Embedder = Embedder(),
    interval: str | None = None,
) -> StreamingQuery:
    """Run the full load pipeline on every CSV file that arrives under ``uploads_dir``.

    Each micro-batch is a regular ``load_files`` call. A record overwrites the stored one unless
    that came from a later file, so the result does not depend on file discovery order.
    """
    stores = Stores(spark, stores_dir)

    def load_batch(batch_df: DataFrame, batch_label: str) -> None:
        load_files(batch_df, stores, out.for_batch(batch_label), transport, embedder)

    parsed_df = huge_csv.parse_or_defer(stream_uploads(spark, uploads_dir))
    return start_foreach_batch(parsed_df, load_batch, checkpoint, interval)


def start_loading_from_notices(
    notices_dir: str,
    buckets: Buckets,
    stores_dir: str,
    checkpoint: str,
    out: Outputs,
    transport: Transport,
    embedder: Embedder = Embedder(),
    interval: str | None = None,
) -> StreamingQuery:
    """Run the full load on files named in notifications, including hidden or re-uploaded files.

    ``notices_dir`` receives Parquet files with the ``upload_notices`` schema.
    """
    stores = Stores(out.spark, stores_dir)

    def load_batch(batch_df: DataFrame, batch_label: str) -> None:
        with stages.announced_files(
            batch_df, buckets, out.for_batch(batch_label)
        ) as parsed_df:
            load_files(
                parsed_df, stores, out.for_batch(batch_label), transport, embedder
            )

    notices_df = stream_table(out.spark, notices_dir, "upload_notices")
    return start_foreach_batch(notices_df, load_batch, checkpoint, interval)


def start_queueing(
    notices_dir: str,
    buckets: Buckets | UploadTable,
    checkpoint: str,
    out: Outputs,
    interval: str | None = None,
) -> StreamingQuery:
    """Run only the first stage: enqueue the cleaned companies of each notified file version once.

    Records are appended to the company queue of ``out``, which is consumed by the stages from
    ``build_stage_starters``.
    """

    def enqueue_batch(batch_df: DataFrame, batch_label: str) -> None:
        stages.read_bucket_stage(batch_df, buckets, out.for_batch(batch_label))

    notices_df = stream_table(out.spark, notices_dir, "upload_notices")
    return start_foreach_batch(notices_df, enqueue_batch, checkpoint, interval)


def landed_companies(out: Outputs) -> Table:
    """Return the output table of ``start_landing``, partitioned by upload day."""

    def partition_by_day(df: DataFrame) -> DataFrameWriter:
        # Rebalance to write one file per day and batch, not per task; large days are still split.
        return df.hint("rebalance", "upload_day").write.partitionBy("upload_day")

    return Table(
        out.spark, out.path("companies"), LANDED_COMPANY_SCHEMA, writer=partition_by_day
    )


def start_landing(
    spark: SparkSession, uploads_dir: str, out: Outputs, interval: str | None = None
) -> StreamingQuery:
    """Append each new file's cleaned records to ``landed_companies`` exactly once.

    As in a full load, each file is read once regardless of size. Files that cannot be read are
    recorded in ``unreadable_files``.
    """

    def land_batch(batch_df: DataFrame, batch_label: str) -> None:
        companies_df = clean_companies(
            accept_records(batch_df, out.for_batch(batch_label))
        )
        dated_df = companies_df.withColumn("upload_day", utc_date("uploaded_at"))
        landed_companies(out).append(
            dated_df.select(LANDED_COMPANY_SCHEMA.names), batch_label
        )

    parsed_df = huge_csv.parse_or_defer(stream_uploads(spark, uploads_dir))
    return start_foreach_batch(
        parsed_df, land_batch, out.path("checkpoints/companies"), interval
    )


def stream_companies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest each CSV upload exactly once into a cleaned table partitioned by upload day."""
    out = Outputs.of("stream_companies", spark, out_dir)
    for _ in deliver_batches(
        out, csv_objects=read_table(spark, data_dir, "csv_objects")
    ):
        await_all(start_landing(spark, get_inbox_path(out, "csv_objects"), out))
    return landed_companies(out).read().select(LANDED_COMPANY_SCHEMA.names)


def stream_upload_notices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    queues_dir: str | None = None,
) -> DataFrame:
    """Process upload notifications across restarts and return the resulting company queue.

    An as-of join with the uploads resolves each object key to the version that was current when
    the notification was received. Only those versions are read, and each is enqueued once even if
    several notifications refer to it.
    """
    out = Outputs.of("stream_upload_notices", spark, out_dir, queues_dir)
    buckets = UploadTable(
        read_table(spark, data_dir, "csv_objects"), out.path("buckets")
    )
    stream_args = (
        get_inbox_path(out, "upload_notices"),
        buckets,
        out.path("checkpoints/notices"),
    )
    for _ in deliver_batches(
        out, upload_notices=read_table(spark, data_dir, "upload_notices")
    ):
        await_all(start_queueing(*stream_args, out))
    return stages.to_file_records(get_queue_table(out, "company").read())


def ingest_company_files_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stores_dir: str | None = None,
    embedder: Embedder = Embedder(),
) -> DataFrame:
    """Load uploads incrementally across restarts and return the stored companies."""
    out = Outputs.of("ingest_company_files_stream", spark, out_dir)
    transport = RecordedWeb(
        read_table(spark, data_dir, "site_responses"), selective=True
    )
    stores_dir = stores_dir or out.path("stores")
    paths = get_inbox_path(out, "csv_objects"), stores_dir, out.path("checkpoints/load")
    for _ in deliver_batches(
        out, csv_objects=read_table(spark, data_dir, "csv_objects")
    ):
        await_all(start_loading(spark, *paths, out, transport, embedder))
    return get_stored_companies(Stores(spark, stores_dir))
