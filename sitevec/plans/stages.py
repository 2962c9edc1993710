"""The five stages of the load pipeline, which run standalone or chained by queue directories.

    read -[company]-> scrape -[embedding]-> embed -[vector]-> store vector -[metadata]-> store metadata

Each ``*_stage`` function takes its queue's records, from ``deliveries_to_records`` or
``queue_lines_to_records``, and handles both batch runs and streaming micro-batches. It writes a
``bad_messages`` table under the stage's name, plus a ``rejects`` table if it can drop records.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitevec.functions.companies import website_id
from sitevec.functions.order import position
from sitevec.operators.companies import clean_companies
from sitevec.operators.embedding import Embedder, embed_text
from sitevec.operators.fetch import RecordedWeb, Transport
from sitevec.operators.ingest import EMBED_FAILED, scrape_sites
from sitevec.operators.keyed import latest_by_key, prefilter_by_keys
from sitevec.operators.records import (
    provenance,
    to_vector_records,
    with_actions,
    classify_write_actions,
)
from sitevec.operators.skew import lookup
from sitevec.plans.uploads import accept_records
from sitevec.schemas import COMPANY_FIELDS
from sitevec.session import cached, run_concurrently
from sitevec.sources import csv_records, messages, uploads
from sitevec.sources.buckets import VERSION_SCHEMA, Buckets, UploadTable
from sitevec.sources.huge_csv import parse_or_defer
from sitevec.sources.inputs import read_deduplicated, read_repartitioned, read_table
from sitevec.sources.outputs import Outputs, Table, write_for_lookups
from sitevec.sources.stores import Stores

RECORD = ("delivery_id", "record_no")
FILE_RECORD = ("object_id", "record_no")


def read_stage(notices: DataFrame, objects: DataFrame, out: Outputs) -> DataFrame:
    """Publish a cleaned company message for each record in the notified CSV file versions.

    Each version is read once, even if several notifications resolve to it. Returns the published
    lines.
    """
    stage_out = out.child("read")
    with cached(uploads.decode_file_events(notices)) as events:
        resolved = _resolve_notices(events, objects, stage_out)
        files = objects.join(
            resolved.select("object_id").distinct(), "object_id", "left_semi"
        )
        records = clean_companies(csv_records.read_companies(files))
        unreadable = csv_records.unreadable_files(csv_records.inspect_files(files))
        lines, _ = run_concurrently(
            out.spark,
            lambda: messages.write_messages(records, out, "company", FILE_RECORD),
            lambda: stage_out.save("unreadable_files", unreadable),
        )
    return lines


def read_bucket_stage(
    notices: DataFrame, buckets: Buckets | UploadTable, out: Outputs
) -> DataFrame:
    """Like ``read_stage``, but for one micro-batch of notifications about files in buckets."""
    stage_out = out.child("read")
    with announced_files(notices, buckets, stage_out) as parsed:
        records = clean_companies(accept_records(parsed, stage_out))
    return messages.write_messages(records, out, "company", FILE_RECORD)


@contextmanager
def announced_files(
    notices: DataFrame, buckets: Buckets | UploadTable, own: Outputs
) -> Iterator[DataFrame]:
    """Yield the ``parse_or_defer`` rows for the file versions first seen in this micro-batch.

    Only the object keys in the notifications are looked up. The ``opened`` table tracks versions
    across batches for deduplication.
    """
    with cached(uploads.decode_file_events(notices.distinct())) as events:
        keys = _filter_csv_events(events).select("bucket_name", "object_key").distinct()
        versions = own.save("versions", buckets.versions(keys))
        objects = versions.withColumn("uploaded_at", F.col("held_since"))
        resolved = _resolve_notices(events, objects, own)
    notified_versions = versions.join(
        resolved, [*keys.columns, "object_id"], "left_semi"
    )
    writer = partial(write_for_lookups, key="object_id")
    opened_table = Table(own.spark, own.path("opened"), VERSION_SCHEMA, writer=writer)
    seen_versions = prefilter_by_keys(
        opened_table.read(), notified_versions, "object_id"
    )
    new_versions = notified_versions.join(
        seen_versions, ["object_id", "path", "n_bytes"], "left_anti"
    )
    with cached(buckets.open(opened_table.append(new_versions, own.label))) as files:
        yield parse_or_defer(files)


def _filter_csv_events(events: DataFrame) -> DataFrame:
    return events.filter(F.col("object_key").endswith(csv_records.CSV_SUFFIX))


def _resolve_notices(events: DataFrame, objects: DataFrame, own: Outputs) -> DataFrame:
    """Resolve CSV events to file versions, saving invalid and unmatched ones to ``bad_notices``."""
    resolved = own.save(
        "notices", uploads.resolve_versions(_filter_csv_events(events), objects)
    )
    unmatched = resolved.filter(F.col("object_id").isNull()).withColumn(
        "status", F.lit("no_file")
    )
    bad_notices = events.filter(F.col("status") != "ok").unionByName(
        unmatched.drop("object_id")
    )
    own.save("bad_notices", bad_notices.withColumnRenamed("status", "reason"))
    return resolved


def scrape_stage(records: DataFrame, out: Outputs, transport: Transport) -> DataFrame:
    """Fetch each queued website once, and publish the companies that have enough text.

    Returns the published lines.
    """
    stage_out = out.child("scrape")
    with _parse_and_quarantine(records, "company", stage_out) as companies:
        sites = scrape_sites(companies.select("company_website").distinct(), transport)
        texts = stage_out.save("sites", sites).select(
            "company_website", "scraped_text", "failure"
        )
        scraped = lookup(companies, texts, ["company_website"], "position")
        has_failed = F.col("failure").isNotNull()
        rejects = scraped.filter(has_failed).select(
            *RECORD, *COMPANY_FIELDS, F.col("failure").alias("reason")
        )
        lines, _ = run_concurrently(
            out.spark,
            lambda: messages.write_messages(
                scraped.filter(~has_failed), out, "embedding"
            ),
            lambda: stage_out.save("rejects", rejects),
        )
    return lines


def embed_stage(records: DataFrame, out: Outputs, embedder: Embedder) -> DataFrame:
    """Embed each queued text, publish the vectors without text, and return the embedded rows."""
    stage_out = out.child("embed")
    with _parse_and_quarantine(records, "embedding", stage_out) as scraped:
        replies = stage_out.save(
            "replies", embed_text(scraped, embedder).drop("scraped_text")
        )
    embedded = replies.filter(F.col("embeddings").isNotNull())
    rejects = replies.filter(F.col("embeddings").isNull()).select(
        *RECORD, *COMPANY_FIELDS, F.lit(EMBED_FAILED).alias("reason"), "embed_error"
    )
    run_concurrently(
        out.spark,
        lambda: messages.write_messages(embedded, out, "vector"),
        lambda: stage_out.save("rejects", rejects),
    )
    return embedded


def store_vector_stage(records: DataFrame, out: Outputs, stores: Stores) -> DataFrame:
    """Upsert the latest queued vector for each website, then publish every record's metadata.

    Nothing is published unless the upsert succeeds. Returns the written records.
    """
    with _parse_and_quarantine(
        records, "vector", out.child("store_vector")
    ) as embedded:
        latest = latest_by_key(embedded, ["company_website"], *RECORD)
        written = stores.upsert_vectors(to_vector_records(latest, "queues"), out.label)
        messages.write_messages(
            embedded.withColumn("id", website_id("company_website")), out, "metadata"
        )
    return written


def store_metadata_stage(records: DataFrame, out: Outputs, stores: Stores) -> DataFrame:
    """Upsert the latest queued metadata for each id as is, and return the written records."""
    with _parse_and_quarantine(
        records, "metadata", out.child("store_metadata")
    ) as metadata:
        latest = latest_by_key(metadata, ["id"], *RECORD)
        updates = latest.select("id", *COMPANY_FIELDS, provenance(latest, "queues"))
        return stores.upsert_metadata(updates, out.label)


@contextmanager
def _parse_and_quarantine(
    records: DataFrame, queue: str, own: Outputs
) -> Iterator[DataFrame]:
    """Parse a queue's records once, quarantine the invalid messages and yield the valid ones."""
    parsed = messages.parse_bodies(records, queue)
    is_ok = F.col("status") == "ok"
    raw_columns = {name: F.when(~is_ok, F.col(name)) for name in ("body", "raw_text")}
    with cached(parsed.withColumns(raw_columns)) as cached_df:
        own.save("bad_messages", messages.bad_messages(cached_df))
        provenance_columns = {
            "position": position(*RECORD),
            "entry_queue": F.col("queue_name"),
        }
        yield cached_df.filter(is_ok).drop("status", *raw_columns).withColumns(
            provenance_columns
        )


def csv_to_company_messages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    queues_dir: str | None = None,
) -> DataFrame:
    """Stage 1: publish one cleaned company message per record in each notified CSV file.

    A notification resolves to the version of its object key that was current when it was received.
    Invalid notifications and unreadable files are quarantined under ``read``.
    """
    notices = read_deduplicated(spark, data_dir, "upload_notices")
    objects = read_repartitioned(spark, data_dir, "csv_objects")
    out = Outputs.of("csv_to_company_messages", spark, out_dir, queues_dir)
    return to_file_records(read_stage(notices, objects, out))


def to_file_records(lines: DataFrame) -> DataFrame:
    """Convert company queue lines back to their source file records."""
    published = _parse_lines(lines, "company")
    return published.select(
        F.col("delivery_id").alias("object_id"), "record_no", *COMPANY_FIELDS
    )


def scrape_company_messages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    queues_dir: str | None = None,
) -> DataFrame:
    """Stage 2: scrape each queued company's website and return the companies with enough text.

    URLs are fetched as given, without normalization. Redelivered messages are not deduplicated.
    """
    transport = RecordedWeb(read_table(spark, data_dir, "site_responses"))
    out = Outputs.of("scrape_company_messages", spark, out_dir, queues_dir)
    lines = scrape_stage(_read_backlog(spark, data_dir, "company"), out, transport)
    return _parse_lines(lines, "embedding").select(
        *RECORD, *COMPANY_FIELDS, "scraped_text"
    )


def embed_scraped_messages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    embedder: Embedder = Embedder(),
    queues_dir: str | None = None,
) -> DataFrame:
    """Stage 3: truncate each queued text to the token limit and embed it as a unit vector.

    This stage has no minimum length check. If the model rejects a text, only that record fails.
    """
    records = _read_backlog(spark, data_dir, "embedding")
    truncated = (F.col("n_tokens") > embedder.max_tokens).alias("truncated")
    out = Outputs.of("embed_scraped_messages", spark, out_dir, queues_dir)
    return embed_stage(records, out, embedder).select(
        *RECORD, *COMPANY_FIELDS, "n_tokens", truncated, "embeddings"
    )


def store_vector_messages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stores_dir: str | None = None,
    queues_dir: str | None = None,
) -> DataFrame:
    """Stage 4: upsert the queued vectors and return the vector store with each id's write action.

    A website's latest delivery replaces its entire record, and its vector is stored unmodified.
    ``action`` is ``inserted``, ``replaced`` or ``untouched``.
    """
    out = Outputs.of("store_vector_messages", spark, out_dir, queues_dir)
    stores = Stores.under(out, stores_dir, origin=data_dir)
    existing = stores.vectors.read()
    written = store_vector_stage(_read_backlog(spark, data_dir, "vector"), out, stores)
    actions = out.save("actions", classify_write_actions(written, existing))
    return with_actions(stores.vectors.read(), actions).select(
        "id", F.col("values").alias("embedding"), "metadata.*", "action"
    )


def store_metadata_messages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stores_dir: str | None = None,
) -> DataFrame:
    """Stage 5: upsert the queued metadata and return the store with each id's write action.

    Records are keyed by the id in the message, and incoming nulls overwrite stored values.
    """
    out = Outputs.of("store_metadata_messages", spark, out_dir)
    stores = Stores.under(out, stores_dir, origin=data_dir)
    existing = stores.metadata.read()
    written = store_metadata_stage(
        _read_backlog(spark, data_dir, "metadata"), out, stores
    )
    actions = out.save("actions", classify_write_actions(written, existing))
    return with_actions(stores.metadata.read(), actions).drop("provenance")


def _read_backlog(spark: SparkSession, data_dir: str, queue: str) -> DataFrame:
    return messages.deliveries_to_records(
        read_repartitioned(spark, data_dir, "queue_deliveries"), queue
    )


def _parse_lines(lines: DataFrame, queue: str) -> DataFrame:
    return messages.parse_bodies(messages.queue_lines_to_records(lines), queue)
