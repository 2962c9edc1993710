"""Streaming jobs over queue deliveries."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sitevec.operators.embedding import Embedder
from sitevec.operators.fetch import RecordedWeb, Transport
from sitevec.plans import stages
from sitevec.schemas import COMPANY_FIELDS, LONG, STRING, make_struct
from sitevec.sources import messages
from sitevec.sources.inputs import read_table, stream_table
from sitevec.sources.outputs import Outputs
from sitevec.sources.stores import Stores
from sitevec.streaming.runs import (
    deliver_batches,
    backfill,
    await_all,
    get_inbox_path,
    start_foreach_batch,
    start_stateful_foreach_batch,
)

DISTINCT_MESSAGE_SCHEMA = make_struct(
    queue_name=STRING, message_id=STRING, body=STRING, delivery_id=LONG
)

# Copies of a message are deduplicated within this many salt buckets first, then globally.
N_DEDUP_BUCKETS = 4096


def build_stage_starters(
    deliveries: DataFrame,
    stores: Stores,
    out: Outputs,
    transport: Transport,
    embedder: Embedder = Embedder(),
    interval: str | None = None,
) -> list[Callable[[], StreamingQuery]]:
    """Return a function that starts the query for each of the four queue stages, in order.

    A stage reads its own queue's deliveries and the directory written by the upstream stage. Each
    has its own checkpoint, so it can stop and resume independently. Records retain the position at
    which they entered the pipeline, and the stores keep the highest regardless of arrival order.
    """
    stores.bind_model(embedder)
    handlers = {
        "company": partial(stages.scrape_stage, transport=transport),
        "embedding": partial(stages.embed_stage, embedder=embedder),
        "vector": partial(stages.store_vector_stage, stores=stores),
        "metadata": partial(stages.store_metadata_stage, stores=stores),
    }

    def start_stage(queue: str) -> StreamingQuery:
        upstream_records = messages.stream_queue(
            out.spark, messages.get_queue_table(out, queue)
        )
        return start_foreach_batch(
            messages.deliveries_to_records(deliveries, queue).unionByName(
                upstream_records
            ),
            lambda records, label: handlers[queue](records, out.for_batch(label)),
            out.path(f"checkpoints/{queue}"),
            interval,
        )

    return [partial(start_stage, queue) for queue in handlers]


def drain_queues_with_restart(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stores_dir: str | None = None,
    embedder: Embedder = Embedder(),
    queues_dir: str | None = None,
) -> DataFrame:
    """Drain all four queues through the pipeline stages and return the metadata store's records.

    Stages run concurrently until the last batch of deliveries, then sequentially to finish
    draining. Each row includes the queue its record entered through and whether it has a vector.
    """
    out = Outputs.of("drain_queues_with_restart", spark, out_dir, queues_dir)
    stores = Stores.under(out, stores_dir, origin=data_dir)
    transport = RecordedWeb(
        read_table(spark, data_dir, "site_responses"), selective=True
    )
    for is_last in deliver_batches(
        out, queue_deliveries=read_table(spark, data_dir, "queue_deliveries")
    ):
        deliveries = stream_table(
            spark, get_inbox_path(out, "queue_deliveries"), "queue_deliveries"
        )
        starters = build_stage_starters(deliveries, stores, out, transport, embedder)
        if is_last:
            for start in starters:
                await_all(start())
        else:
            await_all(*[start() for start in starters])

    vector_ids = stores.vectors.read().select("id", F.lit(True).alias("has_vector"))
    metadata = stores.metadata.read().select(
        "id", *COMPANY_FIELDS, "provenance.entry_queue"
    )
    return metadata.join(vector_ids, "id", "left").fillna(False)


def start_deduplication(
    deliveries: DataFrame, out: Outputs, interval: str | None = None
) -> StreamingQuery:
    """Start a query that appends each message to ``messages`` once, however late duplicates arrive.

    The state stores a hash of each message rather than its body. Malformed envelopes and records
    are written to ``unreadable_records``.
    """
    is_readable = F.isnotnull("message_id") & F.isnotnull("body")
    dedup_key = F.when(
        is_readable, F.to_json(F.array("queue_name", "message_id", "body"))
    ).otherwise(F.concat_ws("/", "delivery_id", "record_no"))
    deduplicated = (
        messages.explode_envelopes(deliveries)
        .select(
            *DISTINCT_MESSAGE_SCHEMA.names,
            "record_no",
            "raw_text",
            F.unhex(F.sha2(dedup_key, 256)).alias("hash"),
            F.pmod(F.hash("delivery_id"), N_DEDUP_BUCKETS).alias("group"),
        )
        .dropDuplicates(["hash", "group"])
        .dropDuplicates(["hash"])
    )

    def write_batch(records: DataFrame, label: str) -> None:
        out.table("messages").append(
            records.filter(is_readable).to(DISTINCT_MESSAGE_SCHEMA), label
        )
        unreadable = records.filter(~is_readable).select(
            *stages.RECORD, "queue_name", "raw_text"
        )
        out.table("unreadable_records").append(unreadable, label)

    return start_stateful_foreach_batch(
        deduplicated, write_batch, out.path("checkpoints/messages"), interval
    )


def stream_distinct_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate at-least-once deliveries to avoid the cost of processing a message twice."""
    out = Outputs.of("stream_distinct_messages", spark, out_dir)
    deliveries = read_table(spark, data_dir, "queue_deliveries")
    backfill(start_deduplication, out, queue_deliveries=deliveries)
    return out.table("messages", DISTINCT_MESSAGE_SCHEMA).read()
