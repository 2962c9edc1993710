"""Helpers for starting streaming queries and backfilling them from stored tables."""

import uuid
from collections.abc import Callable, Iterator
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from sitevec.operators.keyed import prefilter_by_keys, split_by_range
from sitevec.session import cached, run_concurrently, preferring, ship_package
from sitevec.sources.inputs import stream_table
from sitevec.sources.outputs import Outputs, Table, write_for_lookups
from sitevec.sources.uploads import land_uploads, small_file_settings

# A backfill splits each table into this many batches and stops its streams after each one.
N_BACKFILL_BATCHES = 2

# State grows with the data, so keep it on executor disks and checkpoint only the changelog.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def writer(
    stream: DataFrame, checkpoint: str, interval: str | None
) -> DataStreamWriter:
    """Return a checkpointed writer triggered every ``interval``, or by ``availableNow`` if unset."""
    ship_package(stream.sparkSession)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return stream.writeStream.option("checkpointLocation", checkpoint).trigger(
        **trigger
    )


def start_foreach_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, str], Any],
    checkpoint: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``handler(batch_df, batch_label)`` for every micro-batch.

    The label is stable when a batch is replayed and changes with a new checkpoint. Table writes
    are idempotent per label, which gives a handler with several outputs exactly-once semantics.

    Spark creates a new session each time a query starts, which would spawn its own Python workers
    alongside the idle ones from earlier runs. To avoid this, batches are passed to the handler in
    the caller's session.
    """
    spark = stream.sparkSession
    global_temp_db = spark.conf.get("spark.sql.globalTempDatabase")

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if query_id is None:
            raise RuntimeError("a micro-batch must run on its stream's own thread")
        view_name = f"batch_{uuid.uuid4().hex}"
        batch_df.createGlobalTempView(view_name)
        try:
            handler(
                spark.table(f"{global_temp_db}.{view_name}"), f"{query_id}-{batch_id}"
            )
        finally:
            spark.catalog.dropGlobalTempView(view_name)

    stream_writer = writer(stream, checkpoint, interval).outputMode(output_mode)
    return stream_writer.foreachBatch(handle_batch).start()


def start_stateful_foreach_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, str], Any],
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Run ``start_foreach_batch`` on a stateful stream in update mode.

    State is only committed when the batch is evaluated. Each batch is therefore cached for the
    handler and fully materialized, even on a replay where the handler has nothing left to write.
    """

    def handle_and_materialize(batch_df: DataFrame, batch_label: str) -> None:
        with cached(batch_df):
            handler(batch_df, batch_label)
            batch_df.write.format("noop").mode("append").save()

    with preferring(stream.sparkSession, ROCKSDB_STATE_SETTINGS):
        return start_foreach_batch(
            stream, handle_and_materialize, checkpoint, interval, "update"
        )


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise."""
    try:
        running = list(queries)
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()


def get_period_log(out: Outputs, name: str, schema: StructType) -> Table:
    """Return a log table optimized for lookups by ``period``, a time bucket index (e.g. hourly)."""
    return Table(
        out.spark,
        out.path(name),
        schema,
        writer=partial(write_for_lookups, key="period"),
    )


def read_log_periods(log: Table, keys_df: DataFrame) -> DataFrame:
    """Return the rows of a period log that match ``keys_df`` on ``period`` and its other columns.

    The period filter is pushed down to the scan, so a row that arrives days late only causes its
    own period to be reread.
    """
    pruned_df = prefilter_by_keys(
        log.read(), keys_df.select("period").distinct(), "period"
    )
    return pruned_df.join(keys_df.distinct(), keys_df.columns, "left_semi")


def get_inbox_path(out: Outputs, table_name: str) -> str:
    """Return the directory where a backfill stages an input table."""
    return out.path(f"inbox/{table_name}")


def deliver_batches(out: Outputs, **tables: DataFrame) -> Iterator[bool]:
    """Write tables to their inboxes in batches, yielding after each whether it was the last.

    Each table is split by ranges of its first column, which increases with arrival order. A rerun
    only writes rows whose value in that column is not yet in the inbox.
    """
    spark = out.spark
    inboxes = {name: Table(spark, get_inbox_path(out, name)) for name in tables}
    batches = {
        name: split_by_range(
            inboxes[name].lacking(df, df.columns[0]), df.columns[0], N_BACKFILL_BATCHES
        )
        for name, df in tables.items()
    }

    def write_batch(name: str, index: int) -> None:
        if name == "csv_objects":
            land_uploads(batches[name][index], get_inbox_path(out, name))
        else:
            inboxes[name].append(batches[name][index])

    with preferring(spark, small_file_settings(spark)):
        for index in range(N_BACKFILL_BATCHES):
            run_concurrently(
                spark, *[partial(write_batch, name, index) for name in tables]
            )
            yield index == N_BACKFILL_BATCHES - 1


def backfill(
    start: Callable[..., StreamingQuery], out: Outputs, **tables: DataFrame
) -> None:
    """Replay stored tables through the streaming job started by ``start(*streams, out=out)``.

    For each batch, the job restarts from its checkpoint, processes the available data and stops.
    """
    for _ in deliver_batches(out, **tables):
        streams = [
            stream_table(out.spark, get_inbox_path(out, name), name) for name in tables
        ]
        await_all(start(*streams, out=out))
