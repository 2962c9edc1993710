"""Streaming jobs over raw company list rows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sitevec.functions.order import position
from sitevec.operators.embedding import Embedder
from sitevec.operators.fetch import StoredCrawl, Transport
from sitevec.plans.loads import load_rows, get_stored_companies
from sitevec.sources.inputs import read_table
from sitevec.sources.outputs import Outputs
from sitevec.sources.stores import Stores
from sitevec.streaming.runs import backfill, start_foreach_batch


def start_row_loading(
    rows: DataFrame,
    stores: Stores,
    out: Outputs,
    transport: Transport,
    embedder: Embedder = Embedder(),
    interval: str | None = None,
) -> StreamingQuery:
    """Start the full load pipeline on a stream of company rows.

    For each company, the row with the highest ``seq`` is kept regardless of arrival order.
    """

    def load_batch(batch_df: DataFrame, label: str) -> None:
        load_rows(batch_df, "lists", stores, out.for_batch(label), transport, embedder)

    with_position = rows.withColumn("position", position("seq"))
    return start_foreach_batch(
        with_position, load_batch, out.path("checkpoints/rows"), interval
    )


def ingest_lists_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stores_dir: str | None = None,
    embedder: Embedder = Embedder(),
) -> DataFrame:
    """Ingest company rows as a stream using the stored crawl, and return the stored companies."""
    out = Outputs.of("ingest_lists_stream", spark, out_dir)
    stores = Stores.under(out, stores_dir)
    transport = StoredCrawl(
        read_table(spark, data_dir, "site_responses"), selective=True
    )
    start_query = partial(
        start_row_loading, stores=stores, transport=transport, embedder=embedder
    )
    backfill(start_query, out, company_rows=read_table(spark, data_dir, "company_rows"))
    return get_stored_companies(stores)
