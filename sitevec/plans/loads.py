"""End-to-end loads from uploaded lists into both stores, tracking the outcome of every row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitevec.functions.companies import website_id
from sitevec.functions.order import position
from sitevec.operators import ingest
from sitevec.operators.companies import with_canonical_website
from sitevec.operators.embedding import Embedder
from sitevec.operators.fetch import RecordedWeb, StoredCrawl, Transport
from sitevec.operators.records import (
    to_vector_records,
    with_actions,
    classify_write_actions,
)
from sitevec.plans.uploads import accept_records
from sitevec.schemas import COMPANY_FIELDS
from sitevec.session import run_concurrently
from sitevec.sources.huge_csv import parse_or_defer
from sitevec.sources.inputs import read_repartitioned, read_table
from sitevec.sources.outputs import Outputs
from sitevec.sources.stores import Stores
from sitevec.sources.uploads import land_uploads, read_uploads


def load_rows(
    rows: DataFrame,
    feed: str,
    stores: Stores,
    out: Outputs,
    transport: Transport,
    embedder: Embedder = Embedder(),
) -> DataFrame:
    """Load raw company rows, which have a ``position`` in their ``feed``; return the site results.

    Results are staged in ``sites`` before any store is written, so fetching and embedding run only
    once. A site that fails keeps its existing record, and its rows are written to ``rejects``.
    Loads are idempotent, including reruns after a partial failure.
    Stores populated by a different embedder are rejected.
    """
    stores.bind_model(embedder)
    sites = out.save(
        "sites", ingest.ingest(rows, transport, embedder, "position", staged=True)
    )

    def save_rejects() -> None:
        out.save(
            "rejects",
            ingest.get_rejected_rows(ingest.label_outcomes(rows, sites, "position")),
        )

    records = to_vector_records(sites.filter(F.col("failure").isNull()), feed)
    run_concurrently(out.spark, lambda: stores.upsert(records, out.label), save_rejects)
    return sites


def load_files(
    parsed: DataFrame,
    stores: Stores,
    out: Outputs,
    transport: Transport,
    embedder: Embedder = Embedder(),
) -> DataFrame:
    """Load the output of ``parse_or_defer`` and return the site results.

    Later files and records take precedence.
    """
    # Files from the same millisecond may share an id, so break ties on a hash of the full path.
    row_position = position("object_id", F.xxhash64("object_key"), "record_no").alias(
        "position"
    )
    rows = accept_records(parsed, out).select(row_position, *COMPANY_FIELDS)
    return load_rows(rows, "files", stores, out, transport, embedder)


def load_folder(
    spark: SparkSession,
    uploads_dir: str,
    stores_dir: str,
    transport: Transport,
    embedder: Embedder = Embedder(),
    out_dir: str | None = None,
) -> Stores:
    """Load every CSV file under ``uploads_dir`` into the stores in ``stores_dir``."""
    stores = Stores(spark, stores_dir)
    out = Outputs.at(spark, out_dir)
    load_files(
        parse_or_defer(read_uploads(spark, uploads_dir)),
        stores,
        out,
        transport,
        embedder,
    )
    return stores


def get_stored_companies(stores: Stores) -> DataFrame:
    """Return the companies present in both stores, with the length of each vector's source text."""
    vectors = stores.vectors.read().select("id", F.col("values").alias("embedding"))
    metadata = stores.metadata.read().select(
        "id", *COMPANY_FIELDS, "provenance.text_chars", "provenance.n_tokens"
    )
    return metadata.join(vectors, "id")


def ingest_company_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stores_dir: str | None = None,
    embedder: Embedder = Embedder(),
) -> DataFrame:
    """Load the uploaded lists end to end and return the stored companies.

    The uploads are landed as files and loaded by ``load_folder``, replaying recorded responses
    instead of making HTTP requests.
    """
    out = Outputs.of("ingest_company_files", spark, out_dir)
    land_uploads(
        read_repartitioned(spark, data_dir, "csv_objects"), out.path("uploads")
    )
    transport = RecordedWeb(read_table(spark, data_dir, "site_responses"))
    paths = out.path("uploads"), stores_dir or out.path("stores")
    return get_stored_companies(
        load_folder(spark, *paths, transport, embedder, out.folder)
    )


def ingest_lists(
    spark: SparkSession, data_dir: str, embedder: Embedder = Embedder()
) -> DataFrame:
    """Dry-run a load from the stored crawl and return the record each listed site would get."""
    transport = StoredCrawl(read_table(spark, data_dir, "site_responses"))
    sites = ingest.ingest(
        read_table(spark, data_dir, "company_rows"), transport, embedder
    )
    return sites.filter(F.isnull("failure")).select(
        "id",
        *COMPANY_FIELDS,
        "text_chars",
        "n_tokens",
        F.col("embeddings").alias("embedding"),
    )


def ingest_into_existing_stores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stores_dir: str | None = None,
    embedder: Embedder = Embedder(),
) -> DataFrame:
    """Load the lists into existing stores using the stored crawl, and report the action per id.

    Returns the vector store. ``action`` is ``inserted``, ``replaced``, ``untouched`` for a site
    that was not listed, or ``kept_after_failure`` for a listed site that failed to load.
    """
    out = Outputs.of("ingest_into_existing_stores", spark, out_dir)
    stores = Stores.under(out, stores_dir, origin=data_dir)
    existing = stores.vectors.read()
    rows = read_table(spark, data_dir, "company_rows").withColumn(
        "position", position("seq")
    )
    transport = StoredCrawl(read_table(spark, data_dir, "site_responses"))
    sites = load_rows(rows, "lists", stores, out, transport, embedder)

    has_failed = F.col("failure").isNotNull()
    failure_actions = sites.filter(has_failed).select(
        "id", F.lit("kept_after_failure").alias("action")
    )
    actions = out.save(
        "actions",
        classify_write_actions(sites.filter(~has_failed), existing).unionByName(
            failure_actions
        ),
    )
    return with_actions(stores.vectors.read(), actions).select(
        "id", "metadata.*", F.col("values").alias("embedding"), "action"
    )


def ingest_outcomes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each listed row's outcome: stored, superseded by a later row, or a rejection reason.

    Writes the tables ``rejects``, with the rows' raw fields, and ``outcome_counts``.
    """
    out = Outputs.of("ingest_outcomes", spark, out_dir)
    outcomes = out.save("outcomes", _label_listed_rows(spark, data_dir))
    run_concurrently(
        spark,
        lambda: out.save("rejects", ingest.get_rejected_rows(outcomes)),
        lambda: out.save("outcome_counts", outcomes.groupBy("outcome").count()),
    )
    site = F.col("site")
    return outcomes.select(
        "seq",
        website_id(site).alias("id"),
        site.alias("company_website"),
        "text_chars",
        "outcome",
    )


def ingest_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each list, count the rows dropped at each stage and compute the searchable share.

    All lists are treated as one load, so a row can be superseded by a row in another list.
    Superseded rows still count as searchable, since their site is stored.
    """
    outcomes = (
        ingest.FETCH_FAILED,
        ingest.TEXT_TOO_SHORT,
        ingest.SUPERSEDED,
        ingest.STORED,
    )
    counts = [
        F.count_if(F.col("outcome") == outcome).alias(f"n_{outcome}")
        for outcome in outcomes
    ]
    searchable_share = (F.col("n_superseded") + F.col("n_stored")) / F.col("n_rows")
    return (
        _label_listed_rows(spark, data_dir)
        .groupBy("list_id")
        .agg(F.count("*").alias("n_rows"), *counts)
        .withColumn("searchable_share", searchable_share)
    )


def _label_listed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each listed row with its outcome, without calling the embedding model."""
    rows = read_table(spark, data_dir, "company_rows")
    sites = (
        with_canonical_website(rows)
        .groupBy("company_website")
        .agg(F.max("seq").alias("seq"))
    )
    transport = RecordedWeb(read_table(spark, data_dir, "site_responses"))
    return ingest.label_outcomes(rows, ingest.scrape_sites(sites, transport))
