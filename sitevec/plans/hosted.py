"""Jobs that call external services. Each persists its result to avoid repeating paid calls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitevec.functions.companies import website_id
from sitevec.functions.vectors import MODEL_DIMS
from sitevec.operators.companies import distinct_websites
from sitevec.operators.embedding import Embedder, embed_text
from sitevec.operators.export import Sink, push_records
from sitevec.operators.fetch import LiveWeb, fetch_pages
from sitevec.operators.records import invalid_writes
from sitevec.operators.retry import RetryPolicy
from sitevec.plans.upkeep import latest_vector_records
from sitevec.schemas import COMPANY_FIELDS
from sitevec.sources.hosted import TEXTS_PER_REQUEST, HostedModel
from sitevec.sources.inputs import read_deduplicated, read_table
from sitevec.sources.outputs import Outputs


def fetch_live_pages(
    spark: SparkSession, data_dir: str, transport: LiveWeb, out_dir: str | None = None
) -> DataFrame:
    """Fetch every listed website over HTTP, with retries, and write the ``pages`` table."""
    sites = distinct_websites(read_table(spark, data_dir, "company_rows"))
    out = Outputs.of("fetch_live_pages", spark, out_dir)
    pages = out.save("pages", fetch_pages(sites, transport))
    return pages.select(
        "company_website",
        "fetched",
        "attempts",
        "waited_s",
        "status_code",
        "error_text",
        "html",
    )


def embed_with_hosted_model(
    spark: SparkSession,
    data_dir: str,
    model: HostedModel,
    out_dir: str | None = None,
    retries: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Embed each truncated text at the model's full dimension and write the ``replies`` table.

    If a text still fails after all retries, its row records the error; other rows are unaffected.
    """
    embedder = Embedder(
        model, dims=MODEL_DIMS, batch_size=TEXTS_PER_REQUEST, retries=retries
    )
    scraped = read_deduplicated(spark, data_dir, "scraped_companies")
    embedded = embed_text(scraped, embedder).select(
        "seq",
        *COMPANY_FIELDS,
        "n_tokens",
        F.col("embeddings").alias("embedding"),
        F.isnull("embeddings").alias("failed"),
        F.col("embed_error").alias("error_text"),
    )
    out = Outputs.of("embed_with_hosted_model", spark, out_dir)
    return out.save("replies", embedded)


def push_to_hosted_stores(
    spark: SparkSession,
    data_dir: str,
    vector_sink: Sink,
    metadata_sink: Sink,
    out_dir: str | None = None,
    retries: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Push each site's latest vector and metadata to the hosted stores and report failed writes.

    The ``push_report`` table has one row per sent or invalid record. Its ``outcome`` is
    ``stored``, ``invalid``, ``vector_lost`` (neither store was written) or ``metadata_lost``.
    """
    embedded = read_table(spark, data_dir, "embedded_companies")
    sent = push_records(
        latest_vector_records(embedded), vector_sink, metadata_sink, retries
    ).select(
        F.col("provenance.position")[0].alias("seq"),
        "id",
        "metadata.company_website",
        "outcome",
        "error_text",
    )
    invalid = invalid_writes(embedded).select(
        "seq",
        website_id("company_website").alias("id"),
        "company_website",
        F.lit("invalid").alias("outcome"),
        F.col("reason").alias("error_text"),
    )
    out = Outputs.of("push_to_hosted_stores", spark, out_dir)
    return out.save("push_report", sent.unionByName(invalid.distinct()))
