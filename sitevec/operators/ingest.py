"""Ingest raw company rows in a single query plan, producing one embedded record or failure per site."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitevec.functions.companies import canonical_website
from sitevec.operators.companies import get_latest_companies
from sitevec.operators.embedding import Embedder, embed_text
from sitevec.operators.fetch import RetryPolicy, Transport, fetch_pages
from sitevec.operators.pages import MIN_TEXT_CHARS, extract_text, has_min_length
from sitevec.operators.skew import lookup
from sitevec.session import materialize

FETCH_FAILED = "fetch_failed"
TEXT_TOO_SHORT = "text_too_short"
EMBED_FAILED = "embed_failed"
SUPERSEDED = "superseded"
STORED = "stored"


def scrape_sites(
    sites: DataFrame,
    transport: Transport,
    policy: RetryPolicy = RetryPolicy(),
    min_chars: int = MIN_TEXT_CHARS,
) -> DataFrame:
    """Add ``scraped_text``, ``text_chars`` and ``failure``. Rows must be unique by website.

    ``failure`` is null if the site has enough text. ``text_chars`` is null if the fetch failed.
    """
    texts = extract_text(fetch_pages(sites, transport, policy))
    failure = F.when(~F.col("fetched"), FETCH_FAILED).when(
        ~has_min_length(min_chars), TEXT_TOO_SHORT
    )
    return texts.withColumns(
        {
            "text_chars": F.when(F.col("fetched"), F.length("scraped_text")),
            "failure": failure,
        }
    )


def ingest(
    raw_df: DataFrame,
    transport: Transport,
    embedder: Embedder = Embedder(),
    order_col: str = "seq",
    staged: bool = False,
) -> DataFrame:
    """Return each site's latest row by ``order_col``, cleaned, with ``embeddings`` or a ``failure``.

    Rows are deduplicated first, so each site is fetched and embedded only once. The rows and the
    responses are each shuffled once, by site; the remaining steps need no shuffle.

    Text extraction and embedding each use a Python worker per task. If ``staged``, the scraped
    text is materialized eagerly, so that one worker can run both steps in sequence.
    """
    scraped = scrape_sites(get_latest_companies(raw_df, order_col), transport)
    if staged:
        scraped = materialize(scraped, "texts")
    valid_text = F.when(F.col("failure").isNull(), F.col("scraped_text"))
    embedded = embed_text(scraped, embedder, valid_text).drop("scraped_text")
    embed_failure = F.when(F.col("embeddings").isNull(), EMBED_FAILED)
    return embedded.withColumn("failure", F.coalesce("failure", embed_failure))


def label_outcomes(
    raw_df: DataFrame, sites: DataFrame, order_col: str = "seq"
) -> DataFrame:
    """Join per-site results back to the raw rows, adding ``site``, ``text_chars`` and ``outcome``.

    Every row of a failed site gets that failure as its outcome. For other sites, the latest row is
    ``stored`` and the rest are ``superseded``.
    """
    results = sites.select(
        F.col("company_website").alias("site"),
        "text_chars",
        "failure",
        F.col(order_col).alias("_last"),
    )
    keyed_df = raw_df.withColumn("site", canonical_website("company_website"))
    success_outcome = F.when(F.col(order_col) == F.col("_last"), STORED).otherwise(
        SUPERSEDED
    )
    return (
        lookup(keyed_df, results, ["site"], order_col)
        .withColumn("outcome", F.coalesce("failure", success_outcome))
        .drop("failure", "_last")
    )


def get_rejected_rows(outcomes: DataFrame) -> DataFrame:
    """Return the labelled rows whose site was not stored, with ``outcome`` renamed to ``reason``."""
    rejected = outcomes.filter(~F.col("outcome").isin(STORED, SUPERSEDED))
    return rejected.withColumnRenamed("outcome", "reason")
