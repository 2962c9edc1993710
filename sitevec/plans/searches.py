"""Exact vector searches. Each scans its candidates once, multiplying them by a query matrix."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitevec.functions.companies import (
    MISSING,
    SIZE_BANDS,
    canonical_website,
    website_id,
)
from sitevec.functions.vectors import MODEL_DIMS, is_finite, l2_normalize, max_abs
from sitevec.models.hashing import WordHashModel
from sitevec.operators import search
from sitevec.operators.embedding import Embedder, embed_text
from sitevec.operators.fetch import StoredCrawl
from sitevec.operators.ingest import ingest
from sitevec.plans.texts import latest_texts
from sitevec.schemas import COMPANY_FIELDS
from sitevec.session import materialize
from sitevec.sources.inputs import read_table

# Minimum similarity score for a company to count towards a search's market size.
MATCH_SCORE = 0.5

# Truncated dimensions whose search results are compared with the full-dimension results.
TRIAL_DIMS = (64, 128, 256, 512)

PEERS = 5
WORD_EMBEDDER = Embedder(WordHashModel())


def build_vector_queries(requests: DataFrame) -> DataFrame:
    """Build a query, with ``k`` and allowed filter values, per request with a usable vector."""
    return search.filter_usable_vectors(requests, "query_vector").select(
        F.col("request_id").alias("query_id"),
        "vector",
        search.resolve_top_k(),
        "size_bands",
        F.array_compact(F.array("location")).alias("locations"),
        "requested_at",
    )


def make_request_scorer() -> search.Scorer:
    """Return a scorer limited to companies that pass the filters from ``build_vector_queries``."""
    return search.make_filtered_scorer(employee_size="size_bands", location="locations")


def similar_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's nearest stored companies, joined to the metadata store.

    Each request gets ``top_k`` hits (ten by default), and its filters are ignored. Hits missing
    from the metadata store are kept with null fields.
    """
    queries = build_vector_queries(read_table(spark, data_dir, "search_requests"))
    hits = materialize(
        search.nearest(queries, _read_candidates(spark, data_dir)), "hits"
    )
    # Materializing the hits gives Spark their size, so the semi join can avoid shuffling the store.
    metadata = read_table(spark, data_dir, "stored_metadata").join(
        hits, "id", "left_semi"
    )
    return _format_hits(
        hits.join(metadata, "id", "left"), "id", "score", *COMPANY_FIELDS
    )


def similar_companies_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's nearest stored companies that match its size bands and location.

    Filters apply before top-k selection, so a selective filter still returns ``top_k`` hits if
    enough companies match. Filters use exact equality, and a null field never matches.
    """
    queries = build_vector_queries(read_table(spark, data_dir, "search_requests"))
    hits = search.nearest(
        queries,
        _read_candidates(spark, data_dir, *COMPANY_FIELDS),
        make_request_scorer(),
    )
    return _format_hits(hits, "id", "score", *COMPANY_FIELDS)


def search_by_text(
    spark: SparkSession, data_dir: str, embedder: Embedder = WORD_EMBEDDER
) -> DataFrame:
    """Return the websites whose latest text best matches each request's query text.

    Both texts are truncated to the token limit and embedded with the same model. Texts that produce
    no vector or a zero vector are excluded.
    """

    def embed_and_filter(df: DataFrame, text_col: str) -> DataFrame:
        vectors = embed_text(df, embedder, text_col).drop(
            text_col, "n_tokens", "embed_error"
        )
        return search.filter_usable_vectors(vectors, "embeddings", embedder.dims)

    requests = read_table(spark, data_dir, "search_requests").select(
        F.col("request_id").alias("query_id"), search.resolve_top_k(), "query_text"
    )
    corpus = latest_texts(spark, data_dir).select(
        F.col("company_website").alias("id"), "company_name", "scraped_text"
    )
    hits = search.nearest(
        embed_and_filter(requests, "query_text"),
        embed_and_filter(corpus, "scraped_text"),
    )
    return _format_hits(
        hits, F.col("id").alias("company_website"), "company_name", "score"
    )


def lookalike_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored companies nearest to the centroid of each request's examples.

    Examples are canonicalized like listed websites, weighted equally and excluded from the results.
    ``n_examples`` counts the distinct examples with a usable stored vector; a request with none
    gets no hits.
    """
    candidates = _read_candidates(spark, data_dir, "company_name")
    examples = _explode_examples(read_table(spark, data_dir, "search_requests"))
    elements = examples.join(candidates, "id").select(
        "request_id", "k", F.posexplode(l2_normalize("vector")).alias("place", "value")
    )
    centroids = (
        elements.groupBy("request_id", "k", "place")
        .agg(
            F.avg("value").alias("value"), F.count("*").cast("int").alias("n_examples")
        )
        .groupBy("request_id", "k", "n_examples")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "value")))["value"].alias(
                "vector"
            )
        )
    )
    # Drop near-zero centroids: examples that cancel out leave only floating-point error.
    # Over-fetch by n_examples, since the examples are removed from the hits below.
    queries = centroids.filter((F.col("k") > 0) & (max_abs("vector") > 1e-14)).select(
        F.struct("request_id", "k", "n_examples").alias("query_id"),
        (F.col("k").cast("long") + F.col("n_examples")).alias("k"),
        "vector",
    )
    hits = search.nearest(queries, candidates).select("*", "query_id.*")
    lookalikes = search.rank_hits(
        hits.join(examples, ["request_id", "id"], "left_anti")
    )
    return lookalikes.select(
        "request_id", "rank", "id", "company_name", "score", "n_examples"
    )


def market_size_by_search(
    spark: SparkSession, data_dir: str, min_score: float = MATCH_SCORE
) -> DataFrame:
    """Count matching stored companies and their distinct locations per request and size band.

    Matches are aggregated map-side, so individual matches are never shuffled.
    """
    queries = build_vector_queries(read_table(spark, data_dir, "search_requests"))
    candidates = _read_candidates(spark, data_dir, "employee_size", "location")
    matches = search.similarity_join(queries, candidates, min_score).fillna(
        {"employee_size": MISSING}
    )
    return matches.groupBy(F.col("query_id").alias("request_id"), "employee_size").agg(
        F.count("*").alias("n_companies"),
        F.count_distinct(F.nullif("location", F.lit(MISSING))).alias("n_locations"),
        F.max("score").alias("best_score"),
    )


def dimension_cut_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each request's recall@10 over the model replies when the vectors are truncated.

    This measures the accuracy lost by storing fewer dimensions. Returns one row per request and
    value in ``TRIAL_DIMS``; only vectors with the model's full dimension are included.
    """

    def read_full_vectors(table: str, id_col: str, vector_col: str) -> DataFrame:
        df = read_table(spark, data_dir, table).select(
            id_col, F.col(vector_col).alias("vector")
        )
        return df.filter((F.size("vector") == MODEL_DIMS) & is_finite("vector"))

    queries = (
        read_full_vectors("search_requests", "request_id", "query_vector")
        .withColumn("dims", F.explode(F.lit([*TRIAL_DIMS, MODEL_DIMS])))
        .withColumns(
            {
                "query_id": F.struct("request_id", "dims"),
                "k": F.lit(search.DEFAULT_TOP_K),
            }
        )
    )
    replies = read_full_vectors(
        "model_replies", "reply_id", "embedding"
    ).withColumnRenamed("reply_id", "id")
    ground_truth = (
        search.nearest(queries, replies, search.prefix_cosines)
        .groupBy("query_id.request_id", "id")
        .agg(F.collect_list("query_id.dims").alias("best_at"))
        .filter(F.array_contains("best_at", MODEL_DIMS))
    )
    n_shared = F.count_if(F.array_contains("best_at", F.col("dims")))
    return (
        ground_truth.withColumn("dims", F.explode(F.lit(list(TRIAL_DIMS))))
        .groupBy("request_id", "dims")
        .agg(
            n_shared.cast("int").alias("n_shared"),
            (n_shared / F.count("*")).alias("recall"),
        )
    )


def ingest_and_find_peers(
    spark: SparkSession, data_dir: str, embedder: Embedder = WORD_EMBEDDER
) -> DataFrame:
    """Ingest the raw lists and return each example company's five nearest peers in its size band.

    The listed sites are embedded from the stored crawl, so no vector store is needed.
    """
    crawl = StoredCrawl(read_table(spark, data_dir, "site_responses"))
    sites = ingest(read_table(spark, data_dir, "company_rows"), crawl, embedder)
    # Use the size band as the cell, so companies are compared only within their band.
    band_cell = F.array_position(F.lit(list(SIZE_BANDS)), F.col("employee_size")).alias(
        "cell"
    )
    embedded = sites.select("id", "company_name", band_cell, "embeddings")
    candidates = materialize(
        search.filter_usable_vectors(embedded, "embeddings", embedder.dims), "peers"
    )

    examples = _explode_examples(read_table(spark, data_dir, "search_requests"))
    queries = candidates.join(examples, "id", "left_semi").select(
        F.col("id").alias("query_id"),
        F.array("cell").alias("cells"),
        F.lit(PEERS + 1).alias("k"),
        "vector",
    )
    non_self_hits = search.nearest(queries, candidates).filter(
        F.col("id") != F.col("query_id")
    )
    peers = search.rank_hits(non_self_hits.withColumn("k", F.lit(PEERS)))
    return peers.select("query_id", "rank", "id", "company_name", "score")


def _read_candidates(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Read the usable stored vectors as search candidates, with the given metadata fields."""
    stored = read_table(spark, data_dir, "stored_vectors")
    projected = stored.select(
        "id", "embedding", *[f"metadata.{field}" for field in fields]
    )
    return search.filter_usable_vectors(projected, "embedding")


def _explode_examples(requests: DataFrame) -> DataFrame:
    """Return one ``request_id, k, id`` row per distinct example website in each request."""
    ids = F.transform(
        F.array_compact("example_websites"),
        lambda url: website_id(canonical_website(url)),
    )
    return requests.select(
        "request_id",
        search.resolve_top_k(),
        F.explode(F.array_distinct(ids)).alias("id"),
    )


def _format_hits(hits: DataFrame, *columns: Column | str) -> DataFrame:
    return hits.select(F.col("query_id").alias("request_id"), "rank", *columns)
