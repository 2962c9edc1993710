"""Nearest-neighbour searches and similarity self-joins that avoid an all-pairs comparison."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitevec.operators import mirrors
from sitevec.operators.index import VectorIndex
from sitevec.operators.keyed import join_sparse
from sitevec.operators.neighbours import find_nearest_neighbours
from sitevec.operators.search import DEFAULT_TOP_K, nearest, filter_usable_vectors
from sitevec.operators.skew import lookup
from sitevec.plans.searches import build_vector_queries
from sitevec.plans.upkeep import latest_vector_records
from sitevec.session import materialize
from sitevec.sources.inputs import read_repartitioned, read_table
from sitevec.sources.outputs import Outputs


def approx_similar_companies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and save a vector index, then return each request's ten approximate nearest neighbours.

    Each request probes only the nearest index cells; see ``VectorIndex``.
    """
    out = Outputs.of("approx_similar_companies", spark, out_dir)
    _build_index(data_dir, out)
    return answer_requests(spark, data_dir, out.path("index"))


def approx_search_after_upserts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the embedded companies into a saved index without rebuilding it, then search it.

    Replaced vectors are no longer scored, and ids whose new vector is unusable are not returned.
    """
    out = Outputs.of("approx_search_after_upserts", spark, out_dir)
    updates = latest_vector_records(read_table(spark, data_dir, "embedded_companies"))
    _build_index(data_dir, out).upsert(updates, "values")
    return answer_requests(spark, data_dir, out.path("index"))


def answer_requests(
    spark: SparkSession, data_dir: str, index_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the ``k`` nearest ids for each request, using the index saved in ``index_dir``."""
    requests = build_vector_queries(read_table(spark, data_dir, "search_requests"))
    queries = requests.select("query_id", "vector", F.lit(k).alias("k"))
    hits = VectorIndex(spark, index_dir).search(queries)
    return hits.select(F.col("query_id").alias("request_id"), "rank", "id", "score")


def all_company_neighbours(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Write each stored company's ``k`` nearest neighbours to the ``neighbours`` table.

    The search is approximate and may miss a few true neighbours; see ``find_nearest_neighbours``.
    """
    vectors = filter_usable_vectors(
        read_repartitioned(spark, data_dir, "stored_vectors"), "embedding"
    )
    out = Outputs.of("all_company_neighbours", spark, out_dir)
    return out.save("neighbours", find_nearest_neighbours(vectors, k))


def mirror_site_pairs(
    spark: SparkSession, data_dir: str, reach: float = mirrors.EXACT_BORDER_MARGIN
) -> DataFrame:
    """Find near-duplicate websites, which are probably one company under two domains.

    Returns one row per pair scoring at least ``NEAR_DUPLICATE_MIN_SCORE``, smaller id first.
    Throughout this module, the default ``reach`` finds every pair regardless of the store's size.
    """
    stored = read_repartitioned(spark, data_dir, "stored_vectors")
    vectors = filter_usable_vectors(
        stored.select("id", "metadata.company_name", "embedding"), "embedding"
    )
    same_name = F.coalesce(
        F.col("a.company_name") == F.col("b.company_name"), F.lit(False)
    )
    return mirrors.find_near_duplicate_pairs(vectors, reach=reach).select(
        F.col("a.id").alias("id_a"),
        F.col("b.id").alias("id_b"),
        "score",
        same_name.alias("same_name"),
    )


def company_site_groups(
    spark: SparkSession, data_dir: str, reach: float = mirrors.EXACT_BORDER_MARGIN
) -> DataFrame:
    """Group stored ids into companies, the connected components of the near-duplicate graph.

    ``group_id`` is the group's smallest id. An id with no near-duplicate or no usable vector forms
    a singleton group.
    """
    stored = read_repartitioned(spark, data_dir, "stored_vectors").select(
        "id", "embedding"
    )
    components = mirrors.find_near_duplicate_groups(
        filter_usable_vectors(stored, "embedding"), reach=reach
    )
    assignments = stored.join(components, "id", "left").select(
        "id", F.coalesce("group_id", "id").alias("group_id")
    )
    members = materialize(assignments, "members")
    group_sizes = members.groupBy("group_id").agg(F.count("*").alias("n_sites"))
    return lookup(members, group_sizes, ["group_id"], "id").select(
        "id", "group_id", "n_sites"
    )


def search_distinct_companies(
    spark: SparkSession, data_dir: str, reach: float = mirrors.EXACT_BORDER_MARGIN
) -> DataFrame:
    """Return each request's nearest companies, deduplicating those with several domains.

    Each near-duplicate group is represented by its smallest id; ``n_sites`` is the group's size.
    """
    groups = company_site_groups(spark, data_dir, reach).filter(F.col("n_sites") > 1)
    # Most groups are singletons, so only multi-site groups are joined to the vectors.
    multi_site_groups = materialize(groups, "groups")
    stored = join_sparse(
        read_table(spark, data_dir, "stored_vectors"), multi_site_groups, "id"
    )
    candidates = stored.filter(F.coalesce("group_id", "id") == F.col("id")).select(
        "id",
        "embedding",
        "metadata.company_name",
        F.coalesce("n_sites", F.lit(1)).alias("n_sites"),
    )
    queries = build_vector_queries(read_table(spark, data_dir, "search_requests"))
    return nearest(queries, filter_usable_vectors(candidates, "embedding")).select(
        F.col("query_id").alias("request_id"),
        "rank",
        "id",
        "company_name",
        "score",
        "n_sites",
    )


def _build_index(data_dir: str, out: Outputs) -> VectorIndex:
    stored = read_repartitioned(out.spark, data_dir, "stored_vectors")
    return VectorIndex(out.spark, out.path("index")).build(stored, "embedding")
