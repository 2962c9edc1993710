"""Read-only data quality checks for the vector and metadata stores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitevec.functions.companies import canonical_website, website_id
from sitevec.functions.vectors import DIMS, cosine_similarity, is_finite, l2_norm
from sitevec.operators.companies import get_latest_companies
from sitevec.operators.keyed import latest_by_key
from sitevec.operators.records import differing_fields
from sitevec.operators.search import filter_usable_vectors
from sitevec.operators.skew import lookup
from sitevec.schemas import COMPANY_FIELDS
from sitevec.sources.inputs import read_table

# Maximum deviation of a stored vector's L2 norm from 1.
UNIT_TOLERANCE = 0.01

# Below this cosine similarity to the stored vector, a new vector indicates a different business.
DRIFT_SCORE = 0.8


def lookup_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored metadata for each input row by website id.

    Returns one row per ``seq``. When ``found`` is false, the company fields are null; they are
    never populated from the input.
    """
    ids_df = read_table(spark, data_dir, "company_rows").select(
        "seq", website_id(canonical_website("company_website")).alias("id")
    )
    metadata_df = read_table(spark, data_dir, "stored_metadata").withColumn(
        "found", F.lit(True)
    )
    joined_df = lookup(ids_df, metadata_df, ["id"], "seq").fillna({"found": False})
    return joined_df.select("seq", "id", "found", *COMPANY_FIELDS)


def reconcile_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids that exist in only one store or whose company fields differ between the stores.

    These inconsistencies arise when a write to one store fails. ``problem`` is ``vector_only``,
    ``metadata_only`` or ``fields_differ``; for the last, ``differing_fields`` names the fields.
    """
    vectors_df = read_table(spark, data_dir, "stored_vectors").withColumn(
        "has_vector", F.lit(True)
    )
    metadata_df = read_table(spark, data_dir, "stored_metadata").select(
        "id", F.struct(*COMPANY_FIELDS).alias("held")
    )
    mismatched_fields = differing_fields(F.col("metadata"), F.col("held"))
    problem = (
        F.when(F.col("held").isNull(), "vector_only")
        .when(F.col("has_vector").isNull(), "metadata_only")
        .when(mismatched_fields != "", "fields_differ")
    )
    detail = F.when(F.col("problem") == "fields_differ", mismatched_fields)
    return (
        vectors_df.join(metadata_df, "id", "full")
        .withColumn("problem", problem)
        .dropna(subset="problem")
        .select("id", "problem", detail.alias("differing_fields"))
    )


def audit_stored_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each stored vector for finite values, dimensionality, unit norm and a correct id.

    ``verdict`` names the first failed check, or is ``ok``. ``id_matches`` separately reports
    whether the id is the hash of the stored website.
    """
    dims, norm = F.col("dims"), F.col("norm")
    has_valid_values = is_finite("embedding") | (F.size("embedding") == 0)
    metrics_df = read_table(spark, data_dir, "stored_vectors").select(
        "id",
        F.size("embedding").alias("dims"),
        F.when(has_valid_values, l2_norm("embedding")).alias("norm"),
        F.col("id")
        .eqNullSafe(website_id("metadata.company_website"))
        .alias("id_matches"),
    )
    verdict = (
        F.when(norm.isNull(), "bad_values")
        .when(dims != DIMS, "wrong_dims")
        .when(norm == 0, "zero")
        .when(F.abs(norm - 1) > UNIT_TOLERANCE, "not_unit")
        .otherwise("ok")
    )
    return metrics_df.select(
        "id", "dims", "norm", verdict.alias("verdict"), "id_matches"
    )


def embedding_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each site's latest and stored vectors to detect business pivots and sold domains.

    Intended to run before an upsert. Returns one row per site with a usable vector on both sides.
    ``drifted`` is true when the cosine similarity is below ``DRIFT_SCORE``.
    """
    embedded_df = read_table(spark, data_dir, "embedded_companies").dropna(
        subset="company_website"
    )
    latest_df = latest_by_key(
        filter_usable_vectors(embedded_df, "embeddings"), ["company_website"], "seq"
    )
    stored_df = filter_usable_vectors(
        read_table(spark, data_dir, "stored_vectors"), "embedding"
    )
    return (
        latest_df.withColumn("id", website_id("company_website"))
        .join(stored_df.select("id", F.col("vector").alias("stored")), "id")
        .select(
            "id",
            "company_website",
            "seq",
            cosine_similarity("vector", "stored").alias("score"),
        )
        .withColumn("drifted", F.col("score") < DRIFT_SCORE)
    )


def index_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of input companies in the vector store by size, location, both and overall.

    Companies are deduplicated to the latest row per site. ``grain`` names the grouping set, and
    rolled-up columns contain ``*``.
    """
    companies_df = get_latest_companies(read_table(spark, data_dir, "company_rows"))
    stored_df = read_table(spark, data_dir, "stored_vectors").select(
        "id", F.lit(1).alias("stored")
    )
    counts_df = (
        companies_df.join(stored_df, "id", "left")
        .groupBy("employee_size", "location")
        .agg(F.count("*").alias("listed"), F.count("stored").alias("stored"))
    )
    grain = F.get(
        F.lit(["size_location", "size", "location", "all"]), F.grouping_id().cast("int")
    )
    return (
        counts_df.cube("employee_size", "location")
        .agg(
            grain.alias("grain"),
            F.sum("listed").alias("n_companies"),
            F.sum("stored").alias("n_stored"),
        )
        .select("grain", "employee_size", "location", "n_companies", "n_stored")
        .withColumn("coverage", F.col("n_stored") / F.col("n_companies"))
        .fillna("*")
    )
