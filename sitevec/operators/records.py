"""Build and validate records for the vector store and the metadata store."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitevec.functions.companies import website_id
from sitevec.functions.vectors import is_finite
from sitevec.schemas import COMPANY_FIELDS, PROVENANCE_SCHEMA


def write_rejection_reason() -> Column:
    """Return why an embedded company cannot be stored, or null. Any non-zero dimension is valid."""
    return (
        F.when(F.col("company_website").isNull(), "no_website")
        .when(F.col("embeddings").isNull() | (F.size("embeddings") == 0), "no_vector")
        .when(~is_finite("embeddings"), "bad_values")
    )


def filter_valid_writes(embedded_df: DataFrame) -> DataFrame:
    """Return the embedded companies that can be stored, with an ``id`` from the website as given."""
    return embedded_df.filter(write_rejection_reason().isNull()).withColumn(
        "id", website_id("company_website")
    )


def invalid_writes(embedded_df: DataFrame) -> DataFrame:
    """Return the embedded companies that cannot be stored, with the rejection ``reason``."""
    return embedded_df.withColumn("reason", write_rejection_reason()).filter(
        F.col("reason").isNotNull()
    )


def to_vector_records(embedded_df: DataFrame, feed: str) -> DataFrame:
    """Convert embedded companies to ``id, values, metadata, provenance`` records.

    ``feed`` names the input that ``position`` refers to. The provenance also includes whichever of
    ``position, entry_queue, text_chars, n_tokens`` are present.
    """
    return embedded_df.select(
        website_id("company_website").alias("id"),
        F.col("embeddings").alias("values"),
        F.struct(*COMPANY_FIELDS).alias("metadata"),
        provenance(embedded_df, feed),
    )


def to_metadata_records(vector_records: DataFrame) -> DataFrame:
    """Drop the values from vector records and flatten their company fields."""
    return vector_records.select("id", "metadata.*", "provenance")


def provenance(df: DataFrame, feed: str) -> Column:
    """Build the ``provenance`` struct from ``feed`` and the provenance columns present in ``df``."""
    available_columns = [name for name in PROVENANCE_SCHEMA.names if name in df.columns]
    return F.struct(F.lit(feed).alias("feed"), *available_columns).alias("provenance")


def classify_write_actions(written_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Label each written id with its upsert ``action``: ``inserted`` or ``replaced``."""
    existing_ids = existing_df.select("id", F.lit("replaced").alias("action"))
    return (
        written_df.select("id")
        .join(existing_ids, "id", "left")
        .fillna({"action": "inserted"})
    )


def with_actions(table: DataFrame, actions: DataFrame) -> DataFrame:
    """Join each id's ``action`` onto a table, defaulting to ``untouched``."""
    return table.join(actions, "id", "left").fillna({"action": "untouched"})


def differing_fields(left: Column, right: Column) -> Column:
    """Return the comma-separated names of the company fields that differ between two structs."""
    return F.concat_ws(
        ",", *[F.when(~left[f].eqNullSafe(right[f]), f) for f in COMPANY_FIELDS]
    )
