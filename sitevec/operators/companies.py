"""Cleaning and deduplication of company records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitevec.functions.companies import (
    canonical_website,
    default_location,
    size_bucket,
    website_id,
)
from sitevec.operators.keyed import latest_by_key


def with_canonical_website(df: DataFrame) -> DataFrame:
    """Replace ``company_website`` with its canonical form."""
    return df.withColumn("company_website", canonical_website("company_website"))


def distinct_websites(df: DataFrame) -> DataFrame:
    """Return the distinct canonical websites in the company records."""
    return with_canonical_website(df).select("company_website").distinct()


def clean_company_details(df: DataFrame) -> DataFrame:
    """Bucket employee size, default the location and add ``id``. Expects canonical websites."""
    return df.withColumns(
        {
            "employee_size": size_bucket(F.col("employee_size")),
            "location": default_location(F.col("location")),
            "id": website_id("company_website"),
        }
    )


def clean_companies(df: DataFrame) -> DataFrame:
    """Canonicalise the website, then apply ``clean_company_details``. No rows are dropped."""
    return clean_company_details(with_canonical_website(df))


def get_latest_companies(df: DataFrame, order_col: str = "seq") -> DataFrame:
    """Return the latest record for each website, cleaned.

    Deduplicating first avoids cleaning and hashing superseded records. The result stays partitioned
    by website, so a join with the pages does not shuffle it again.
    """
    return clean_company_details(
        latest_by_key(with_canonical_website(df), ["company_website"], order_col)
    )
