"""Jobs that clean and profile the raw rows of company lists."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitevec.functions.companies import (
    MISSING,
    SITE_PREFIX,
    canonical_website,
    default_location,
    loose_host,
    size_bucket,
    website_id,
)
from sitevec.functions.order import sort_key_timestamp, time_sort_key, utc_date
from sitevec.functions.text import collapse_whitespace
from sitevec.operators import companies
from sitevec.operators.names import name_words, find_similar_names
from sitevec.operators.ordered import assign_run_numbers
from sitevec.operators.skew import lookup
from sitevec.schemas import COMPANY_FIELDS
from sitevec.session import materialize
from sitevec.sources.inputs import read_repartitioned, read_table
from sitevec.sources.outputs import Outputs

# HyperLogLog sketches of 2^16 registers: 32 KB each, with a standard error of 0.4%.
SKETCH_BITS = 16

# Minimum share of all listings for a host to count as a heavy hitter.
HEAVY_SHARE = 0.005

# A site with more than MAX_OWN_NAMES names is a shared host. Names match at NAME_SCORE or above.
MAX_OWN_NAMES = 10
NAME_SCORE = Fraction(2, 3)


def clean_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every listed row with its canonical website, size band, default location and id.

    No rows are dropped, names are left unchanged, and cleaning is idempotent.
    """
    rows = read_table(spark, data_dir, "company_rows")
    return companies.clean_companies(rows).select("seq", "id", *COMPANY_FIELDS)


def latest_company_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to the latest listing per website, with the site's listing count.

    The latest listing has the highest ``seq``. As in an upsert, all fields come from the same row.
    """
    rows = companies.with_canonical_website(read_table(spark, data_dir, "company_rows"))
    listing = F.struct("company_name", "employee_size", "location", "seq")
    latest = rows.groupBy("company_website").agg(
        F.max_by(listing, "seq").alias("last"), F.count("*").alias("n_rows")
    )
    cleaned = companies.clean_company_details(
        latest.select("company_website", "last.*", "n_rows")
    )
    return cleaned.select("id", *COMPANY_FIELDS, "seq", "n_rows")


def company_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build each site's version history with validity intervals (SCD Type 2).

    Upserts keep only the latest record. Here listings are ordered by list creation time, so
    late-arriving lists are placed correctly, and any field change starts a new version.
    """
    rows = companies.clean_companies(
        read_repartitioned(spark, data_dir, "company_rows")
    ).select(*COMPANY_FIELDS, time_sort_key("listed_at", "seq").alias("position"))
    tracked_fields = F.struct("company_name", "employee_size", "location")
    versions = (
        assign_run_numbers(rows, ["company_website"], tracked_fields)
        .groupBy(F.col("run").cast("int").alias("version"), *COMPANY_FIELDS)
        .agg(
            F.min(sort_key_timestamp(F.col("position"))).alias("valid_from"),
            F.max_by(sort_key_timestamp(F.col("next_position")), "row_no").alias(
                "valid_to"
            ),
            F.count("*").alias("n_rows"),
        )
        .select(website_id("company_website").alias("id"), "*")
    )
    out = Outputs.of("company_history", spark, out_dir)
    return out.save("company_history", versions)


def list_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each list's completeness and how many sites it adds, before incurring fetch costs.

    Rows without a website are excluded from site counts. ``n_new_sites`` counts the sites first
    seen in a list, and ``n_only_here`` counts those that appear in no other list.
    """
    rows = companies.clean_companies(read_table(spark, data_dir, "company_rows"))
    has_website = F.col("company_website") != SITE_PREFIX
    list_stats = rows.groupBy("list_id").agg(
        F.count("*").alias("n_rows"),
        F.count_if(~has_website).alias("n_no_website"),
        F.count_if(F.col("employee_size") == MISSING).alias("n_size_na"),
        F.count_if(F.col("location") == MISSING).alias("n_location_na"),
        F.count_distinct(F.when(has_website, F.col("company_website"))).alias(
            "n_sites"
        ),
    )
    new_site_counts = (
        rows.filter(has_website)
        .groupBy("company_website")
        .agg(
            F.min_by("list_id", "seq").alias("list_id"),
            (F.min("list_id") == F.max("list_id")).alias("only_here"),
        )
        .groupBy("list_id")
        .agg(
            F.count("*").alias("n_new_sites"),
            F.count_if("only_here").alias("n_only_here"),
        )
    )
    return list_stats.join(new_site_counts, "list_id", "left").fillna(
        0, ["n_new_sites", "n_only_here"]
    )


def shared_host_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find websites where differently named companies collide on one key, with the latest name.

    Collisions occur when companies list a profile on a shared host as their website. Names are
    compared after normalizing case and whitespace, and blank names are not counted.
    """
    rows = companies.with_canonical_website(read_table(spark, data_dir, "company_rows"))
    names = rows.groupBy(
        "company_website", collapse_whitespace(F.lower("company_name")).alias("name")
    ).agg(
        F.count("*").alias("n_rows"),
        F.max(F.struct("seq", "company_name")).alias("last"),
    )
    sites = names.groupBy("company_website").agg(
        F.count_if(F.col("name") != "").alias("n_names"),
        F.sum("n_rows").alias("n_rows"),
        F.max("last")["company_name"].alias("winning_name"),
    )
    return sites.filter(F.col("n_names") > 1)


def recover_missing_websites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match names to find websites for companies listed without one or under a shared host.

    A non-shared site is a candidate if the word-level Jaccard similarity between one of its names
    and the row's name is at least ``NAME_SCORE``. Candidates are ranked by highest score, then
    highest row count, then website in ascending order.
    """
    rows = companies.with_canonical_website(read_table(spark, data_dir, "company_rows"))
    shared_hosts = shared_host_collisions(spark, data_dir).filter(
        F.col("n_names") > MAX_OWN_NAMES
    )
    shared_hosts = materialize(
        shared_hosts.select("company_website", "n_names"), "hosts"
    )
    site = F.col("company_website")
    is_shared = (F.isnotnull("n_names") | (site == SITE_PREFIX)).alias("shared")
    flagged = lookup(rows, shared_hosts, ["company_website"], "seq").select(
        "seq",
        "company_name",
        site,
        name_words("company_name").alias("words"),
        is_shared,
    )
    flagged = materialize(flagged, "listings")
    has_words = F.size("words") > 0
    unresolved = flagged.filter("shared")
    resolved = flagged.filter("NOT shared")
    known_names = resolved.filter(has_words).select(site, "words").distinct()
    matches = find_similar_names(unresolved.filter(has_words), known_names, NAME_SCORE)

    names_with_counts = known_names.join(
        resolved.groupBy(site).count(), "company_website"
    )
    sort_key = F.struct((-F.col("score")).alias("loss"), -F.col("count"), site)
    best_matches = (
        matches.join(names_with_counts.withColumnRenamed("words", "known"), "known")
        .groupBy(F.col("asked").alias("words"))
        .agg(
            F.min(sort_key).alias("best"), F.count_distinct(site).alias("n_candidates")
        )
    )
    return lookup(unresolved, best_matches, ["words"], "seq").select(
        "seq",
        "company_name",
        site.alias("listed_site"),
        F.col("best.company_website").alias("found_site"),
        (-F.col("best.loss")).alias("score"),
        F.zeroifnull("n_candidates").alias("n_candidates"),
    )


def split_site_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts with multiple ids because cleaning keeps case, padding, ports and query strings.

    Each id is fetched and stored separately. Returns one row per affected host and site, with the
    site's row count and the host's site count.
    """
    rows = read_table(spark, data_dir, "company_rows")
    site_counts = rows.groupBy(
        loose_host("company_website").alias("host"),
        canonical_website("company_website").alias("company_website"),
    ).agg(F.count("*").alias("n_rows"))
    sites = materialize(site_counts, "sites").filter(F.col("host") != "")
    split_hosts = (
        sites.groupBy("host")
        .agg(F.count("*").alias("n_sites"))
        .filter(F.col("n_sites") > 1)
    )
    return lookup(sites, split_hosts, ["host"], "company_website", "inner")


def approx_distinct_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily and cumulative number of distinct listed websites for capacity planning.

    Tasks shuffle one sketch per day instead of the sites, and the running total merges them.
    """
    rows = companies.with_canonical_website(read_table(spark, data_dir, "company_rows"))
    daily_sketches = rows.groupBy(utc_date("listed_at").alias("listed_day")).agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg("company_website", SKETCH_BITS).alias("seen"),
    )
    running_window = Window.orderBy("listed_day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily_sketches.select(
        "listed_day",
        "n_rows",
        F.hll_sketch_estimate("seen").alias("day_sites"),
        F.hll_sketch_estimate(F.hll_union_agg("seen").over(running_window)).alias(
            "total_sites"
        ),
    )


def approx_heavy_sites(
    spark: SparkSession, data_dir: str, share: float = HEAVY_SHARE
) -> DataFrame:
    """Find heavy hitters: hosts with at least ``share`` of listings that could flood the scraper.

    A fixed-size frequent-items summary yields candidates with no false negatives. A second pass
    counts only the candidates, so the long tail of sites is never shuffled.
    """
    rows = companies.with_canonical_website(read_table(spark, data_dir, "company_rows"))
    candidates = rows.freqItems(["company_website"], share / 2).first()[0]
    candidates_df = spark.createDataFrame(
        [(site,) for site in candidates], "company_website string"
    )
    return (
        rows.join(F.broadcast(candidates_df), "company_website", "left_semi")
        .groupBy("company_website")
        .agg(F.count("*").alias("estimated_rows"))
        .filter(F.col("estimated_rows") / max(1, rows.count()) >= share)
    )


def website_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw website value with its canonical form and row count."""
    return _build_cleaning_report(
        spark, data_dir, "company_website", canonical_website(F.col("raw"))
    )


def size_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw employee size value with its size band and row count."""
    return _build_cleaning_report(
        spark, data_dir, "employee_size", size_bucket(F.col("raw"))
    )


def location_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw location value with its cleaned value and row count."""
    return _build_cleaning_report(
        spark, data_dir, "location", default_location(F.col("raw"))
    )


def site_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a lookup table from store id to website for every listed site."""
    sites = companies.distinct_websites(read_table(spark, data_dir, "company_rows"))
    return sites.select(website_id("company_website").alias("id"), "company_website")


def _build_cleaning_report(
    spark: SparkSession, data_dir: str, field: str, cleaned: Column
) -> DataFrame:
    grouped = read_table(spark, data_dir, "company_rows").groupBy(
        F.col(field).alias("raw")
    )
    return grouped.agg(F.count("*").alias("n_rows")).select(
        "raw", cleaned.alias(field), "n_rows"
    )
