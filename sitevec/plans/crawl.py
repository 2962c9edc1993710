"""Jobs for fetching pages, extracting their text and planning recrawls."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitevec.functions.companies import website_id
from sitevec.functions.order import (
    to_microseconds,
    sort_key_timestamp,
    time_sort_key,
    utc_date,
)
from sitevec.operators import fetch, pages
from sitevec.operators.companies import distinct_websites, with_canonical_website
from sitevec.operators.embedding import Embedder, embed_text
from sitevec.operators.keyed import top_n_by_key
from sitevec.operators.ordered import assign_run_numbers
from sitevec.operators.skew import lookup
from sitevec.session import run_concurrently, materialize
from sitevec.sources.inputs import read_repartitioned, read_table
from sitevec.sources.outputs import Outputs

# A stored site is recrawled when its last successful fetch is older than this.
MAX_PAGE_AGE = timedelta(hours=720)


def fetch_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    transport: fetch.Transport | None = None,
) -> DataFrame:
    """Fetch each distinct input website, with up to three attempts, and write the ``pages`` table.

    If no transport is given, recorded responses are replayed instead of making live requests.
    """
    sites_df = distinct_websites(read_table(spark, data_dir, "company_rows"))
    client = transport or fetch.RecordedWeb(
        read_table(spark, data_dir, "site_responses")
    )
    outputs = Outputs.of("fetch_pages", spark, out_dir)
    pages_df = outputs.save("pages", fetch.fetch_pages(sites_df, client))
    return pages_df.select(
        "company_website", "fetched", "attempts", "waited_s", "status_code", "html"
    )


def redrive_failed_fetches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    transport: fetch.Transport | None = None,
) -> DataFrame:
    """Redrive sites that exhausted their retries, for up to three more rounds of attempts.

    Failures are read from the ``fetch_pages`` output in ``out_dir``; if there is none, an initial
    fetch runs first. Successes are written to ``recovered_pages`` and the rest to ``dead_letters``.
    """
    outputs = Outputs.of("redrive_failed_fetches", spark, out_dir)
    client = transport or fetch.RecordedWeb(
        read_table(spark, data_dir, "site_responses")
    )
    if (
        pages_table := Outputs.of("fetch_pages", spark, out_dir).table("pages")
    ).exists():
        initial_df = pages_table.read()
    else:
        initial_df = fetch.fetch_pages(
            distinct_websites(read_table(spark, data_dir, "company_rows")), client
        )
    retried_df = materialize(fetch.retry_failed_fetches(initial_df, client), "redriven")
    run_concurrently(
        spark,
        lambda: outputs.save("recovered_pages", retried_df.filter("fetched")),
        lambda: outputs.save(
            "dead_letters", retried_df.filter(~F.col("fetched")).drop("html")
        ),
    )
    return retried_df.select(
        "company_website",
        F.col("fetched").alias("recovered"),
        "rounds",
        "attempts",
        F.when(F.col("fetched"), F.col("response_id")).alias("response_id"),
    )


def attach_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join each input row to its website's latest successful response in the stored crawl.

    Later failures do not override a successful response, and an empty body counts as a success.
    """
    companies_df = with_canonical_website(read_table(spark, data_dir, "company_rows"))
    joined_df = fetch.join_latest_pages(
        companies_df, read_table(spark, data_dir, "site_responses")
    )
    return joined_df.select(
        "seq", "company_name", "company_website", "response_id", "fetched_at", "html"
    )


def extract_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract plain text from every successfully fetched page.

    Returns one row per response with status 200. ``text_chars`` counts code points.
    """
    successful_df = read_repartitioned(spark, data_dir, "site_responses").filter(
        fetch.is_successful_response()
    )
    text_df = pages.extract_text(successful_df.select("response_id", "url", "html"))
    return text_df.withColumn("text_chars", F.length("scraped_text"))


def refresh_changed_pages(
    spark: SparkSession, data_dir: str, embedder: Embedder = Embedder()
) -> DataFrame:
    """Compare each site's last two successful responses and embed only new or changed text.

    Returns one row per URL. ``decision`` is ``too_short``, ``new``, ``unchanged`` or ``changed``.
    Edits that only affect scripts or markup leave the text unchanged and trigger no model call.
    """
    recent_df = fetch.get_latest_pages(read_table(spark, data_dir, "site_responses"), 2)
    html = F.coalesce("html", F.lit(""))
    previous_html = F.lead(html).over(Window.partitionBy("url").orderBy("recency"))
    paired_df = recent_df.withColumn("before", previous_html).filter(
        F.col("recency") == 1
    )
    # Parse the previous page only if its HTML differs.
    to_parse_df = paired_df.select(
        "url",
        "response_id",
        "html",
        (F.col("before") == html).alias("same_html"),
        F.nullif("before", html).alias("before"),
    )
    text_df = pages.extract_text(pages.extract_text(to_parse_df), "before", "previous")
    decision = (
        F.when(~pages.has_min_length(), "too_short")
        .when(F.isnull("same_html"), "new")
        .when(
            F.col("same_html") | (F.col("previous") == F.col("scraped_text")),
            "unchanged",
        )
        .otherwise("changed")
    )
    text_to_embed = F.when(decision.isin("new", "changed"), F.col("scraped_text"))
    decisions_df = text_df.select(
        "url", "response_id", decision.alias("decision"), text_to_embed.alias("due")
    )
    return embed_text(decisions_df, embedder, "due").select(
        "url", "response_id", "decision", F.col("embeddings").alias("embedding")
    )


def shared_page_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find websites whose latest pages have identical text, such as parked domains and mirrors.

    These duplicates would crowd search results. Returns one row per URL in a group of two or more,
    with the group's size and minimum URL. Texts that are too short to be stored are excluded.
    """
    latest_df = fetch.get_latest_pages(read_table(spark, data_dir, "site_responses"))
    text_df = pages.extract_text(latest_df.select("url", "html")).filter(
        pages.has_min_length()
    )
    text_hash = F.sha2("scraped_text", 256).alias("text_hash")
    hashed_df = materialize(text_df.select("url", text_hash), "texts")
    groups_df = (
        hashed_df.groupBy("text_hash")
        .agg(F.count("*").alias("n_sites"), F.min("url").alias("first_url"))
        .filter(F.col("n_sites") > 1)
    )
    duplicates_df = lookup(hashed_df, groups_df, ["text_hash"], "url", "inner")
    return duplicates_df.select("url", "text_hash", "n_sites", "first_url")


def plan_recrawl(
    spark: SparkSession, data_dir: str, max_age: timedelta = MAX_PAGE_AGE
) -> DataFrame:
    """Select the input sites to fetch next: those not stored or without a recent successful fetch.

    Age is measured from the latest response, so the result does not depend on when the job runs.
    """
    responses_df = read_table(spark, data_dir, "site_responses")
    last_fetch_df = responses_df.groupBy(F.col("url").alias("company_website")).agg(
        F.max("fetched_at").alias("last_attempt_at"),
        F.max(F.when(fetch.is_successful_response(), F.col("fetched_at"))).alias(
            "last_success_at"
        ),
    )
    stored_df = read_table(spark, data_dir, "stored_vectors").select("id")
    as_of = responses_df.select(F.max("fetched_at")).scalar()
    age = F.unix_micros(as_of) - F.unix_micros("last_success_at")
    reason = F.when(F.col("id").isNull(), "not_stored").when(
        age.isNull() | (age > to_microseconds(max_age)), "stale"
    )
    return (
        distinct_websites(read_table(spark, data_dir, "company_rows"))
        .join(last_fetch_df, "company_website", "left")
        .join(stored_df, website_id("company_website") == F.col("id"), "left")
        .select(
            "company_website",
            reason.alias("reason"),
            "last_attempt_at",
            "last_success_at",
        )
        .filter(F.col("reason").isNotNull())
    )


def site_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each website's runs of failed requests that are long enough to exhaust the retry policy.

    Returns one row per run of at least three consecutive failures, regardless of the time between
    them. ``recovered_at`` is the time of the next success, or null if the outage is ongoing.
    """
    responses_df = read_table(spark, data_dir, "site_responses").select(
        "url",
        "status_code",
        time_sort_key("fetched_at", "response_id").alias("position"),
    )
    fetched_at = sort_key_timestamp(F.col("position"))
    return (
        assign_run_numbers(responses_df, ["url"], fetch.is_successful_response())
        .filter(~fetch.is_successful_response())
        .groupBy("url", "run")
        .agg(
            F.min_by(F.col("position")[1], "row_no").alias("first_response_id"),
            F.min(fetched_at).alias("started_at"),
            F.max(fetched_at).alias("last_failed_at"),
            F.count("*").alias("n_failures"),
            F.count_if(F.col("status_code").isNull()).alias("n_no_answer"),
            F.max_by(sort_key_timestamp(F.col("next_position")), "row_no").alias(
                "recovered_at"
            ),
        )
        .filter(F.col("n_failures") >= fetch.RetryPolicy().attempts)
        .drop("run")
    )


def retry_yield(spark: SparkSession, data_dir: str, attempts: int = 6) -> DataFrame:
    """Compute retry success rate and cost by previous status, to decide which failures to retry.

    Replays each site's first fetch with up to ``attempts`` requests. Returns one row per attempt
    number (from 2) and ``after_status``, which is null if the previous request got no response.
    """
    responses_df = read_table(spark, data_dir, "site_responses")
    attempts_df = top_n_by_key(
        responses_df, ["url"], ["fetched_at", "response_id"], attempts, "attempt"
    )
    attempt_window = Window.partitionBy("url").orderBy("attempt")
    preceding_window = attempt_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        attempts_df.withColumn(
            "after_status", F.lag("status_code").over(attempt_window)
        )
        .withColumn(
            "is_retry",
            F.bool_and(~fetch.is_successful_response()).over(preceding_window),
        )
        .filter("is_retry")
        .groupBy("attempt", "after_status")
        .agg(
            F.count("*").alias("n_retried"),
            F.count_if(fetch.is_successful_response()).alias("n_recovered"),
            F.sum(F.zeroifnull("elapsed_ms")).alias("spent_ms"),
        )
        .withColumn("recovered_share", F.col("n_recovered") / F.col("n_retried"))
    )


def approx_fetch_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily request latency percentiles by outcome, for tuning the timeout.

    Days are in UTC, and the outcome is ``ok``, ``http_error`` or ``no_answer``. Percentiles have a
    rank error of at most 0.1%; counts and maxima are exact.
    """
    latency_df = read_table(spark, data_dir, "site_responses").filter(
        F.col("elapsed_ms").isNotNull()
    )
    outcome = (
        F.when(fetch.is_successful_response(), "ok")
        .when(F.col("status_code").isNull(), "no_answer")
        .otherwise("http_error")
    )
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    percentiles = F.percentile_approx(
        "elapsed_ms", list(quantiles.values()), accuracy=2000
    )
    return latency_df.groupBy(
        utc_date("fetched_at").alias("fetched_day"), outcome.alias("outcome")
    ).agg(
        F.count("*").alias("n_requests"),
        F.max("elapsed_ms").alias("max_ms"),
        *[percentiles[index].alias(name) for index, name in enumerate(quantiles)],
    )
