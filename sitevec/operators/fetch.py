"""Fetch each website's page from the live web, recorded responses or a stored crawl."""

import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from typing import NamedTuple, Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitevec.operators.batches import with_batch_fields
from sitevec.operators.keyed import top_n_by_key, prefilter_by_keys
from sitevec.operators.retry import ConfigurationError, format_error
from sitevec.operators.skew import lookup
from sitevec.session import get_parallelism, get_shuffle_partitions

SITE_COLUMN = "company_website"
HTTP_OK = 200


def is_successful_response() -> Column:
    """Return whether a response has status 200. A null status counts as a failure."""
    return F.col("status_code").eqNullSafe(HTTP_OK)


@dataclass(frozen=True)
class RetryPolicy:
    """Retry in rounds of ``attempts`` requests, backing off ``backoff ** n`` seconds within a round.

    ``rounds_made`` is the number of ``rounds`` already completed by an earlier fetch.
    """

    attempts: int = 3
    backoff: int = 2
    rounds: int = 1
    rounds_made: int = 0

    @property
    def numbers(self) -> range:
        """The remaining attempt numbers, counted from 1 across all rounds."""
        return range(
            self.rounds_made * self.attempts + 1, self.rounds * self.attempts + 1
        )

    def wait_before(self, attempt: int) -> int:
        """Return the backoff in seconds before an attempt, or 0 for the first of a round."""
        retries = (attempt - 1) % self.attempts
        return self.backoff ** (retries - 1) if retries else 0

    def waited(self, attempts: Column) -> Column:
        """Return the cumulative backoff in seconds for the given number of attempts."""
        cumulative_waits = [
            sum(map(self.wait_before, range(1, n + 1)))
            for n in range(self.numbers.stop)
        ]
        return F.get(F.lit(cumulative_waits), attempts)


class Transport(Protocol):
    """Interface for fetching pages."""

    def fetch(self, sites: DataFrame, policy: RetryPolicy) -> DataFrame:
        """Add ``attempts, status_code, error_text, html, response_id`` to one row per website.

        The columns describe the last attempt. ``html`` is null unless that attempt succeeded.
        """


@dataclass(frozen=True)
class _RecordedTransport:
    """Base class for transports that read from a table of recorded responses.

    Set ``selective`` when a fetch covers a small fraction of the sites, as in a micro-batch. Other
    sites' pages are then filtered out before the shuffle, at the cost of an extra pass over the sites.
    """

    responses: DataFrame
    selective: bool = False

    def responses_for(self, sites: DataFrame) -> DataFrame:
        """Return the responses for these sites. The result may include other sites too."""
        urls = sites.select(F.col(SITE_COLUMN).alias("url"))
        return (
            prefilter_by_keys(self.responses, urls, "url")
            if self.selective
            else self.responses
        )


class RecordedWeb(_RecordedTransport):
    """Replays a site's nth recorded response for its nth request, and fails once they run out."""

    def fetch(self, sites: DataFrame, policy: RetryPolicy) -> DataFrame:
        first = policy.numbers[0]
        last = policy.numbers[-1]
        responses = self.responses_for(sites).withColumns(
            {
                SITE_COLUMN: F.col("url"),
                "html": F.when(is_successful_response(), F.col("html")),
            }
        )
        attempts_df = top_n_by_key(
            responses, [SITE_COLUMN], ["fetched_at", "response_id"], last, "attempts"
        )
        is_terminal = (F.col("attempts") >= first) & (
            is_successful_response() | (F.col("attempts") == last)
        )
        final_responses = top_n_by_key(
            attempts_df.filter(is_terminal), [SITE_COLUMN], ["attempts"], 1
        ).select(
            SITE_COLUMN, "attempts", "status_code", "error_text", "html", "response_id"
        )
        return _join_pages(sites, final_responses).fillna({"attempts": last})


class StoredCrawl(_RecordedTransport):
    """Returns each site's latest successful response from a crawl, in a single attempt."""

    def fetch(self, sites: DataFrame, policy: RetryPolicy) -> DataFrame:
        pages = get_latest_pages(self.responses_for(sites)).select(
            F.col("url").alias(SITE_COLUMN),
            "status_code",
            "error_text",
            "html",
            "response_id",
        )
        return _join_pages(sites, pages).withColumn(
            "attempts", F.lit(policy.numbers[0])
        )


def _join_pages(sites: DataFrame, pages: DataFrame) -> DataFrame:
    """Left-join pages to sites with a sort-merge join, preserving the pages' partitioning.

    With a broadcast join, the pages would be processed in the few tasks that the small URL table has.
    """
    return sites.join(pages.hint("merge"), SITE_COLUMN, "left")


class Reply(NamedTuple):
    """The status code and body returned by an HTTP client."""

    status_code: int
    body: str | None


@dataclass(frozen=True)
class LiveWeb:
    """Sends HTTP requests from the executors, at most ``partitions * threads`` concurrently.

    ``client`` maps a URL to an ``Reply`` or raises. It must be picklable and thread-safe.
    """

    client: Callable[[str], Reply]
    partitions: int | None = None
    threads: int = 32
    sleep: Callable[[float], None] = time.sleep

    def fetch(self, sites: DataFrame, policy: RetryPolicy) -> DataFrame:
        fields = {
            "attempts": "int",
            "status_code": "int",
            "error_text": "string",
            "html": "string",
        }
        arrow_types = pa.int32(), pa.int32(), pa.string(), pa.string()

        def fetch_chunk(urls: pa.Array) -> list[pa.Array]:
            with ThreadPoolExecutor(self.threads) as pool:
                results = pool.map(
                    lambda url: self._fetch_one(url, policy), urls.to_pylist()
                )
            return [
                pa.array(column, dtype)
                for column, dtype in zip(zip(*results), arrow_types)
            ]

        # Fix the partition count: URLs are small, so AQE would coalesce them into very few tasks.
        spark = sites.sparkSession
        n_partitions = self.partitions or max(
            get_parallelism(spark), get_shuffle_partitions(spark)
        )
        repartitioned = sites.repartition(n_partitions, F.xxhash64(SITE_COLUMN))
        fetched = with_batch_fields(
            repartitioned, fields, fetch_chunk, SITE_COLUMN, 16 * self.threads
        )
        return fetched.withColumn("response_id", F.lit(None).cast("long"))

    def _fetch_one(self, url: str, policy: RetryPolicy) -> tuple:
        for attempt in policy.numbers:
            if delay := policy.wait_before(attempt):
                self.sleep(delay)
            try:
                (status, body), error = self.client(url), None
            except ConfigurationError:
                raise
            except Exception as exc:
                status, error = None, format_error(exc)
            if status == HTTP_OK:
                return attempt, status, None, body
        return attempt, status, error, None


def fetch_pages(
    sites: DataFrame, transport: Transport, policy: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Fetch each row's website. Rows must be unique by website; failures are recorded, not raised.

    Only status 200 counts as success, and everything else is retried. Adds ``fetched`` and
    ``waited_s`` to the transport's columns. Materialize the result before reusing it, or every
    action will fetch the pages again.
    """
    return transport.fetch(sites, policy).withColumns(
        {
            "fetched": is_successful_response(),
            "waited_s": policy.waited(F.col("attempts")),
        }
    )


def retry_failed_fetches(
    pages: DataFrame,
    transport: Transport,
    rounds: int = 4,
    policy: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Retry the sites that failed under ``policy``, up to ``rounds`` rounds in total."""
    failed = pages.filter(~F.col("fetched")).select(SITE_COLUMN)
    extended_policy = replace(policy, rounds=rounds, rounds_made=policy.rounds)
    retried = fetch_pages(failed, transport, extended_policy)
    return retried.withColumn(
        "rounds", F.ceil(F.col("attempts") / policy.attempts).cast("int")
    )


def get_latest_pages(responses: DataFrame, n: int = 1) -> DataFrame:
    """Return the latest ``n`` successful responses per URL, with ``recency`` 1 for the newest."""
    newest_first = [F.desc("fetched_at"), F.desc("response_id")]
    return top_n_by_key(
        responses.filter(is_successful_response()), ["url"], newest_first, n, "recency"
    )


def join_latest_pages(
    companies: DataFrame, responses: DataFrame, row_id: str = "seq"
) -> DataFrame:
    """Add ``response_id, fetched_at, html`` from each website's latest successful response."""
    pages = get_latest_pages(responses).select(
        F.col("url").alias(SITE_COLUMN), "response_id", "fetched_at", "html"
    )
    return lookup(companies, pages, [SITE_COLUMN], row_id)
