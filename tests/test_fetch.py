"""Tests for fetch retries with the live HTTP and replay transports."""

from collections import Counter

from pyspark.sql import functions as F

from sitevec.operators import keyed
from sitevec.operators.fetch import (
    LiveWeb,
    RecordedWeb,
    Reply,
    RetryPolicy,
    fetch_pages,
    retry_failed_fetches,
)
from tests.support import at, make_input_df, collect_tuples

# Status codes each fake site returns for successive requests; None simulates a timeout.
RESPONSE_STATUSES = {
    "good": [200, 500],
    "flaky": [500, 404, 200],
    "silent": [None, None, None],
    "gone": [404] * 12 + [200],
    "revived": [503, 204, 301, 500, 200],
    "brief": [500],
    "unknown": [],
}
RESULT_COLUMNS = (
    "company_website",
    "fetched",
    "attempts",
    "waited_s",
    "status_code",
    "html",
)


def transports(spark):
    statuses_by_url = dict(RESPONSE_STATUSES)
    request_counts = Counter()

    def client(url):
        request_counts[url] += 1
        status = (statuses_by_url[url] + [None] * 12)[request_counts[url] - 1]
        if status is None:
            raise TimeoutError("no answer")
        return Reply(status, f"{url} page")

    responses = [
        {"response_id": n, "url": url, "fetched_at": at(n // 2), "status_code": status}
        | {"html": f"{url} page"}
        for url, statuses in RESPONSE_STATUSES.items()
        for n, status in enumerate(statuses)
    ]
    live = LiveWeb(client, sleep=lambda seconds: None)
    responses_df = make_input_df(spark, "site_responses", responses)
    return live, RecordedWeb(responses_df), RecordedWeb(responses_df, selective=True)


def sites(spark):
    return spark.createDataFrame(
        [(url,) for url in RESPONSE_STATUSES], "company_website string"
    )


def test_live_and_replay_transports_apply_same_retry_policy(spark):
    for transport in transports(spark):
        assert collect_tuples(
            fetch_pages(sites(spark), transport), *RESULT_COLUMNS
        ) == [
            ("brief", False, 3, 3, None, None),
            ("flaky", True, 3, 3, 200, "flaky page"),
            ("gone", False, 3, 3, 404, None),
            ("good", True, 1, 0, 200, "good page"),
            ("revived", False, 3, 3, 301, None),
            ("silent", False, 3, 3, None, None),
            ("unknown", False, 3, 3, None, None),
        ]


def test_live_fetch_backs_off_between_attempts_but_not_after_last(spark, tmp_path):
    def sleep(seconds):
        with open(tmp_path / "waits", "a") as log:
            log.write(f"{seconds} ")

    transport = LiveWeb(lambda url: Reply(500, ""), sleep=sleep)
    fetch_pages(sites(spark).limit(1), transport, RetryPolicy(attempts=4)).collect()
    assert (tmp_path / "waits").read_text() == "1 2 4 "


def test_retry_failed_fetches_resumes_after_last_attempt(spark):
    _, replay, _ = transports(spark)
    retried = retry_failed_fetches(fetch_pages(sites(spark), replay), replay)
    assert collect_tuples(
        retried, "company_website", "fetched", "rounds", "attempts"
    ) == [
        ("brief", False, 4, 12),
        ("gone", False, 4, 12),
        ("revived", True, 2, 5),
        ("silent", False, 4, 12),
        ("unknown", False, 4, 12),
    ]


def test_live_requests_are_distributed_across_partitions(spark):
    urls = (
        spark.range(500)
        .select(F.col("id").cast("string").alias("company_website"))
        .distinct()
    )
    pages = fetch_pages(urls, LiveWeb(lambda url: Reply(200, ""), partitions=8))
    assert len(set(collect_tuples(pages, F.spark_partition_id(), "fetched"))) == 8


def test_selective_replay_filters_responses_only_within_broadcast_limit(
    spark, monkeypatch
):
    *_, selective = transports(spark)
    requested_sites = sites(spark).filter(
        F.col("company_website").isin("good", "brief")
    )
    assert collect_tuples(selective.responses_for(requested_sites), "url") == [
        ("brief",),
        ("good",),
        ("good",),
    ]
    monkeypatch.setattr(keyed, "MAX_BROADCAST_KEYS", 1)
    assert selective.responses_for(requested_sites) is selective.responses
