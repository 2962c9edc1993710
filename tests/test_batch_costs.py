"""Tests that a small micro-batch reads a similar row count when a store, crawl or log grows 10x."""

from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from sitevec.operators.fetch import StoredCrawl, fetch_pages
from sitevec.sources.outputs import write_for_lookups
from sitevec.sources.stores import Stores
from sitevec.streaming.runs import read_log_periods, get_period_log

ROW_COUNTS = 30_000, 300_000


def count_rows_read(spark, action):
    """Run an action and return the total number of input records its tasks read."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        status_store.lastStageAttempt(stage_id).inputRecords() for stage_id in stage_ids
    )


def upsert_into_stores(spark, out, size):
    def make_records(count):
        provenance = (
            "named_struct('feed', 'lists', 'position', array(id)) AS provenance"
        )
        metadata = "named_struct('company_name', 'Acme') AS metadata"
        return spark.range(count).selectExpr(
            "string(id) AS id", "array(1d) AS values", metadata, provenance
        )

    stores = Stores.under(out)
    stores.upsert(make_records(size))
    return lambda: stores.upsert(make_records(3), "batch")


def fetch_from_crawl(spark, out, size):
    columns = (
        "string(id) AS url",
        "now() AS fetched_at",
        "200 AS status_code",
        "'' AS error_text",
    )
    responses = spark.range(size).selectExpr(
        "id AS response_id", *columns, "md5(string(id)) AS html"
    )
    write_for_lookups(responses, "url").parquet(out.path("crawl"))
    transport = StoredCrawl(spark.read.parquet(out.path("crawl")), selective=True)
    sites = (
        spark.range(15)
        .selectExpr("string(1 + id % 3 * 4) AS company_website")
        .distinct()
    )
    return fetch_pages(sites, transport).collect


def reopen_log(spark, out, size):
    events = spark.range(size).selectExpr("id div 100 AS period", "id % 7 AS site")
    log = get_period_log(out, "log", events.schema)
    log.append(events)
    # The batch has one row in the latest period and one late-arriving row in the earliest.
    return read_log_periods(
        log, spark.range(2).select((F.col("id") * (size // 100 - 1)).alias("period"))
    ).collect


@pytest.mark.parametrize("prepare", [upsert_into_stores, fetch_from_crawl, reopen_log])
def test_rows_read_per_batch_do_not_scale_with_table_size(spark, out, prepare):
    small, large = (
        count_rows_read(spark, prepare(spark, out.child(str(n)), n)) for n in ROW_COUNTS
    )
    assert 0 < large < min(2 * small, ROW_COUNTS[0] / 2)
