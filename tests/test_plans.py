"""Tests for the scans and shuffles in physical plans, which determine job cost on large tables."""

import re

import pytest

from sitevec.plans import audits, crawl, listings, loads, searches, texts, uploads
from sitevec.session import preferring
from sitevec.sources import inputs


@pytest.fixture
def plan(spark, awkward, capsys, monkeypatch):
    """Provide a function that returns a job's physical plan as it would be on large tables.

    Automatic broadcast joins and repartitioning of small inputs are disabled.
    """
    monkeypatch.setattr(inputs, "ROW_GROUP_BYTES", 0)

    def explain(job):
        with preferring(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            job(spark, awkward.dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def count(operator, plan_text):
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan_text, re.MULTILINE))


@pytest.mark.parametrize(
    "job, shuffles, python_passes",
    [
        (listings.clean_companies, 0, 0),
        (texts.reduce_embeddings, 0, 0),
        (audits.audit_stored_vectors, 0, 0),
        (crawl.extract_text, 0, 1),
        (crawl.refresh_changed_pages, 1, 3),
        (searches.similar_companies_filtered, 1, 1),
        (loads.ingest_lists, 2, 2),
    ],
)
def test_shuffle_and_python_udf_counts(plan, job, shuffles, python_passes):
    plan_text = plan(job)
    assert count("Exchange", plan_text) == shuffles
    assert count("(ArrowEvalPython|MapInArrow)", plan_text) == python_passes
    assert (
        count("(CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython)", plan_text)
        == 0
    )


@pytest.mark.parametrize(
    "job, column",
    [
        (crawl.site_outages, "html"),
        (crawl.plan_recrawl, "html"),
        (crawl.retry_yield, "html"),
        (audits.reconcile_stores, "embedding"),
        (audits.index_coverage, "embedding"),
        (uploads.find_missed_uploads, "file_bytes"),
    ],
)
def test_unused_large_columns_are_pruned(plan, job, column):
    schemas = re.findall("ReadSchema: (.*)", plan(job))
    assert schemas and not any(column in schema for schema in schemas)


def test_ingest_drops_failed_and_outdated_pages_before_shuffle(plan):
    plan_text = plan(loads.ingest_lists)
    assert "EqualNullSafe(status_code,200)" in plan_text
    assert plan_text.count("row_number(), 1, Partial") == 2
