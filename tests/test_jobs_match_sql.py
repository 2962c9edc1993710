"""Row-by-row comparison of each job's output with its reference SQL query, where one exists."""

from concurrent.futures import ThreadPoolExecutor
from operator import itemgetter

import pytest

from sitevec.cli import jobs
from sitevec.plans import (
    audits,
    audits_sql,
    crawl,
    crawl_sql,
    handover,
    handover_sql,
    listings,
    listings_sql,
    loads,
    loads_sql,
    queues,
    queues_sql,
    searches,
    searches_sql,
    stages,
    stages_sql,
    texts,
    texts_sql,
    upkeep,
    upkeep_sql,
    uploads,
    uploads_sql,
)
from sitevec.streaming.crawl import stream_fetch_failure_windows, stream_fetch_sessions
from sitevec.streaming.crawl_sql import FAILURE_WINDOWS, FETCH_SESSIONS
from sitevec.streaming.queues import drain_queues_with_restart
from sitevec.streaming.queues_sql import DRAINED_METADATA
from sitevec.streaming.uploads import stream_companies, stream_upload_notices
from sitevec.streaming.uploads_sql import LANDED_COMPANIES
from sitevec.streaming.vectors import (
    stream_embedding_lag,
    stream_saved_search_alerts,
    stream_upserts_by_send_time,
)
from sitevec.streaming.vectors_sql import (
    EMBEDDING_LAGS,
    LATEST_SENT_VECTORS,
    SAVED_SEARCH_ALERTS,
)
from tests.support import assert_rows_equal, rows, write_tables

SQL_MODULES = {
    audits: audits_sql,
    crawl: crawl_sql,
    handover: handover_sql,
    listings: listings_sql,
    loads: loads_sql,
    queues: queues_sql,
    searches: searches_sql,
    stages: stages_sql,
    texts: texts_sql,
    upkeep: upkeep_sql,
    uploads: uploads_sql,
}

# A batch job's reference query is the constant named after the job in upper case.
JOB_SQL = {
    job: getattr(sql_module, name.upper())
    for module, sql_module in SQL_MODULES.items()
    for name, job in jobs().items()
    if job.__module__ == module.__name__ and hasattr(sql_module, name.upper())
} | {
    stream_companies: LANDED_COMPANIES,
    stream_upload_notices: stages_sql.CSV_TO_COMPANY_MESSAGES,
    drain_queues_with_restart: DRAINED_METADATA,
    stream_upserts_by_send_time: LATEST_SENT_VECTORS,
    stream_saved_search_alerts: SAVED_SEARCH_ALERTS,
    stream_embedding_lag: EMBEDDING_LAGS,
    stream_fetch_failure_windows: FAILURE_WINDOWS,
    stream_fetch_sessions: FETCH_SESSIONS,
}


@pytest.fixture(scope="module")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def runs(request, spark):
    """Yield a future per selected test's job. Jobs run concurrently, as one leaves cores idle."""

    def run_job(job, input_tables):
        return rows(job(spark, input_tables.dir))

    cases = [
        t.callspec.params for t in request.session.items if t.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (job, tables): pool.submit(run_job, job, request.getfixturevalue(tables))
        for job, tables in map(itemgetter("job", "tables"), cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("job", JOB_SQL)
def test_job_matches_reference_sql(request, runs, job, tables):
    expected = request.getfixturevalue(tables).sql(JOB_SQL[job])
    assert expected
    assert_rows_equal(runs[job, tables].result(), expected)


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("job", jobs().values())
def test_empty_input_returns_empty_result(runs, job, tables):
    assert runs[job, tables].result() == []
