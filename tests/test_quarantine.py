"""Tests that jobs write rejected records to quarantine tables along with the reason."""

from pathlib import Path

from sitevec.plans import crawl, queues, stages, texts, upkeep, uploads
from sitevec.plans.crawl_sql import REDRIVE_FAILED_FETCHES
from sitevec.plans.queues_sql import READ_MESSAGES
from sitevec.plans.rules_sql import FETCHED_PAGES, VALID_WRITES
from sitevec.plans.stages_sql import valid_messages
from sitevec.plans.texts_sql import FILTER_MIN_TEXT, REDUCE_EMBEDDINGS
from sitevec.plans.uploads_sql import (
    AUDIT_CSV_FILES,
    DECODE_FILE_EVENTS,
    REACHED_OBJECTS,
)
from sitevec.streaming.uploads import stream_companies
from sitevec.streaming.vectors import stream_upserts_by_send_time
from tests.support import assert_rows_equal, collect_tuples

UNREADABLE_FILES_SQL = f"""SELECT object_id, status AS reason, missing_columns FROM ({AUDIT_CSV_FILES})
    WHERE status NOT IN ('ok', 'ignored')"""


def assert_table_matches(out, table_name, expected):
    assert expected
    assert_rows_equal(out.table(table_name).read().select(*expected[0]), expected)


def test_invalid_notifications_are_quarantined_with_payload(spark, awkward, out):
    uploads.decode_file_events(spark, awkward.dir, out.folder)
    bad_notices_sql = f"""SELECT DISTINCT notice_id, record_no, payload
        FROM ({DECODE_FILE_EVENTS}) JOIN upload_notices USING (notice_id) WHERE status <> 'ok'"""
    assert_table_matches(
        out, "decode_file_events/bad_notices", awkward.sql(bad_notices_sql)
    )


def test_csv_stage_quarantines_missing_file_notifications_and_unreadable_files(
    spark, awkward, out
):
    stages.csv_to_company_messages(spark, awkward.dir, out.folder)
    bad_notices_sql = f"""SELECT DISTINCT notice_id, record_no, if(status = 'ok', 'no_file', status) AS reason
        FROM ({DECODE_FILE_EVENTS}) AS event JOIN upload_notices USING (notice_id)
        WHERE status <> 'ok' OR object_key LIKE '%.csv' AND NOT EXISTS (
            FROM csv_objects WHERE bucket_name = event.bucket_name
                AND object_key = event.object_key AND uploaded_at <= received_at)"""
    assert_table_matches(
        out, "csv_to_company_messages/read/bad_notices", awkward.sql(bad_notices_sql)
    )
    unreadable_sql = f"{UNREADABLE_FILES_SQL} AND object_id IN ({REACHED_OBJECTS})"
    assert_table_matches(
        out,
        "csv_to_company_messages/read/unreadable_files",
        awkward.sql(unreadable_sql),
    )


def test_company_stream_quarantines_unreadable_files_and_limits_files_per_partition(
    spark, awkward, out
):
    companies_df = stream_companies(spark, awkward.dir, out.folder)
    unreadable_df = (
        out.table("stream_companies/unreadable_files").read().drop("object_key")
    )
    assert_rows_equal(unreadable_df, awkward.sql(UNREADABLE_FILES_SQL))
    for [day] in collect_tuples(companies_df.select("upload_day").distinct()):
        files = Path(out.path("stream_companies/companies")).glob(
            f"*/upload_day={day}/*.parquet"
        )
        assert len(list(files)) in (1, 2)


def test_invalid_messages_are_quarantined(spark, awkward, out):
    queues.read_messages(spark, awkward.dir, out.folder)
    bad_messages_sql = f"""SELECT delivery_id, record_no, status AS reason FROM ({READ_MESSAGES})
        WHERE status <> 'ok'"""
    assert_table_matches(
        out, "read_messages/bad_messages", awkward.sql(bad_messages_sql)
    )


def test_failed_scrapes_are_quarantined(spark, awkward, out):
    stages.scrape_company_messages(spark, awkward.dir, out.folder)
    rejects_sql = f"""SELECT delivery_id, record_no,
            if(url IS NULL, 'fetch_failed', 'text_too_short') AS reason
        FROM {valid_messages("company")} LEFT JOIN {FETCHED_PAGES} ON company_website = url
        WHERE url IS NULL OR length(page_text) < 100"""
    assert_table_matches(
        out, "scrape_company_messages/scrape/rejects", awkward.sql(rejects_sql)
    )


def test_redrive_routes_failed_fetches_to_recovered_pages_or_dead_letters(
    spark, awkward, out
):
    crawl.fetch_pages(spark, awkward.dir, out.folder)
    crawl.redrive_failed_fetches(spark, awkward.dir, out.folder)
    dead_letters_sql = (
        f"SELECT company_website FROM ({REDRIVE_FAILED_FETCHES}) WHERE NOT recovered"
    )
    assert_table_matches(
        out, "redrive_failed_fetches/dead_letters", awkward.sql(dead_letters_sql)
    )
    recovered_sql = f"""SELECT company_website, html
        FROM ({REDRIVE_FAILED_FETCHES}) JOIN site_responses USING (response_id)"""
    assert_table_matches(
        out, "redrive_failed_fetches/recovered_pages", awkward.sql(recovered_sql)
    )


def test_short_texts_are_quarantined(spark, awkward, out):
    texts.filter_min_text(spark, awkward.dir, out.folder)
    rejects_sql = f"""SELECT DISTINCT seq, 'text_too_short' AS reason
        FROM scraped_companies ANTI JOIN ({FILTER_MIN_TEXT}) USING (seq)"""
    assert_table_matches(out, "filter_min_text/rejects", awkward.sql(rejects_sql))


def test_failed_embedding_responses_are_quarantined(spark, awkward, out):
    texts.reduce_embeddings(spark, awkward.dir, out.folder)
    rejects_sql = f"""SELECT reply_id, 'embed_failed' AS reason
        FROM model_replies ANTI JOIN ({REDUCE_EMBEDDINGS}) USING (reply_id)"""
    assert_table_matches(out, "reduce_embeddings/rejects", awkward.sql(rejects_sql))


def test_invalid_writes_are_quarantined_once_in_batch_and_streaming(
    spark, awkward, out
):
    invalid_writes_sql = f"SELECT DISTINCT seq FROM embedded_companies ANTI JOIN {VALID_WRITES} USING (seq)"
    for job in (upkeep.upsert_both_stores, stream_upserts_by_send_time):
        job(spark, awkward.dir, out.folder)
        assert_table_matches(
            out.child(job.__name__), "invalid_writes", awkward.sql(invalid_writes_sql)
        )
