"""Tests for streaming jobs under out-of-order input, crashes and micro-batch replays."""

import json
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from sitevec.operators.fetch import RecordedWeb
from sitevec.plans import stages, stages_sql, upkeep, upkeep_sql
from sitevec.plans.loads import get_stored_companies
from sitevec.plans.loads_sql import LOADED_TEXTS
from sitevec.plans.queues_sql import ELEMENTS, READ_MESSAGES
from sitevec.schemas import COMPANY_FIELDS
from sitevec.sources.buckets import Buckets, UploadTable
from sitevec.sources.inputs import read_table, stream_table
from sitevec.sources.messages import get_queue_table
from sitevec.sources.outputs import Table
from sitevec.sources.stores import Stores
from sitevec.sources.uploads import land_uploads
from sitevec.streaming import (
    crawl,
    crawl_sql,
    queues,
    queues_sql,
    uploads,
    vectors,
    vectors_sql,
)
from sitevec.streaming.runs import await_all, get_inbox_path, start_foreach_batch
from tests.support import (
    CSV_HEADER,
    assert_rows_equal,
    at,
    make_input_df,
    rows,
    collect_tuples,
    write_tables,
)


def delete_last_checkpoint_commit(out):
    """Delete each checkpoint's last commit to simulate a crash just after a batch wrote its outputs."""
    for commits_dir in Path(out.path("checkpoints")).glob("*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


def feed_shuffled_with_replay(spark, data, table_names, out, run_streams):
    """Feed the tables in two pseudo-random halves, with a simulated crash that replays the first batch."""
    for half in range(2):
        for name in table_names:
            df = read_table(spark, data.dir, name)
            half_df = df.filter(
                F.pmod(F.hash(F.monotonically_increasing_id()), 2) == half
            )
            if name == "csv_objects":
                land_uploads(half_df, get_inbox_path(out, name))
            else:
                Table(spark, get_inbox_path(out, name)).append(half_df)
        run_streams(
            *[
                stream_table(spark, get_inbox_path(out, name), name)
                for name in table_names
            ]
        )
        if half == 0:
            delete_last_checkpoint_commit(out)


STREAM_CASES = {
    "windows": (
        ["site_responses"],
        crawl.start_failure_windows,
        crawl.failure_windows,
        crawl_sql.FAILURE_WINDOWS,
    ),
    "sessions": (
        ["site_responses"],
        crawl.start_sessions,
        crawl.SessionTable,
        crawl_sql.FETCH_SESSIONS,
    ),
    "upserts": (
        ["embedded_companies"],
        vectors.start_upserts,
        vectors.latest_vectors,
        vectors_sql.LATEST_SENT_VECTORS,
    ),
    "alerts": (
        ["embedded_companies"],
        vectors.start_alerts,
        vectors.alerts,
        vectors_sql.SAVED_SEARCH_ALERTS,
    ),
    "lags": (
        ["scraped_companies", "embedded_companies"],
        vectors.start_lags,
        vectors.lags,
        vectors_sql.EMBEDDING_LAGS,
    ),
}


@pytest.mark.parametrize("name", STREAM_CASES)
def test_final_table_is_independent_of_arrival_order(spark, awkward, out, name):
    table_names, start_query, get_result_table, expected_sql = STREAM_CASES[name]
    if name == "alerts":
        start_query = partial(
            start_query, requests=read_table(spark, awkward.dir, "search_requests")
        )
    feed_shuffled_with_replay(
        spark,
        awkward,
        table_names,
        out,
        lambda *streams: await_all(start_query(*streams, out=out)),
    )
    assert_rows_equal(get_result_table(out).read(), awkward.sql(expected_sql))


def test_late_arriving_file_does_not_overwrite_newer_records(spark, awkward, out):
    transport = RecordedWeb(read_table(spark, awkward.dir, "site_responses"))
    paths = (
        get_inbox_path(out, "csv_objects"),
        out.path("stores"),
        out.path("checkpoints/load"),
    )

    def run_streams(_):
        await_all(uploads.start_loading(spark, *paths, out, transport))

    feed_shuffled_with_replay(spark, awkward, ["csv_objects"], out, run_streams)
    assert_rows_equal(
        get_stored_companies(Stores.under(out)).select("id", *COMPANY_FIELDS),
        awkward.sql(f"SELECT * EXCLUDE (page_text) FROM ({LOADED_TEXTS})"),
    )
    rejects_df = out.table("rejects").read()
    assert rejects_df.count() == rejects_df.select("position").distinct().count() > 0


def test_chained_stages_quarantine_once_and_keep_latest_record(spark, awkward, out):
    stores = Stores.under(out, origin=awkward.dir)
    transport = RecordedWeb(read_table(spark, awkward.dir, "site_responses"))

    def run_streams(deliveries_df):
        for start_stage in queues.build_stage_starters(
            deliveries_df, stores, out, transport
        ):
            await_all(start_stage())

    feed_shuffled_with_replay(spark, awkward, ["queue_deliveries"], out, run_streams)
    assert_rows_equal(
        stores.metadata.read().select("id", *COMPANY_FIELDS, "provenance.entry_queue"),
        awkward.sql(
            f"SELECT * EXCLUDE (has_vector) FROM ({queues_sql.DRAINED_METADATA})"
        ),
    )
    quarantined = [
        row
        for stage in ("scrape", "embed", "store_vector", "store_metadata")
        for row in rows(out.child(stage).table("bad_messages").read().drop("raw_text"))
    ]
    expected = awkward.sql(
        f"""SELECT delivery_id, record_no, queue_name, status AS reason
        FROM ({READ_MESSAGES}) WHERE status <> 'ok' AND queue_name <> 'unknown'"""
    )
    assert_rows_equal(quarantined, expected)


def assert_messages_sent_exactly_once(data, out):
    delivery_ids_by_message = {
        (row["queue_name"], row["message_id"], row["body"]): row["delivery_ids"]
        for row in data.sql(queues_sql.MESSAGE_DELIVERIES)
    }
    n_unreadable = len(data.sql(f"SELECT 1 FROM {ELEMENTS}")) - sum(
        map(len, delivery_ids_by_message.values())
    )
    assert out.table("unreadable_records").read().count() == n_unreadable
    for *message, delivery_id in out.table("messages").read().collect():
        assert delivery_id in delivery_ids_by_message.pop(tuple(message))
    assert not delivery_ids_by_message


def test_redeliveries_are_deduplicated_across_restart(spark, awkward, out):
    def run_streams(deliveries_df):
        await_all(queues.start_deduplication(deliveries_df, out))

    feed_shuffled_with_replay(spark, awkward, ["queue_deliveries"], out, run_streams)
    assert_messages_sent_exactly_once(awkward, out)


def test_backfill_is_idempotent(spark, sample, out):
    for _ in range(2):
        queues.stream_distinct_messages(spark, sample.dir, out.folder)
    assert_messages_sent_exactly_once(sample, out.child("stream_distinct_messages"))


def test_jobs_share_output_folder_and_pick_up_new_rows_on_rerun(
    spark, awkward, out, tmp_path
):
    table_names = "scraped_companies", "embedded_companies"
    initial_data = write_tables(
        tmp_path, **{n: awkward.sql(f"FROM {n} WHERE seq % 3 = 0") for n in table_names}
    )
    for job, expected_sql in [
        (vectors.stream_embedding_lag, vectors_sql.EMBEDDING_LAGS),
        (vectors.stream_upserts_by_send_time, vectors_sql.LATEST_SENT_VECTORS),
        (upkeep.compact_vector_log, upkeep_sql.COMPACT_VECTOR_LOG),
    ]:
        job(spark, initial_data.dir, out.folder)
        assert_rows_equal(
            job(spark, awkward.dir, out.folder), awkward.sql(expected_sql)
        )


def read_notified_file_records(buckets, out):
    stream_args = (
        get_inbox_path(out, "upload_notices"),
        buckets,
        out.path("checkpoints/notices"),
    )
    await_all(uploads.start_queueing(*stream_args, out))
    return stages.to_file_records(get_queue_table(out, "company").read())


def test_each_notified_file_version_is_queued_once_across_restart(spark, awkward, out):
    buckets = UploadTable(
        read_table(spark, awkward.dir, "csv_objects"), out.path("buckets")
    )
    feed_shuffled_with_replay(
        spark,
        awkward,
        ["upload_notices"],
        out,
        lambda _: read_notified_file_records(buckets, out),
    )
    assert_rows_equal(
        read_notified_file_records(buckets, out),
        awkward.sql(stages_sql.CSV_TO_COMPANY_MESSAGES),
    )


def test_only_object_version_current_at_notification_time_is_written(
    spark, out, tmp_path
):
    objects = [
        {
            "object_id": n,
            "bucket_name": "lists",
            "object_key": key,
            "uploaded_at": at(10 * n),
        }
        | {"file_bytes": f"{CSV_HEADER}\nVersion {n},x.test,1,Oslo".encode()}
        for n, key in enumerate(["a.csv", "a.csv", "a.csv", "unannounced.csv"])
    ]
    event = {"s3": {"bucket": {"name": "lists"}, "object": {"key": "a.csv"}}}
    notice = {
        "notice_id": 1,
        "received_at": at(15),
        "payload": json.dumps({"Records": [event]}),
    }
    data = write_tables(tmp_path, csv_objects=objects, upload_notices=[notice])
    queued_df = uploads.stream_upload_notices(spark, data.dir, out.folder)
    assert collect_tuples(queued_df, "object_id", "company_name") == [(1, "Version 1")]
    file_contents = [path.read_bytes() for path in Path(out.folder).rglob("*.csv")]
    assert file_contents == [objects[1]["file_bytes"]]


def test_loads_overwritten_and_hidden_files_from_local_bucket(spark, out, tmp_path):
    (bucket := tmp_path / "buckets/lists").mkdir(parents=True)

    def upload_and_notify(*keys, **contents):
        for name, company in contents.items():
            (bucket / f"{name}.csv").write_text(
                f"{CSV_HEADER}\n{company},x.test,1,Oslo"
            )
        events = [
            {"s3": {"bucket": {"name": "lists"}, "object": {"key": key}}}
            for key in keys
        ]
        notice = {
            "notice_id": 1,
            "received_at": at(),
            "payload": json.dumps({"Records": events}),
        }
        Table(spark, get_inbox_path(out, "upload_notices")).append(
            make_input_df(spark, "upload_notices", [notice])
        )
        return read_notified_file_records(Buckets(str(bucket.parent)), out)

    upload_and_notify(
        "a.csv",
        "_b.csv",
        "missing.csv",
        "../lists/c.csv",
        a="First",
        _b="Hidden",
        c="Unnamed",
    )
    queued_df = upload_and_notify("a.csv", "_b.csv", a="Second")
    assert collect_tuples(queued_df, "company_name") == [
        ("First",),
        ("Hidden",),
        ("Second",),
    ]
    assert (
        collect_tuples(out.table("read/bad_notices").read(), "reason")
        == [("no_file",)] * 2
    )


def test_failing_query_stops_other_queries(spark, out):
    def start_query(name, process_batch):
        rate_df = spark.readStream.format("rate").load()
        return start_foreach_batch(
            rate_df, process_batch, out.path(name), interval="1 second"
        )

    def fail_batch(batch_df, label):
        raise OSError("made-up write error")

    healthy_query = start_query("healthy", lambda batch_df, label: None)
    with pytest.raises(StreamingQueryException, match="write error"):
        await_all(healthy_query, start_query("failing", fail_batch))
    assert not healthy_query.isActive
