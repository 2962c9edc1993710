"""Tests for end-to-end loads and the stages that call the embedding model."""

import os

import numpy as np
import pytest

from sitevec.operators.embedding import Embedder
from sitevec.operators.fetch import LiveWeb, Reply
from sitevec.plans import crawl, loads, stages
from sitevec.plans.crawl_sql import REFRESH_DECISIONS
from sitevec.plans.loads_sql import (
    CRAWLED_TEXTS,
    INGEST_OUTCOMES,
    LOADED_TEXTS,
    MERGED_TEXTS,
)
from sitevec.plans.rules_sql import LATEST_PAGES
from sitevec.plans.stages_sql import valid_messages
from sitevec.plans.uploads_sql import AUDIT_CSV_FILES
from sitevec.schemas import COMPANY_FIELDS
from sitevec.sources.messages import get_queue_table
from sitevec.sources.stores import Stores
from sitevec.streaming.listings import ingest_lists_stream
from sitevec.streaming.uploads import ingest_company_files_stream
from tests.support import (
    CSV_HEADER,
    assert_rows_equal,
    cut_text,
    rows,
    sha256,
    collect_tuples,
)


def expected_embedding(text):
    [embedding] = Embedder().model([cut_text(text)[1]])
    return (embedding / np.linalg.norm(embedding)).tolist()


def expected_loaded_companies(data, query):
    """Return the query's rows with the page text replaced by its length, token count and embedding."""
    expected = data.sql(query)
    for row in expected:
        text = row.pop("page_text")
        row |= dict(
            text_chars=len(text),
            n_tokens=cut_text(text)[0],
            embedding=expected_embedding(text),
        )
    return expected


@pytest.mark.parametrize("job", [loads.ingest_lists, ingest_lists_stream])
def test_ingests_company_lists(spark, awkward, job):
    assert_rows_equal(
        job(spark, awkward.dir), expected_loaded_companies(awkward, CRAWLED_TEXTS)
    )


@pytest.mark.parametrize(
    "job", [loads.ingest_company_files, ingest_company_files_stream]
)
def test_ingests_company_files(spark, data, out, job):
    assert_rows_equal(
        job(spark, data.dir, out.folder), expected_loaded_companies(data, LOADED_TEXTS)
    )
    assert_rows_equal(
        out.child(job.__name__)
        .table("unreadable_files")
        .read()
        .select("object_id", "reason"),
        data.sql(f"""SELECT object_id, status AS reason FROM ({AUDIT_CSV_FILES})
            WHERE status NOT IN ('ok', 'ignored')"""),
    )


def test_ingest_into_existing_stores_is_idempotent(spark, data, out):
    expected = data.sql(MERGED_TEXTS)
    for row in expected:
        if text := row.pop("page_text"):
            row["embedding"] = expected_embedding(text)
    assert_rows_equal(
        loads.ingest_into_existing_stores(spark, data.dir, out.folder), expected
    )

    stores = Stores.under(out.child("ingest_into_existing_stores"))
    vectors = rows(stores.vectors.read())
    metadata = rows(stores.metadata.read())
    assert vectors and metadata
    loads.ingest_into_existing_stores(spark, data.dir, out.folder)
    assert_rows_equal(stores.vectors.read(), vectors)
    assert_rows_equal(stores.metadata.read(), metadata)


def test_every_row_is_stored_or_rejected_with_a_reason(spark, tmp_path, out):
    (tmp_path / "in").mkdir()
    lines = [
        "old,one.test,45,USA",
        "new,http://www.one.test/x,592,",
        "b,short.test,1,x",
    ]
    lines += ["c,down.test,1,x", "d,down.test,1,x", "e,refused.test,1,x"]
    (tmp_path / "in/list.csv").write_text("\n".join([CSV_HEADER, *lines]))

    def fake_client(url):
        return Reply(
            500 if "down" in url else 200,
            f"<p>{url}</p>" * (1 if "short" in url else 9),
        )

    transport = LiveWeb(fake_client, sleep=lambda seconds: None)
    embedder = Embedder(
        lambda texts: [None if "refused" in t else [3, 4] for t in texts]
    )
    paths = str(tmp_path / "in"), out.path("stores")
    stores = loads.load_folder(spark, *paths, transport, embedder, out.folder)

    key = sha256("https://www.one.test")
    fields = ("new", "https://www.one.test", "500+", "NA")
    assert collect_tuples(stores.vectors.read(), "id", "values", "metadata") == [
        (key, [0.6, 0.8], fields)
    ]
    assert collect_tuples(stores.metadata.read(), "id", *COMPANY_FIELDS) == [
        (key, *fields)
    ]
    assert collect_tuples(out.table("rejects").read(), "company_name", "reason") == [
        ("b", "text_too_short"),
        ("c", "fetch_failed"),
        ("d", "fetch_failed"),
        ("e", "embed_failed"),
    ]


def test_files_with_colliding_ids_get_distinct_positions(
    spark, tmp_path, out, monkeypatch
):
    monkeypatch.setattr("sitevec.sources.uploads.PATH_BITS", 0)
    (input_dir := tmp_path / "in").mkdir()
    for name in ("a.csv", "b.csv"):
        (input_dir / name).write_text(f"{CSV_HEADER}\n{name},down.test,1,x")
        os.utime(input_dir / name, (1e9, 1e9))
    transport = LiveWeb(lambda url: Reply(500, ""), sleep=lambda seconds: None)
    loads.load_folder(
        spark, str(input_dir), out.path("stores"), transport, out_dir=out.folder
    )
    [first_position], [second_position] = collect_tuples(
        out.table("rejects").read(), "position"
    )
    assert first_position[0] == second_position[0] and first_position != second_position


def test_outcome_counts_and_rejects_are_written(spark, awkward, out):
    loads.ingest_outcomes(spark, awkward.dir, out.folder)
    counts = awkward.sql(
        f"SELECT outcome, count(*) AS count FROM ({INGEST_OUTCOMES}) GROUP BY 1"
    )
    assert_rows_equal(out.table("ingest_outcomes/outcome_counts").read(), counts)
    assert_rows_equal(
        out.table("ingest_outcomes/rejects").read().drop("site", "text_chars"),
        awkward.sql(f"""SELECT company_rows.*, outcome AS reason
            FROM company_rows JOIN ({INGEST_OUTCOMES}) USING (seq)
            WHERE outcome IN ('fetch_failed', 'text_too_short')"""),
    )


def test_embedding_stage_embeds_text_and_rejects_blank_messages(spark, data, out):
    queued = data.sql(
        f"SELECT delivery_id, record_no, {CSV_HEADER}, scraped_text FROM {valid_messages('embedding')}"
    )
    expected = []
    for row in queued:
        if (text := row.pop("scraped_text")).split():
            n_tokens = cut_text(text)[0]
            row |= {
                "n_tokens": n_tokens,
                "truncated": n_tokens > 8000,
                "embeddings": expected_embedding(text),
            }
            expected.append(row)
    assert_rows_equal(
        stages.embed_scraped_messages(spark, data.dir, out.folder), expected
    )
    job_output = out.child("embed_scraped_messages")
    assert get_queue_table(job_output, "vector").read().count() == len(expected)
    assert job_output.child("embed").table("rejects").read().count() == len(
        queued
    ) - len(expected)


def test_only_new_and_changed_texts_are_embedded(spark, data):
    expected = data.sql(
        f"""SELECT decided.*, page_text FROM ({REFRESH_DECISIONS}) AS decided
        JOIN {LATEST_PAGES} USING (url)"""
    )
    for row in expected:
        text = row.pop("page_text")
        row["embedding"] = (
            expected_embedding(text) if row["decision"] in ("new", "changed") else None
        )
    assert_rows_equal(crawl.refresh_changed_pages(spark, data.dir), expected)
