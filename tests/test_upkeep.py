"""Tests for the store contents after maintenance jobs run, and for their behavior on rerun."""

import json
from collections import Counter
from pathlib import Path

import pytest

from sitevec.plans import stages, upkeep
from sitevec.plans.rules_sql import is_finite_vector
from sitevec.plans.upkeep_sql import (
    PURGE_DEAD_SITES,
    REKEY_STORED_SITES,
    UPSERT_BOTH_STORES,
)
from sitevec.schemas import COMPANY_FIELDS
from sitevec.sources.messages import get_queue_table
from sitevec.sources.outputs import Table
from sitevec.sources.stores import Stores
from tests.support import assert_rows_equal, rows


def fail_appends_to(monkeypatch, table_name):
    original_append = Table.append

    def failing_append(table, *args):
        if Path(table.path).name == table_name:
            raise OSError("made-up write error")
        return original_append(table, *args)

    monkeypatch.setattr(Table, "append", failing_append)


def test_rerun_recovers_from_upsert_failure_between_stores(
    spark, awkward, out, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(OSError, match="write error"):
        fail_appends_to(patch, "metadata")
        upkeep.upsert_both_stores(spark, awkward.dir, out.folder)
    recovered_df = upkeep.upsert_both_stores(spark, awkward.dir, out.folder)
    assert_rows_equal(recovered_df, awkward.sql(UPSERT_BOTH_STORES))


def test_metadata_is_not_published_when_vector_write_fails(
    spark, awkward, out, monkeypatch
):
    fail_appends_to(monkeypatch, "vectors")
    with pytest.raises(OSError, match="write error"):
        stages.store_vector_messages(spark, awkward.dir, queues_dir=out.folder)
    assert not get_queue_table(out, "metadata").exists()


def test_repair_rerun_finds_only_orphans_and_queues_them_once(spark, awkward, out):
    pending_df = stages.csv_to_company_messages(
        spark, awkward.dir, queues_dir=out.folder
    )
    for _ in range(2):
        rerun_rows = rows(
            upkeep.repair_metadata_store(
                spark, awkward.dir, out.folder, None, out.folder
            )
        )
    assert {row["action"] for row in rerun_rows} == {"unchanged", "orphan"}
    assert_rows_equal(
        [
            json.loads(message["body"])
            for message in rows(get_queue_table(out, "company").read())
        ],
        [
            {f: row[f] for f in COMPANY_FIELDS}
            for row in rerun_rows
            if row["action"] == "orphan"
        ]
        + rows(pending_df.select(*COMPANY_FIELDS)),
    )


def test_rekey_keeps_deduplicated_records_and_is_idempotent(spark, awkward, out):
    upkeep.rekey_stored_sites(spark, awkward.dir, out.folder)
    rerun_rows = rows(upkeep.rekey_stored_sites(spark, awkward.dir, out.folder))
    assert all(row["kept"] and row["id"] == row["old_id"] for row in rerun_rows)
    assert_rows_equal(
        Stores.under(out.child("rekey_stored_sites")).vectors.read().drop("provenance"),
        awkward.sql(f"""
            SELECT moves.id, embedding AS "values", if(metadata IS NULL, NULL,
                struct_update(metadata, company_website := moves.company_website)) AS metadata
            FROM ({REKEY_STORED_SITES}) AS moves JOIN stored_vectors ON stored_vectors.id = old_id
            WHERE kept AND store = 'vectors'"""),
    )


def test_purged_records_are_archived(spark, awkward, out):
    upkeep.purge_dead_sites(spark, awkward.dir, out.folder)
    assert upkeep.purge_dead_sites(spark, awkward.dir, out.folder).isEmpty()
    job_out = out.child("purge_dead_sites")
    stores = Stores.under(job_out)
    purged_join_sql = f"({PURGE_DEAD_SITES}) USING (id)"
    vectors_df = (
        stores.vectors.read()
        .drop("provenance")
        .withColumnRenamed("values", "embedding")
    )
    assert_rows_equal(
        vectors_df, awkward.sql(f"FROM stored_vectors ANTI JOIN {purged_join_sql}")
    )
    metadata_df = stores.metadata.read().drop("provenance")
    assert_rows_equal(
        metadata_df, awkward.sql(f"FROM stored_metadata ANTI JOIN {purged_join_sql}")
    )
    archived_df = (
        job_out.table("archive").read().select("metadata_record.*").dropna(subset="id")
    )
    assert_rows_equal(
        archived_df.drop("provenance"),
        awkward.sql(f"FROM stored_metadata SEMI JOIN {purged_join_sql}"),
    )


def test_exported_records_round_trip_through_json(spark, data, out):
    for _ in range(2):
        exported = rows(upkeep.export_vector_batches(spark, data.dir, out.folder))
    fields = ", ".join(f"{name} := metadata.{name}" for name in COMPANY_FIELDS)
    expected = data.sql(
        f"""SELECT id, embedding AS "values", struct_pack({fields}) AS metadata
        FROM stored_vectors WHERE len(embedding) = 256 AND {is_finite_vector("embedding")} ORDER BY id"""
    )
    exported.sort(key=lambda row: row["id"])
    assert [json.loads(row["record_json"]) for row in exported] == expected
    batch_sizes = Counter(row["batch_id"] for row in exported).values()
    assert max(batch_sizes) == 100 and len(exported) / len(batch_sizes) >= 50
    n_stored = len(data.sql("SELECT id FROM stored_vectors"))
    job_out = out.child("export_vector_batches")
    assert job_out.table("unexportable").read().count() == n_stored - len(expected)
    files = Path(job_out.path("upsert_requests")).rglob("part-*")
    requests = [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]
    assert sum(len(request["vectors"]) for request in requests) == len(expected)


def test_log_compaction_is_idempotent(spark, awkward, out):
    compacted_df = upkeep.compact_vector_log(spark, awkward.dir, out.folder)
    assert len(out.table("compact_vector_log/vector_log").live_parts()) > 1
    recompacted_df = upkeep.compact_log(
        compacted_df.drop("is_current"), out.table("again")
    )
    assert_rows_equal(recompacted_df.select(compacted_df.columns), rows(compacted_df))
