"""Tests for splitting documents into contiguous shards of near-equal size."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from sitevec.llm import jobs, jobs_sql
from sitevec.llm.sharding import assign_shards, write_shards
from sitevec.session import preferring
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    kept_clashes,
    sql,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, group_records, rows, collect_tuples

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def shard(docs_df, n_shards):
    return assign_shards(docs_df, n_shards, F.octet_length("text"), [F.col("doc_id")])


def test_sample_matches_sql(spark, sample):
    with preferring(spark, NO_COALESCE_SETTINGS):
        result_df = jobs.shard_documents(spark, sample.dir).select(
            "doc_id", "size", "shard", "slot"
        )
        assert_rows_equal(
            result_df, sql(sample.dir, "documents", jobs_sql.DOCUMENT_SHARDS)
        )


def test_shards_stay_ordered_and_balanced_with_skewed_key(spark, tmp_path):
    records = [(n, "é" * (n % 50)) for n in range(400)] + [(7, "same")] * 200
    records += [(None, "first"), (8, None), (9, "")]
    with preferring(spark, NO_COALESCE_SETTINGS):
        sharded_df = shard(
            with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, records)), 7
        )
        write_shards(sharded_df, str(tmp_path / "shards"))
    actual = rows(sharded_df.orderBy("shard", "slot"))
    ids = [row["doc_id"] for row in actual]
    assert len(ids) == len(records) and ids[0] is None and ids[1:] == sorted(ids[1:])
    assert all(map(kept_clashes, actual))
    shard_sizes = []
    for shard_id, shard_rows in group_records(actual, "shard").items():
        shard_sizes.append(sum(len((row["text"] or "").encode()) for row in shard_rows))
        files = sorted((tmp_path / "shards" / f"shard={shard_id}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert (
            slots == [row["slot"] for row in shard_rows] == list(range(len(shard_rows)))
        )
    assert len(shard_sizes) == 7 and all(
        abs(size - sum(shard_sizes) / 7) <= 98 for size in shard_sizes
    )


def test_oversized_row_zero_size_rows_and_empty_input(spark):
    def get_assignments(*texts):
        return collect_tuples(
            shard(table(spark, DOCUMENTS_SCHEMA, enumerate(texts)), 5),
            "doc_id",
            "shard",
            "slot",
        )

    assert get_assignments("a", "b" * 2_000_000, "c", "") == [
        (0, 0, 0),
        (1, 2, 0),
        (2, 4, 0),
        (3, 4, 1),
    ]
    assert get_assignments("", None) == [(0, 0, 0), (1, 0, 1)]
    assert get_assignments() == []
