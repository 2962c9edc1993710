"""Tests that salting splits hot keys without changing results."""

import random
from itertools import groupby, zip_longest

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sitevec.operators.keyed import split_by_range
from sitevec.operators.ordered import forward_fill, assign_run_numbers
from sitevec.operators.skew import lookup, range_salt
from sitevec.sources import inputs
from tests.support import assert_rows_equal, group_records, collect_tuples

NUM_ROWS = 6000


@pytest.fixture(scope="module")
def events():
    """Generate events with two hot keys: one changes value often, one has runs spanning many salt buckets."""
    rng = random.Random(0)
    records = []
    for n in range(NUM_ROWS):
        key = ("restless", "steady", f"cold{n % 400}")[n % 3]
        value = (
            {1000: 7, 5002: 8}.get(n) if key == "steady" else rng.choice([None, 1, 2])
        )
        records.append({"key": key, "position": [n // 2000 - 1, n], "value": value})
    return records


@pytest.fixture(scope="module")
def table(spark, events):
    return spark.createDataFrame(
        pa.Table.from_pylist(random.Random(1).sample(events, NUM_ROWS))
    )


def test_range_salt_splits_hot_keys_into_small_ordered_buckets(table):
    salt = range_salt(table, ["key"], F.col("position")).alias("piece")
    aggregates = F.count("*"), F.min("position"), F.max("position")
    buckets = collect_tuples(table.groupBy("key", salt).agg(*aggregates).dropna())
    assert {key for key, *_ in buckets} == {"restless", "steady"}
    assert max(count for _, _, count, _, _ in buckets) < NUM_ROWS / 10
    assert all(a[4] < b[3] for a, b in zip(buckets, buckets[1:]) if a[0] == b[0])


def test_runs_are_numbered_across_salt_buckets(table, events):
    expected = []
    for history in group_records(events, "key").values():
        runs = groupby(history, lambda event: event["value"])
        numbered = [
            event | {"run": n} for n, (_, run) in enumerate(runs, 1) for event in run
        ]
        for n, (event, next_event) in enumerate(zip_longest(numbered, history[1:]), 1):
            expected.append(
                event
                | {"row_no": n, "next_position": next_event and next_event["position"]}
            )
    assert_rows_equal(assign_run_numbers(table, ["key"], F.col("value")), expected)


def test_values_are_forward_filled_across_salt_buckets(table, events):
    last_values, expected = {}, []
    for event in events:
        last_values[event["key"]] = event["value"] or last_values.get(event["key"])
        expected.append(event | {"value": last_values[event["key"]]})
    assert_rows_equal(forward_fill(table, ["key"], "value"), expected)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_lookup_matches_plain_join(spark, table, how):
    pairs = [("steady", "s"), ("cold2", "c"), ("unused", "u")]
    names_df = spark.createDataFrame(pairs, ["key", "name"])
    assert collect_tuples(
        lookup(table, names_df, ["key"], "position", how)
    ) == collect_tuples(table.join(names_df, "key", how))


def test_lookup_distributes_hot_key_across_partitions(spark):
    listings_df = spark.range(600_000).select(
        "id", F.sha1(F.col("id").cast("string")).alias("load")
    )
    skewed_df = listings_df.withColumn(
        "key", F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))
    )
    joined_df = lookup(
        skewed_df, spark.range(10).toDF("key").hint("merge"), ["key"], "id"
    )
    by_partition = joined_df.select(
        F.spark_partition_id().alias("task"), "load"
    ).groupBy("task")
    assert (
        max(
            count
            for _, count, _ in by_partition.agg(F.count("*"), F.max("load")).collect()
        )
        < 150_000
    )


def test_split_by_range_covers_every_row_once(spark):
    splits = [
        [n for n, in collect_tuples(split_df)]
        for split_df in split_by_range(spark.range(90), "id", 3)
    ]
    assert sum(splits, []) == list(range(90)) and min(map(len, splits)) > 20


def test_single_file_table_is_repartitioned_only_within_size_thresholds(
    spark, sample, monkeypatch
):
    def count_partitions_and_rows():
        df = inputs.read_repartitioned(spark, sample.dir, "company_rows")
        return df.rdd.getNumPartitions(), df.count()

    n_rows = len(sample.sql("SELECT seq FROM company_rows"))
    assert count_partitions_and_rows() == (1, n_rows)
    monkeypatch.setattr(inputs, "MIN_TASK_BYTES", 1)
    assert count_partitions_and_rows() == (
        spark.sparkContext.defaultParallelism,
        n_rows,
    )
    monkeypatch.setattr(inputs, "ROW_GROUP_BYTES", 1)
    assert count_partitions_and_rows() == (1, n_rows)
