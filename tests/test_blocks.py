"""Tests for pairwise row comparison over materialised blocks."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from sitevec.operators import blocks, mirrors
from sitevec.operators.batches import normalise_rows
from sitevec.schemas import LONG, make_struct
from tests.support import make_clustered_vectors, collect_tuples, make_vector_df


def test_each_pair_is_compared_once_in_bounded_blocks_despite_skew(spark, monkeypatch):
    def summarise_block_pair(left, right):
        count = len(right)
        total = sum(right["id"].to_pylist())
        yield pa.table(
            [left["id"], [count] * len(left), [total] * len(left)], schema.names
        )

    monkeypatch.setattr(blocks, "BLOCK_ROWS", 200)
    schema = make_struct(id=LONG, met=LONG, total=LONG)
    skewed_df = spark.range(1000).selectExpr(
        "id", "int(if(id < 700, 0, id % 30)) AS cell"
    )
    stats_df = blocks.map_block_pairs(skewed_df, summarise_block_pair, schema)
    actual = collect_tuples(
        stats_df.groupBy("id").agg(F.sum("met"), F.sum("total"), F.max("met") < 250)
    )
    assert actual == [(n, 1000, sum(range(1000)), True) for n in range(1000)]


def test_finds_near_duplicates_close_to_threshold_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 150)
    originals = make_clustered_vectors(300, noise=100)
    perturbed = normalise_rows(
        originals + 0.329 * make_clustered_vectors(300, 1, noise=100)
    )
    match_indices = np.flatnonzero(np.vecdot(originals, perturbed) >= 0.9499995)
    groups = mirrors.find_near_duplicate_groups(
        make_vector_df(spark, np.concatenate([originals, perturbed]))
    )
    actual = collect_tuples(
        groups.filter("id != group_id").selectExpr("int(group_id) a", "int(id) b")
    )
    assert (
        actual == [(n, 300 + n) for n in match_indices]
        and 50 < len(match_indices) < 250
    )


def test_empty_input_returns_no_groups(spark):
    assert mirrors.find_near_duplicate_groups(
        make_vector_df(spark, make_clustered_vectors(1)).limit(0)
    ).isEmpty()
