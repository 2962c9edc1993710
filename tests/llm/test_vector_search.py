"""Tests for the random projection forest and bit-sliced index against brute-force search."""

import math
from itertools import islice

import numpy as np
import pytest

from sitevec.llm import bit_slices, jobs, jobs_sql
from sitevec.llm.forest import RandomProjectionForest, build_forest, search_forest
from sitevec.operators.batches import normalise_rows
from tests.llm.support import (
    EMBEDDINGS_SCHEMA,
    read,
    sql,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_tuples

INVALID_VECTORS = [
    (90, None),
    (91, [1.0, None]),
    (92, [math.nan]),
    (93, [-math.inf]),
    (None, [1.0]),
]


def brute_force_search(vectors, query_ids, k, score_fn):
    """Return top-k ``(query_id, rank, id, score)`` hits from a dict of vectors, zero-padding short ones."""
    dim = max(map(len, vectors.values()))
    padded = {
        vec_id: np.pad(np.array(v, float), (0, dim - len(v)))
        for vec_id, v in vectors.items()
    }
    hits = []
    for query_id in query_ids:
        scored = sorted(
            (-score_fn(padded[query_id], v), vec_id)
            for vec_id, v in padded.items()
            if vec_id != query_id
        )
        hits += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        ]
    return hits


def cosine(one, other):
    return float((one * other).sum() / np.linalg.norm(one) / np.linalg.norm(other))


def quantised_product(one, other):
    return sum(math.floor(256 * a) * math.floor(256 * b) for a, b in zip(one, other))


def forest_search(rows, queries, k):
    return search_forest(build_forest(rows), queries, k)


def sliced_search(rows, queries, k):
    return bit_slices.search_bit_sliced_index(
        bit_slices.build_bit_sliced_index(rows, block_rows=70), queries, k
    )


def recall(hits, vectors, query_ids):
    expected = brute_force_search(vectors, query_ids, 5, cosine)
    assert [hit[:2] for hit in hits] == [hit[:2] for hit in expected]
    for query_id, _, vec_id, score in hits:
        assert score == pytest.approx(
            cosine(*map(np.array, (vectors[query_id], vectors[vec_id]))), 1e-12
        )
    return len({hit[::2] for hit in hits} & {hit[::2] for hit in expected}) / len(hits)


def test_forest_recall_on_sample(spark, sample):
    vectors = {
        row["vec_id"]: row["embedding"] for row in read(sample.dir, "embeddings")
    }
    hits = collect_tuples(jobs.nearest_embeddings(spark, sample.dir))
    assert (
        recall(hits, vectors, sorted(vec_id for vec_id in vectors if vec_id % 50 == 0))
        >= 0.9
    )


def test_forest_recall_with_small_training_sample_and_duplicate_vectors(spark):
    matrix = np.random.default_rng(0).standard_normal((3000, 16))
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = table(spark, EMBEDDINGS_SCHEMA, vectors.items())
    index = build_forest(vectors_df, leaf_rows=16, sample_rows=200)
    assert (
        index.rows.count() == 3000
        and index.forest.fitted < index.forest.cuts.shape[1] - 1
    )
    hits = collect_tuples(search_forest(index, vectors_df.filter("vec_id % 50 = 0"), 5))
    assert recall(hits, vectors, range(0, 3000, 50)) >= 0.9
    assert [vec_id for query_id, _, vec_id, _ in hits if query_id == 150] == [
        0,
        3,
        6,
        9,
        12,
    ]


def test_traversal_visits_query_leaves_first_and_every_leaf_once():
    unit_vectors = normalise_rows(np.random.default_rng(1).standard_normal((500, 8)))
    forest = RandomProjectionForest.fit(unit_vectors[1:], n_trees=3, depth=5, seed=0)
    assert (
        list(islice(forest.walk(unit_vectors[0]), 3))
        == forest.leaves(unit_vectors)[0].tolist()
    )
    assert sorted(forest.walk(unit_vectors[0])) == list(range(3 * 32))


def test_forest_handles_edge_case_vectors(spark):
    vectors = {
        1: [1.0, 0.0],
        2: [4.0, 0.0],
        3: [2.0],
        4: [0.0, 1e-30, 1e-30],
        5: [-1e30, 1e30],
    }
    records = [
        *vectors.items(),
        (2, [4.0, 0.0]),
        (6, [0.0, -0.0]),
        (7, []),
        *INVALID_VECTORS,
    ]
    vectors_df = with_conflicting_columns(table(spark, EMBEDDINGS_SCHEMA, records))
    hits = collect_tuples(forest_search(vectors_df, vectors_df, 5))
    expected = brute_force_search(vectors, vectors, 5, cosine)
    assert np.allclose(hits, expected, rtol=0, atol=1e-12)


def test_bit_sliced_search_matches_sql(spark, sample):
    expected = sql(sample.dir, "embeddings", jobs_sql.TOP_INNER_PRODUCTS)
    assert_rows_equal(jobs.top_inner_products(spark, sample.dir), expected)


def test_bit_sliced_search_handles_ties_and_edge_cases_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(bit_slices, "TILE_QUERIES", 100)
    coarse_vectors = np.random.default_rng(2).integers(-2, 3, (260, 3)) / 100
    vectors = dict(enumerate(coarse_vectors.tolist(), 100))
    vectors |= {1: [], 2: [0.0] * 3, 3: [-4000.5, 3000.25], 4: [1e-9, -1e-9, 0.0, 7.0]}
    vectors_df = with_conflicting_columns(
        table(
            spark,
            EMBEDDINGS_SCHEMA,
            [*vectors.items(), (3, vectors[3]), *INVALID_VECTORS],
        )
    )
    expected = brute_force_search(vectors, sorted(vectors), 5, quantised_product)
    assert collect_tuples(sliced_search(vectors_df, vectors_df, 5)) == expected


def test_bit_sliced_search_raises_on_score_overflow(spark):
    vectors_df = table(spark, EMBEDDINGS_SCHEMA, [(1, [1e12]), (2, [-1e12])])
    with pytest.raises(Exception, match="64 bits"):
        sliced_search(vectors_df, vectors_df, 1).collect()


@pytest.mark.parametrize("search", [forest_search, sliced_search])
def test_empty_input_or_single_row_returns_no_hits(spark, search):
    empty_df = table(spark, EMBEDDINGS_SCHEMA, [])
    single_row_df = table(spark, EMBEDDINGS_SCHEMA, [(0, [1.0, 2.0])])
    for vectors_df, queries_df in [
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ]:
        assert search(vectors_df, queries_df, 5).collect() == []
