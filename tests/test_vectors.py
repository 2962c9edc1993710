"""Tests for vector validation and arithmetic in Spark and NumPy."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sitevec.functions.vectors import (
    is_finite,
    is_valid_vector,
    l2_norm,
    l2_normalize,
    truncate_dims,
)
from sitevec.operators.batches import (
    aggregate_matrix,
    to_lists,
    to_matrix,
    to_packed,
    normalise_rows,
)
from tests.support import make_clustered_vectors, evaluate_column, make_vector_df

VECTOR_TYPE = "array<double>"


def test_truncation_precedes_normalization(spark):
    vectors = [[3.0, 4.0, 12.0]]
    reduced = evaluate_column(
        spark, lambda v: l2_normalize(truncate_dims(v, 2)), vectors, VECTOR_TYPE
    )
    assert reduced == [[0.6, 0.8]]


def test_normalization_preserves_zero_empty_and_null_vectors(spark):
    vectors = [[0.0, 0.0], [-2.0], [], None]
    assert evaluate_column(spark, l2_normalize, vectors, VECTOR_TYPE) == [
        [0.0, 0.0],
        [-1.0],
        [],
        None,
    ]
    assert evaluate_column(spark, l2_norm, vectors, VECTOR_TYPE) == [
        0.0,
        2.0,
        0.0,
        None,
    ]


@pytest.mark.parametrize("factor", [1e-300, 1e300])
def test_extreme_magnitudes_do_not_overflow_or_underflow(spark, factor):
    vector = [3 * factor, -4 * factor]
    assert evaluate_column(spark, l2_normalize, [vector], VECTOR_TYPE)[
        0
    ] == pytest.approx([0.6, -0.8])
    assert evaluate_column(spark, l2_norm, [vector], VECTOR_TYPE)[
        0
    ] / factor == pytest.approx(5)
    assert normalise_rows(np.array([vector]))[0] == pytest.approx([0.6, -0.8])


def test_is_finite_and_is_valid_vector(spark):
    malformed = [
        None,
        [],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, math.inf],
        [-math.inf, 1.0],
        [None] * 2,
    ]
    vectors = [[-1.0, 0.0], [0.0, -0.0], [1.0], *malformed]
    results = evaluate_column(
        spark,
        lambda v: F.array(is_finite(v), is_valid_vector(v, 2)),
        vectors,
        VECTOR_TYPE,
    )
    assert results == [[True, True], [True, False], [True, False]] + [
        [False, False]
    ] * len(malformed)


@pytest.mark.parametrize("encode", [to_lists, to_packed])
def test_matrix_round_trips_through_sliced_arrow_array(encode):
    matrix = make_clustered_vectors(5)
    assert np.array_equal(to_matrix(encode(matrix).slice(2, 2)), matrix[2:4])


def test_aggregate_matrix_sums_over_all_partitions(spark):
    def add_gram_matrix(acc, batch):
        acc += to_matrix(batch["vector"]).T @ to_matrix(batch["vector"])

    matrix = make_clustered_vectors(50)
    gram_matrix = aggregate_matrix(
        make_vector_df(spark, matrix).repartition(7), add_gram_matrix, (256, 256)
    )
    assert np.allclose(gram_matrix, matrix.T @ matrix)
