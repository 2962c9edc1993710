"""Partition the unit sphere into cells using spherical k-means.

Searching only the cells near a query gives an inverted file (IVF) index (Sivic and Zisserman, ICCV
2003). With about sqrt(n) cells for n vectors, finding a query's cells costs as much as scanning one.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitevec.operators.batches import (
    aggregate_matrix,
    scatter_add,
    max_chunk_rows,
    to_matrix,
    normalise_rows,
)
from sitevec.session import cached

# Caps the centroid broadcast at 64 MB for 256 dimensions. ``SubcellTree`` subdivides cells further.
MAX_CELLS = 32_768

TRAINING_ROWS_PER_CELL = 64
ITERATIONS = 3


def choose_cell_count(n_vectors: int) -> int:
    """Return the integer square root of ``n_vectors``, clamped between 1 and ``MAX_CELLS``."""
    return min(max(1, math.isqrt(n_vectors)), MAX_CELLS)


def sample_training_vectors(
    vectors: DataFrame, n_vectors: int, n_cells: int
) -> DataFrame:
    """Sample training vectors, deduplicated so that duplicates do not skew the centroids."""
    fraction = min(1.0, TRAINING_ROWS_PER_CELL * n_cells / max(1, n_vectors))
    return vectors.select("vector").sample(fraction, seed=0).distinct()


def sample_distinct_vectors(vectors: DataFrame, n: int, seed: int) -> DataFrame:
    """Sample at most ``n`` distinct vectors, keyed by ``pick``, independently of partitioning."""
    vector_hash = F.xxhash64(F.lit(seed), "vector")
    buckets = vectors.groupBy(F.pmod(vector_hash, n).alias("pick"))
    return buckets.agg(F.min_by("vector", vector_hash).alias("vector"))


def learn_centres(vectors: DataFrame, n_vectors: int, n_cells: int) -> np.ndarray:
    """Fit up to ``n_cells`` unit centroids, ordered so that similar ones are adjacent.

    Requires at least one unit vector. Initialisation and the early iterations use a sample; the
    final iteration uses all vectors.
    """
    with cached(sample_training_vectors(vectors, n_vectors, n_cells)) as sample_df:
        centroids = to_matrix(
            sample_distinct_vectors(sample_df, n_cells, seed=1)
            .toArrow()
            .sort_by("pick")["vector"]
        )
        for training_df in [*[sample_df] * (ITERATIONS - 1), vectors.select("vector")]:
            centroids = _update_centroids(
                centroids, _sum_by_cell(training_df, centroids)
            )
    return _order_by_similarity(centroids)


def fit_centroids(vectors: np.ndarray, n_cells: int) -> np.ndarray:
    """Run spherical k-means within one task. Expects distinct unit vectors in random order."""
    centroids = vectors[:n_cells]
    for _ in range(ITERATIONS):
        scatter_add(
            sums := np.zeros_like(centroids),
            nearest_centroid(vectors, centroids),
            vectors,
        )
        centroids = _update_centroids(centroids, sums)
    return _order_by_similarity(centroids)


def deduplicate_centroids(centres: np.ndarray, max_cosine: float) -> np.ndarray:
    """Drop centroids whose cosine similarity to an earlier one is at least ``max_cosine``."""
    centres_f32 = centres.astype(np.float32)
    is_duplicate = []
    for start in range(0, len(centres_f32), 256):
        is_similar = (
            centres_f32[start : start + 256] @ centres_f32[: start + 256].T
            >= max_cosine
        )
        is_duplicate.extend(np.tril(is_similar, start - 1).any(axis=1))
    return centres[~np.array(is_duplicate)]


def nearest_centroid(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each vector's nearest centroid."""
    chunk_size = max_chunk_rows(centres)
    chunks = (
        vectors[start : start + chunk_size]
        for start in range(0, len(vectors), chunk_size)
    )
    return np.concatenate(
        [(chunk @ centres.T).argmax(axis=1) for chunk in chunks]
    ).astype(np.int32)


def _update_centroids(centres: np.ndarray, sums: np.ndarray) -> np.ndarray:
    return np.where(sums.any(axis=1, keepdims=True), normalise_rows(sums), centres)


def _sum_by_cell(training_df: DataFrame, centres: np.ndarray) -> np.ndarray:
    broadcast_centres = training_df.sparkSession.sparkContext.broadcast(centres)

    def add_batch(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        vectors = to_matrix(batch["vector"])
        scatter_add(acc, nearest_centroid(vectors, broadcast_centres.value), vectors)

    sums = aggregate_matrix(training_df, add_batch, centres.shape)
    broadcast_centres.unpersist()
    return sums


def _order_by_similarity(centres: np.ndarray) -> np.ndarray:
    """Order centroids by recursively bisecting them along their first principal component."""
    if len(centres) <= 2:
        return centres
    deviations = centres - centres.mean(axis=0)
    projections = deviations @ deviations[0]
    for _ in range(8):
        projections = deviations @ normalise_rows(projections @ deviations)
    halves = np.array_split(centres[np.argsort(projections, kind="stable")], 2)
    return np.concatenate([_order_by_similarity(half) for half in halves])
