"""Market segmentation by k-means clustering of packed unit vectors."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitevec.functions.vectors import DIMS
from sitevec.operators.batches import (
    aggregate_matrix,
    scatter_add,
    to_lists,
    to_matrix,
    with_batch_column,
    with_batch_fields,
)
from sitevec.schemas import INT, VECTOR_TYPE, make_struct
from sitevec.session import cached

# Rows sampled per segment to fit the initial centroids, which are then refined on all rows.
SAMPLE_PER_SEGMENT = 1000

# The fit has converged once at most this fraction of rows would be reassigned to another centroid.
UNSETTLED_SHARE = 0.01

# After MAX_PASSES iterations, accept a looser tolerance. The fit fails if that is exceeded too.
MAX_PASSES = 50
TOLERATED_SHARE = 0.05

CENTRE = make_struct(segment=INT, centre=VECTOR_TYPE)


class Segments(NamedTuple):
    """A k-means model.

    ``anchors`` are the centroids used for assignment; ``centres`` are the resulting cluster means.
    """

    anchors: np.ndarray
    centres: np.ndarray

    def assign(self, vectors: DataFrame) -> DataFrame:
        """Add each unit vector's ``segment`` and its ``distance`` from that segment's centre."""

        def assign_chunk(chunk: pa.Array) -> list[pa.Array]:
            matrix = to_matrix(chunk)
            segment_ids = _assign_clusters(matrix, self.anchors)
            distances = np.linalg.norm(matrix - self.centres[segment_ids], axis=1)
            return [pa.array(segment_ids, pa.int32()), pa.array(distances)]

        fields = {"segment": "int", "distance": "double"}
        return with_batch_fields(vectors, fields, assign_chunk, "vector")

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the segment centres as a DataFrame."""
        segment_ids = np.arange(len(self.centres), dtype=np.int32)
        table = pa.table([segment_ids, to_lists(self.centres)], CENTRE.names)
        return spark.createDataFrame(table, CENTRE).coalesce(1)

    @classmethod
    def from_frame(cls, model_df: DataFrame) -> "Segments":
        """Load a model that assigns new companies to the nearest saved centre."""
        centres = to_matrix(model_df.toArrow().sort_by("segment")["centre"])
        return cls(centres, centres)


def fit_segments(vectors: DataFrame, k: int, seed: int = 0) -> Segments:
    """Fit ``k`` segments, all non-empty unless there are fewer than ``k`` distinct vectors."""
    n_vectors = vectors.count()
    if not n_vectors:
        return Segments(np.zeros((1, DIMS)), np.zeros((1, DIMS)))
    sample_df = vectors.select("vector").sample(
        min(1.0, SAMPLE_PER_SEGMENT * k / n_vectors), seed
    )
    centroids = _init_centroids(sample_df, k, seed)
    means, sizes, _ = _compute_cluster_means(vectors, centroids, centroids)
    for tolerance in [UNSETTLED_SHARE] * MAX_PASSES + [TOLERATED_SHARE]:
        model = Segments(centroids[sizes > 0], means[sizes > 0])
        next_centroids = np.concatenate(
            [model.centres, _find_farthest_vectors(vectors, model, k)]
        )
        means, sizes, n_reassigned = _compute_cluster_means(
            vectors, next_centroids, model.anchors
        )
        if (
            len(next_centroids) == len(model.centres)
            and n_reassigned <= tolerance * n_vectors
        ):
            return model
        centroids = next_centroids
    raise RuntimeError(
        f"{n_reassigned:.0f} of {n_vectors} rows are unsettled after {MAX_PASSES} passes"
    )


def _init_centroids(sample_df: DataFrame, k: int, seed: int) -> np.ndarray:
    # Import lazily: workers also load this module, and importing MLlib costs each of them a second.
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    array_df = with_batch_column(
        sample_df, "vector", VECTOR_TYPE, lambda v: to_lists(to_matrix(v)), "vector"
    )
    # The block solver fails when there are fewer than k distinct vectors.
    kmeans = KMeans(k=k, seed=seed, maxIter=12, solver="row")
    with cached(
        array_df.select(array_to_vector("vector").alias("features"))
    ) as features_df:
        return np.array(kmeans.fit(features_df).clusterCenters())


def _compute_cluster_means(
    vectors: DataFrame, centroids: np.ndarray, prev_centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return cluster means and sizes, and the number of rows reassigned since ``prev_centroids``."""

    def add_batch(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        matrix = to_matrix(batch["vector"])
        segment_ids = _assign_clusters(matrix, centroids)
        is_reassigned = segment_ids != _assign_clusters(matrix, prev_centroids)
        scatter_add(
            acc,
            segment_ids,
            np.column_stack([matrix, np.ones(len(matrix)), is_reassigned]),
        )

    sums = aggregate_matrix(
        vectors.select("vector"), add_batch, (len(centroids), centroids.shape[1] + 2)
    )
    sizes = sums[:, -2]
    return sums[:, :-2] / np.maximum(sizes, 1)[:, None], sizes, sums[:, -1].sum()


def _find_farthest_vectors(vectors: DataFrame, model: Segments, k: int) -> np.ndarray:
    """Return the vectors farthest from their centres, up to one per empty cluster to reseed."""
    empty = model.centres[:0]
    if len(model.centres) == k:
        return empty
    candidates_df = model.assign(vectors.select("vector").distinct()).filter(
        F.col("distance") > 1e-7
    )
    farthest = (
        candidates_df.orderBy(F.desc("distance"))
        .limit(k - len(model.centres))
        .toArrow()
    )
    return to_matrix(farthest["vector"]) if farthest.num_rows else empty


def _assign_clusters(matrix: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    # Unlike a BLAS product, einsum rounds a row identically regardless of its position in the batch.
    dots = np.einsum("ij,kj->ik", matrix, centroids)
    return (np.square(centroids).sum(axis=1) - 2 * dots).argmin(axis=1)
