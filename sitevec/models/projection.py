"""Principal component analysis (PCA) of packed unit vectors, for dimensionality reduction."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType

from sitevec.functions.vectors import DIMS
from sitevec.operators.batches import (
    aggregate_matrix,
    to_lists,
    to_matrix,
    with_batch_fields,
)
from sitevec.schemas import VECTOR_TYPE, make_struct

PROJECTION_SCHEMA = make_struct(mean=VECTOR_TYPE, axes=ArrayType(VECTOR_TYPE))


class Projection(NamedTuple):
    """A fitted PCA model: the mean, and orthonormal axes as rows in descending order of variance."""

    mean: np.ndarray
    axes: np.ndarray

    def project(self, vectors: DataFrame) -> DataFrame:
        """Add each unit vector's ``coordinates`` and its reconstruction error norm, ``residual``."""

        def project_chunk(chunk: pa.Array) -> list[pa.Array]:
            centred = to_matrix(chunk) - self.mean
            # Unlike a BLAS product, einsum gives identical results for identical rows.
            coordinates = np.einsum("ij,kj->ik", centred, self.axes)
            residuals = centred - np.einsum("ik,kj->ij", coordinates, self.axes)
            return [to_lists(coordinates), pa.array(np.linalg.norm(residuals, axis=1))]

        fields = {"coordinates": "array<double>", "residual": "double"}
        return with_batch_fields(vectors, fields, project_chunk, "vector")

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the projection as a single-row DataFrame."""
        table = pa.table([[self.mean], [list(self.axes)]], PROJECTION_SCHEMA.names)
        return spark.createDataFrame(table, PROJECTION_SCHEMA)

    @classmethod
    def from_frame(cls, model_df: DataFrame) -> "Projection":
        """Load a projection from the output of ``to_frame``."""
        return cls(*map(np.array, model_df.select(PROJECTION_SCHEMA.names).first()))


def fit_projection(vectors: DataFrame, n_components: int) -> Projection:
    """Compute the exact top principal components by aggregating second moments in one pass."""

    def add_moments(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        augmented = np.column_stack(
            [to_matrix(batch["vector"]), np.ones(batch.num_rows)]
        )
        acc += augmented.T @ augmented

    moments = aggregate_matrix(
        vectors.select("vector"), add_moments, (DIMS + 1, DIMS + 1)
    )
    moments /= max(moments[DIMS, DIMS], 1)
    mean = moments[DIMS, :DIMS]
    _, eigenvectors = np.linalg.eigh(moments[:DIMS, :DIMS] - np.outer(mean, mean))
    return Projection(mean, np.ascontiguousarray(eigenvectors.T[::-1][:n_components]))
