"""Linear discriminant analysis over packed unit vectors, with exact leave-one-out predictions.

The model needs only the class means and the within-class scatter matrix, both aggregated in one
pass. Removing a row is a rank-one update of the scatter matrix, so the Sherman-Morrison formula
gives, for every labelled row, the prediction of a model trained on all the other rows.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from sitevec.functions.vectors import DIMS
from sitevec.operators.batches import (
    aggregate_matrix,
    scatter_add,
    to_lists,
    to_matrix,
    with_batch_column,
)
from sitevec.schemas import STRING, VECTOR_TYPE, make_struct

# Regularise the scatter matrix with a prior worth this many random unit vectors. With few labels
# the model is close to a nearest-centroid classifier; with more, the observed covariance dominates.
PRIOR_ROWS = 512

# Limit the number of classes because the model is serialised with every task.
MAX_CLASSES = 4096

WEIGHTS_SCHEMA = make_struct(label=STRING, weights=VECTOR_TYPE, bias=DoubleType())


class LinearDiscriminant(NamedTuple):
    """A fitted LDA model. Class means are stored in whitened space (identity scatter matrix)."""

    labels: pa.Array
    sizes: np.ndarray
    means: np.ndarray
    whitening: np.ndarray

    def predict_held_out(
        self, vectors: DataFrame, label_col: str, name: str
    ) -> DataFrame:
        """Add a leave-one-out prediction for each training row as column ``name``."""

        def predict_chunk(chunk: pa.StructArray) -> pa.Array:
            packed, labels = chunk.flatten()
            scores = self._held_out_scores(
                to_matrix(packed), _encode_labels(labels, self.labels)
            )
            return self.labels.take(
                pa.array(scores.argmax(1), mask=np.isinf(scores.max(1)))
            )

        if not len(self.labels):
            return vectors.withColumn(name, F.lit(None).cast(STRING))
        return with_batch_column(
            vectors, name, STRING, predict_chunk, F.struct("vector", label_col)
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the model as a DataFrame of per-label weights and biases, for ``predict``."""
        effective_n = self.sizes.sum() + PRIOR_ROWS
        bias = np.log(self.sizes) - effective_n / 2 * np.square(self.means).sum(axis=1)
        columns = [
            self.labels,
            to_lists(effective_n * self.means @ self.whitening.T),
            bias,
        ]
        return spark.createDataFrame(
            pa.table(columns, WEIGHTS_SCHEMA.names), WEIGHTS_SCHEMA
        ).coalesce(1)

    def _held_out_scores(self, matrix: np.ndarray, class_ids: np.ndarray) -> np.ndarray:
        whitened = matrix @ self.whitening
        is_own_class = class_ids[:, None] == np.arange(len(self.labels))
        sizes = self.sizes - is_own_class
        squared_norms = np.square(whitened).sum(1)[:, None] + np.square(self.means).sum(
            1
        )
        distances = squared_norms - 2 * whitened @ self.means.T

        # Holding a row out scales its residual from the class mean by n / (n - 1).
        n_others = (sizes * is_own_class).sum(axis=1, keepdims=True)
        scale = np.where(n_others > 0, (n_others + 1) / np.maximum(n_others, 1), 0.0)
        residuals = whitened - self.means[class_ids]
        dots = (whitened * residuals).sum(
            axis=1, keepdims=True
        ) - residuals @ self.means.T
        denominator = 1 - scale * np.square(residuals).sum(axis=1, keepdims=True)
        distances = (distances + scale * dots**2 / denominator) * np.where(
            is_own_class, scale**2, 1.0
        )

        effective_n = sizes.sum(axis=1, keepdims=True) + PRIOR_ROWS
        return np.where(
            sizes > 0,
            np.log(np.maximum(sizes, 1)) - effective_n / 2 * distances,
            -np.inf,
        )


def fit_discriminant(vectors: DataFrame, label_col: str) -> LinearDiscriminant:
    """Fit the model to the rows whose label is not null."""
    labelled_df = vectors.filter(F.col(label_col).isNotNull()).select(
        "vector", label_col
    )
    distinct_labels = (
        labelled_df.select(label_col)
        .distinct()
        .limit(MAX_CLASSES + 1)
        .toArrow()[label_col]
    )
    if len(distinct_labels) > MAX_CLASSES:
        raise ValueError(f"{label_col} has more than {MAX_CLASSES} values")
    labels = pa.array(sorted(distinct_labels.to_pylist()), pa.string())

    def add_moments(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        matrix = to_matrix(batch["vector"])
        acc[:DIMS, :DIMS] += matrix.T @ matrix
        augmented = np.column_stack([matrix, np.ones(len(matrix))])
        scatter_add(acc[DIMS:], _encode_labels(batch[label_col], labels), augmented)

    moments = aggregate_matrix(labelled_df, add_moments, (DIMS + len(labels), DIMS + 1))
    sums = moments[DIMS:, :DIMS]
    sizes = moments[DIMS:, DIMS]
    means = sums / sizes[:, None]
    scatter = moments[:DIMS, :DIMS] - sums.T @ means + np.eye(DIMS) * PRIOR_ROWS / DIMS
    whitening = np.linalg.inv(np.linalg.cholesky(scatter)).T
    return LinearDiscriminant(labels, sizes, means @ whitening, whitening)


def predict(vectors: DataFrame, saved: DataFrame, name: str) -> DataFrame:
    """Predict labels for new unit vectors with a saved model."""
    model = saved.limit(MAX_CLASSES + 1).toArrow().combine_chunks()
    if model.num_rows > MAX_CLASSES:
        raise ValueError(f"the saved model has more than {MAX_CLASSES} labels")
    if not model.num_rows:
        return vectors.withColumn(name, F.lit(None).cast(STRING))

    def predict_chunk(chunk: pa.Array) -> pa.Array:
        scores = (
            to_matrix(chunk) @ to_matrix(model["weights"]).T + model["bias"].to_numpy()
        )
        return model["label"].chunk(0).take(scores.argmax(axis=1))

    return with_batch_column(vectors, name, STRING, predict_chunk, "vector")


def accuracy_report(
    predictions: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Return ``n_rows`` and ``accuracy`` per non-null label, plus a total row with a null label."""
    is_correct = F.col(prediction_col).eqNullSafe(F.col(label_col)).cast("double")
    labelled_df = predictions.filter(F.col(label_col).isNotNull()).withColumn(
        "right", is_correct
    )
    return labelled_df.rollup(label_col).agg(
        F.count("*").alias("n_rows"), F.avg("right").alias("accuracy")
    )


def _encode_labels(values: pa.Array, labels: pa.Array) -> np.ndarray:
    """Return the index of each value in ``labels``, or -1 if it is not found."""
    return pc.index_in(values.cast(pa.string()), labels).fill_null(-1).to_numpy()
