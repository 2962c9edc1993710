"""Input validation and top-k ranking shared by both vector search implementations."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType


def select_finite_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Return ``id, vector`` for rows with a non-null id and only finite vector values.

    Rows are deduplicated by id, keeping the lexicographically smallest vector.
    """
    is_float32 = df.schema[vector_col].dataType.elementType == FloatType()
    vector = F.col(vector_col).cast("array<float>" if is_float32 else "array<double>")
    vectors_df = df.select(
        F.col(id_col).cast("bigint").alias("id"), vector.alias("vector")
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    valid_df = vectors_df.filter(F.isnotnull("id") & is_finite)
    return valid_df.groupBy("id").agg(F.min("vector").alias("vector"))


def to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, min_width: int = 1
) -> np.ndarray:
    """Stack vectors as rows of a zero-padded float64 matrix with at least ``min_width`` columns."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def rank_hits(hits_df: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` distinct hits as ``query_id, rank, id, score``.

    Ties are broken in favour of the smaller id.
    """
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked_df = hits_df.select(
        "query_id", F.dense_rank().over(rank_window).alias("rank"), "id", "score"
    )
    return ranked_df.filter(F.col("rank") <= k).distinct()
