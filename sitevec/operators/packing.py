"""Prepare vectors for reuse by normalising them to unit length and packing them as float64 bytes."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from sitevec.operators.batches import (
    Batches,
    map_batches,
    to_matrix,
    to_packed,
    normalise_rows,
)
from sitevec.session import materialize

# A sketch (quantized vector) stores each 8-byte value in a single byte.
SKETCH_COMPRESSION_RATIO = 8

# Upper bound on the float32 rounding error in the dot product of two sketches.
ROUNDING_TOLERANCE = 1e-3


def pack_vectors(df: DataFrame) -> DataFrame:
    """Normalise ``vector`` to unit length and pack it as binary. Vectors must be usable."""

    def pack_batches(batches: Batches) -> Batches:
        for batch in batches:
            # Adding zero turns -0.0 into 0.0, so that equal vectors have equal bytes.
            packed = to_packed(normalise_rows(to_matrix(batch["vector"])) + 0.0)
            yield batch.drop_columns("vector").append_column("vector", packed)

    return map_batches(
        df, pack_batches, df.drop("vector").schema.add("vector", BinaryType())
    )


def materialize_with_fingerprints(df: DataFrame) -> DataFrame:
    """Materialize packed vectors with a ``print`` hash to find duplicates without shuffling them."""
    digest = F.unhex(F.sha2("vector", 256))
    return materialize(pack_vectors(df).withColumn("print", digest), "vectors")


def quantize_vectors(unit_vectors: np.ndarray) -> pa.Array:
    """Quantize unit vectors to int8, prefixing each with its scale and quantization error norm."""
    scales = np.abs(unit_vectors).max(axis=1, keepdims=True) / 127
    codes = np.rint(unit_vectors / scales).astype(np.int8)
    errors = np.linalg.norm(unit_vectors - codes * scales, axis=1, keepdims=True)
    padded = np.pad(codes, [(0, 0), (0, -codes.shape[1] % SKETCH_COMPRESSION_RATIO)])
    return to_packed(
        np.hstack([np.hstack([scales, errors]).view(np.int8), padded]).view(np.float64)
    )


def dequantize_vectors(
    sketches: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the reconstructed vectors and a column of their distances from the originals."""
    packed = to_matrix(sketches)
    scales, errors = np.hsplit(packed[:, :2].astype(np.float32), 2)
    return packed[:, 2:].view(np.int8) * scales, errors


def cosine_ceilings(queries: pa.Table) -> Callable[[pa.Table], np.ndarray]:
    """Return a function that scores each pair of sketches by an upper bound on its cosine.

    Errors with norms ``e`` and ``f`` change the dot product by at most ``(1 + e) * (1 + f) - 1``.
    """

    def dequantize_with_error(table: pa.Table) -> np.ndarray:
        vectors, errors = dequantize_vectors(table["vector"])
        return np.hstack([vectors, 1 + errors])

    query_matrix = dequantize_with_error(queries)
    return lambda candidates: query_matrix @ dequantize_with_error(candidates).T - (
        1 - ROUNDING_TOLERANCE
    )
