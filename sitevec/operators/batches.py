"""Helpers for running NumPy code over Arrow batches in Python workers."""

from collections.abc import Callable, Iterator, Sized
from functools import wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from sitevec.session import ship_package

Batches = Iterator[pa.RecordBatch]

# Maximum number of scores a task holds in memory at once (16 MB).
MAX_SCORES_PER_CHUNK = 1 << 21

# A task holds several off-heap copies of each batch, and Spark's default limit is 64 MB per batch.
MAX_BATCH_BYTES = 4 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: DataType | str
) -> DataFrame:
    """Run ``mapInArrow`` on small batches, with this package shipped to the workers."""
    return df.mapInArrow(_prepare_for_workers(df.sparkSession, func), schema)


def _prepare_for_workers(
    spark: SparkSession, func: Callable[[Iterator], Iterator]
) -> Callable:
    """Configure the session for a batch function, and wrap it to release Arrow memory when done.

    Plans execute lazily, after the operator has returned, so the batch size limit stays set on the
    session. An existing setting is not overridden.
    """
    ship_package(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(MAX_BATCH_BYTES))

    @wraps(func)
    def wrapper(batches: Iterator) -> Iterator:
        yield from func(batches)
        pa.default_memory_pool().release_unused()

    return wrapper


def with_batch_column(
    df: DataFrame,
    output_col: str,
    return_type: DataType | str,
    func: Callable[[pa.Array], pa.Array],
    input_col: Column | str,
    chunk_size: int = 1024,
) -> DataFrame:
    """Add a column computed by applying ``func`` to at most ``chunk_size`` values at a time.

    Only ``input_col`` is sent to Python. The UDF is marked nondeterministic because Spark would
    otherwise re-evaluate it in every filter on its result.
    """

    def apply_in_chunks(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in arrays:
            for start in range(0, len(array), chunk_size):
                yield func(array.slice(start, chunk_size))

    udf = F.arrow_udf(
        _prepare_for_workers(df.sparkSession, apply_in_chunks), return_type
    )
    return df.withColumn(output_col, udf.asNondeterministic()(input_col))


def with_batch_fields(
    df: DataFrame,
    fields: dict[str, str],
    func: Callable[[pa.Array], list[pa.Array]],
    input_col: Column | str,
    chunk_size: int = 1024,
) -> DataFrame:
    """Add several columns in one pass, like ``with_batch_column``. ``fields`` maps name to SQL type."""
    names = list(fields)

    def compute_struct(values: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(func(values), names)

    return_type = ", ".join(f"{name} {sql_type}" for name, sql_type in fields.items())
    struct_df = with_batch_column(
        df, "_fields", return_type, compute_struct, input_col, chunk_size
    )
    return struct_df.withColumns({name: F.col("_fields")[name] for name in names}).drop(
        "_fields"
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length vectors (list or packed) to the rows of a read-only matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    if pa.types.is_nested(vectors.type):
        values = vectors.flatten().to_numpy(zero_copy_only=False)
    else:
        _, offsets, data = (packed := vectors.cast(pa.large_binary())).buffers()
        start, end = np.frombuffer(offsets, np.int64)[
            [packed.offset, packed.offset + len(packed)]
        ]
        values = np.frombuffer(data.slice(start, end - start), np.float64)
    return values.reshape(len(vectors), -1)


def to_lists(matrix: np.ndarray) -> pa.Array:
    """A matrix's rows as ``array<double>``."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(
        offsets, matrix.astype(np.float64, copy=False).ravel()
    )


def to_packed(matrix: np.ndarray) -> pa.Array:
    """Pack matrix rows as raw float64 bytes, which Spark transfers much faster than arrays."""
    values = np.ascontiguousarray(matrix, np.float64)
    offsets = np.arange(len(values) + 1, dtype=np.int32) * (
        values.shape[1] * values.itemsize
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.ravel())]
    return pa.Array.from_buffers(pa.binary(), len(values), buffers)


def to_index_lists(mask: np.ndarray) -> pa.Array:
    """Return the indices of the true values in each row of a boolean matrix, as ``array<int>``."""
    offsets = np.concatenate([[0], np.cumsum(mask.sum(axis=1))]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.nonzero(mask)[1].astype(np.int32))


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise finite rows of any magnitude. All-zero rows are left unchanged."""
    _, exponents = np.frexp(np.abs(matrix).max(axis=-1, keepdims=True))
    scaled = np.ldexp(matrix, -exponents) if np.any(np.abs(exponents) > 400) else matrix
    norms = np.sqrt(np.square(scaled).sum(axis=-1, keepdims=True))
    return scaled / np.where(norms > 0, norms, 1.0)


def max_chunk_rows(candidates: Sized) -> int:
    """Return how many vectors can be scored against all ``candidates`` in one chunk."""
    return max(1, MAX_SCORES_PER_CHUNK // len(candidates))


def scatter_add(acc: np.ndarray, indices: np.ndarray, updates: np.ndarray) -> None:
    """Apply ``acc[indices] += updates`` in place, accumulating over duplicate indices."""
    order = np.argsort(indices, kind="stable")
    unique_indices, starts = np.unique(indices[order], return_index=True)
    if len(unique_indices):
        acc[unique_indices] += np.add.reduceat(updates[order], starts)


def aggregate_matrix(
    df: DataFrame,
    add_batch: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum a fixed-shape matrix over all rows. ``add_batch`` updates the accumulator in place.

    Each task aggregates its own partition. The partial sums are shuffled by matrix row and merged
    in parallel, so the driver collects only the final matrix, however many partitions there are.
    """

    def make_aggregator(
        update: Callable[[np.ndarray, pa.RecordBatch], None],
    ) -> Callable:
        def sum_partition(batches: Batches) -> Batches:
            acc = np.zeros(shape)
            for batch in batches:
                update(acc, batch)
            nonzero_rows = np.flatnonzero(acc.any(axis=1))
            yield pa.record_batch(
                {"row": nonzero_rows, "sums": to_packed(acc[nonzero_rows])}
            )

        return sum_partition

    def merge_partial(acc: np.ndarray, partial: pa.RecordBatch | pa.Table) -> None:
        if partial.num_rows:
            scatter_add(acc, partial["row"].to_numpy(), to_matrix(partial["sums"]))

    schema = "row bigint, sums binary"
    partials_df = map_batches(df, make_aggregator(add_batch), schema).repartition("row")
    result = np.zeros(shape)
    merge_partial(
        result,
        map_batches(partials_df, make_aggregator(merge_partial), schema).toArrow(),
    )
    return result
