"""Exact top-k by inner product over a bit-sliced index (Rinfret, O'Neil and O'Neil, SIGMOD 2001).

Each component x is quantised to the integer ``floor(scale * x)``. A block of rows is stored as one
bitmap per attribute and bit position. Query scores are also accumulated as bit slices, with 64 rows
per machine word, and the top rows are selected by scanning from the most significant slice down.

Rows with a null id or vector, or with a null or non-finite component, are ignored. Rows are
deduplicated by id. Shorter vectors, including empty ones, are zero-padded. Values large enough that
a score might overflow 64 bits raise an error.
"""

import math
from dataclasses import dataclass
from itertools import zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitevec.llm.vectors import select_finite_vectors, to_padded_matrix, rank_hits
from sitevec.session import materialize, ship_package, get_shuffle_partitions

# A task processes one block against TILE_QUERIES queries at a time. It scores them in chunks of
# SUMMED_QUERIES, so that their bitmaps stay in the CPU cache.
TILE_QUERIES = 512
SUMMED_QUERIES = 32

WORD_BITS = 64

HITS = pa.schema({"query_id": pa.int64(), "id": pa.int64(), "score": pa.int64()})

# Bit-sliced integers, least significant bit first. Each slice holds one row bitmap per query.
BitSlices = list[np.ndarray]


@dataclass(frozen=True)
class BitSlicedIndex:
    """An index with one ``block, ids, lows, bitmaps`` row per block of vectors."""

    blocks: DataFrame
    n_blocks: int
    scale: float


def build_bit_sliced_index(
    df: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    scale: float = 256,
    block_rows: int = 8192,
) -> BitSlicedIndex:
    """Build the index. Rows are hashed into blocks by id, so duplicate vectors cause no skew."""
    vectors = materialize(
        select_finite_vectors(df, id_column, vector_column), "vectors"
    )
    n_blocks = max(1, math.ceil(vectors.count() / block_rows))

    def encode_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("id")
        values = _quantise(to_padded_matrix(block["vector"]), scale)
        minimums = values.min(axis=0)
        shifted = (values - minimums).T
        bit_positions = range(max(1, int(shifted.max()).bit_length()))
        bitmaps = np.stack([_to_bitmaps(shifted >> bit & 1) for bit in bit_positions])
        columns = {
            "ids": [block["id"].to_numpy()],
            "lows": [minimums],
            "bitmaps": [bitmaps.tobytes()],
        }
        return pa.table({"block": block["block"][:1], **columns})

    ship_package(df.sparkSession)
    schema = "block bigint, ids array<bigint>, lows array<bigint>, bitmaps binary"
    grouped = vectors.withColumn("block", _hash_bucket(n_blocks)).groupBy("block")
    blocks = materialize(grouped.applyInArrow(encode_block, schema), "slices")
    return BitSlicedIndex(blocks, n_blocks, scale)


def search_bit_sliced_index(
    index: BitSlicedIndex,
    queries: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each query's exact top ``k`` by integer inner product: ``query_id, rank, id, score``.

    The row with the query's own id is excluded, and ties are broken by smaller id. The result is
    empty if there are no queries or no indexed rows. Each pair of query batch and index block is
    processed as one tile of bounded size, which returns only ``k`` rows per query.
    """
    query_vectors = materialize(
        select_finite_vectors(queries, id_column, vector_column), "queries"
    )
    n_batches = max(1, math.ceil(query_vectors.count() / TILE_QUERIES))
    scale = index.scale

    def search_tile(batch: pa.Table, block: pa.Table) -> pa.Table:
        chunks = batch.to_batches(SUMMED_QUERIES) if block.num_rows else []
        hits = [
            _search_block(chunk, block, k, scale) for chunk in chunks if chunk.num_rows
        ]
        return pa.Table.from_batches(hits, HITS)

    def explode_range(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(count - 1)))

    # Tiles are small but CPU-intensive, so set the partition count instead of leaving it to AQE.
    n_partitions = min(
        n_batches * index.n_blocks,
        4 * get_shuffle_partitions(query_vectors.sparkSession),
    )
    batches, blocks = (
        side.repartition(n_partitions, "batch", "block").groupBy("batch", "block")
        for side in (
            query_vectors.withColumn("batch", _hash_bucket(n_batches)).withColumn(
                "block", explode_range(index.n_blocks)
            ),
            index.blocks.withColumn("batch", explode_range(n_batches)),
        )
    )
    schema = "query_id bigint, id bigint, score bigint"
    return rank_hits(batches.cogroup(blocks).applyInArrow(search_tile, schema), k)


def _hash_bucket(n_buckets: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(n_buckets))


def _quantise(matrix: np.ndarray, scale: float) -> np.ndarray:
    values = np.floor(scale * matrix)
    if np.abs(values).max() >= 2.0**61:
        raise OverflowError("a quantised component is too large: use a smaller scale")
    return values.astype(np.int64)


def _to_bitmaps(bits: np.ndarray) -> np.ndarray:
    padded = np.pad(bits.astype(bool), [(0, 0), (0, -bits.shape[1] % WORD_BITS)])
    return np.ascontiguousarray(np.packbits(padded, axis=1, bitorder="little")).view(
        np.uint64
    )


def _find_set_bits(bitmaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bitmap index and row index of every set bit, in ascending order."""
    return np.nonzero(
        np.unpackbits(bitmaps.view(np.uint8), axis=1, bitorder="little").view(bool)
    )


def _search_block(
    queries: pa.RecordBatch, block: pa.Table, k: int, scale: float
) -> pa.RecordBatch:
    ids, minimums = (block[name][0].values.to_numpy() for name in ("ids", "lows"))
    shape = -1, len(minimums), math.ceil(len(ids) / WORD_BITS)
    attributes = np.frombuffer(block["bitmaps"][0].as_py(), np.uint64).reshape(shape)
    max_value = (1 << len(attributes)) - 1
    query_ids = queries["id"].to_numpy()
    weights = _quantise(
        to_padded_matrix(queries["vector"], len(minimums))[:, : len(minimums)], scale
    )
    if (np.abs(weights) @ (np.abs(minimums) + float(max_value))).max() >= 2.0**63:
        raise OverflowError("a score might not fit in 64 bits: use a smaller scale")

    sums = _weighted_sum(attributes, weights)
    query_idx, row_idx = _top_k_rows(sums, _to_bitmaps(query_ids[:, None] != ids), k)
    # The slices store offsets from each query's minimum possible score in this block.
    scores = (weights @ minimums + max_value * np.minimum(weights, 0).sum(axis=1))[
        query_idx
    ]
    for bit, bitmaps in enumerate(sums[:WORD_BITS]):
        scores += (
            bitmaps.view(np.int64)[query_idx, row_idx // WORD_BITS]
            >> row_idx % WORD_BITS
            & 1
        ) << bit
    return pa.record_batch([query_ids[query_idx], ids[row_idx], scores], schema=HITS)


def _weighted_sum(attributes: np.ndarray, weights: np.ndarray) -> BitSlices:
    """Compute weighted sums by shift-and-add: per bit, add the attributes whose weight has it set.

    A negative weight uses the attribute's complement instead, which avoids subtraction.
    """
    n_dims = weights.shape[1]
    terms = np.concatenate(
        [attributes, ~attributes, np.zeros_like(attributes[:, :1])], axis=1
    )
    term_idx = np.arange(n_dims) + n_dims * (weights < 0)
    zero_idx = 2 * n_dims
    zero = np.zeros((len(weights), attributes.shape[2]), np.uint64)

    def sum_terms(indices: np.ndarray) -> BitSlices:
        if len(indices) < 2:
            return [bitmaps[idx] for idx in indices for bitmaps in terms]
        return _ripple_carry_add(
            sum_terms(indices[::2]), sum_terms(indices[1::2]), zero
        )

    sums = []
    for bit in reversed(range(int(np.abs(weights).max()).bit_length())):
        indices = np.sort(np.where(np.abs(weights) >> bit & 1, term_idx, zero_idx)).T
        sums = _ripple_carry_add(
            [zero, *sums], sum_terms(indices[(indices != zero_idx).any(axis=1)]), zero
        )
    return sums


def _ripple_carry_add(left: BitSlices, right: BitSlices, zero: np.ndarray) -> BitSlices:
    """Add two bit-sliced integers with a ripple-carry adder."""
    slices, carry = [], zero
    for a, b in zip_longest(left, right, fillvalue=zero):
        half_sum = a ^ b
        slices.append(half_sum ^ carry)
        carry = a & b | half_sum & carry
    return [*slices, carry] if carry.any() else slices


def _top_k_rows(
    sums: BitSlices, eligible: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and row indices of each query's ``k`` largest sums.

    Each slice either selects the candidate rows that have its bit set, or eliminates those that do
    not. Candidates left at the end are tied at the cutoff, and fill the remaining slots in order.
    """
    selected = np.zeros_like(eligible)
    candidates = eligible
    for bitmaps in reversed(sums):
        tentative = selected | candidates & bitmaps
        within_k = np.bitwise_count(tentative).sum(axis=1, keepdims=True) <= k
        selected = np.where(within_k, tentative, selected)
        candidates = candidates & np.where(within_k, ~bitmaps, bitmaps)
    (top_query, top_row), (tied_query, tied_row) = _find_set_bits(
        selected
    ), _find_set_bits(candidates)
    open_slots = k - np.bincount(top_query, minlength=len(eligible))
    tie_mask = (
        np.arange(len(tied_query)) - np.searchsorted(tied_query, tied_query)
        < open_slots[tied_query]
    )
    return np.concatenate([top_query, tied_query[tie_mask]]), np.concatenate(
        [top_row, tied_row[tie_mask]]
    )
