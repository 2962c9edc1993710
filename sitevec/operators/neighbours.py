"""Approximate k-nearest-neighbour self-join that avoids comparing all pairs.

A random sample of the vectors serves as *pivots*. Each vector is assigned to the *balls* of its
nearest pivots, and only members of the same ball are compared (the random ball cover of Cayton,
IPDPS 2012). Pivots follow the data's density, so a dense region gets many small balls rather than
one large one. The *overlap*, the number of balls per vector, is calibrated against exact searches
for a small sample of vectors. If the maximum overlap misses the target recall on that sample, more
covers are built with new pivots until the target is reached. All reported scores are exact.

Balls with similar pivots are grouped into a *shard*. A vector is shuffled once per shard, no matter
how many of its balls are in that shard.
"""

import math
from collections.abc import Iterator
from functools import lru_cache, partial, reduce
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitevec.functions.vectors import SCORE_DECIMALS
from sitevec.models import cells
from sitevec.operators import search, tiles
from sitevec.operators.batches import (
    max_chunk_rows,
    to_lists,
    to_matrix,
    with_batch_fields,
)
from sitevec.operators.keyed import MAX_BROADCAST_KEYS, top_n_by_key
from sitevec.operators.packing import materialize_with_fingerprints
from sitevec.operators.skew import joiner, lookup
from sitevec.session import get_parallelism, materialize

# With 16 * sqrt(n) pivots, ball assignment costs about as much as the comparisons within balls.
PIVOTS_PER_ROOT = 16

# Approximate number of pivots per broadcast: 64 MB as float32 at 256 dimensions.
BLOCK_PIVOTS = 65_536

# The recall the overlap is calibrated for, and the number of true neighbours used to measure it.
TARGET_RECALL = 0.96
TRIAL_NEIGHBOURS = 2560

# Maximum number of balls per vector in a single cover.
MAX_OVERLAP = 128

# Approximate maximum number of rows per task: 128 MB of vectors at 256 dimensions.
SHARD_ROWS = 65_536

# A ball id stores the pivot index in these low bits and the shard id in the bits above them.
_PIVOT_BITS = 32


def find_nearest_neighbours(
    vectors: DataFrame, k: int, recall: float = TARGET_RECALL
) -> DataFrame:
    """Return ``id, rank, neighbour_id, score`` for each usable vector's ``k`` nearest other ids."""
    packed = materialize_with_fingerprints(vectors.select("id", "vector"))
    duplicates = materialize(
        _find_excess_duplicates(packed.drop("vector"), k), "copies"
    )
    members = packed.join(duplicates.select("id"), "id", "left_anti").drop("print")

    hits_per_cover = (
        _compare_in_balls(cover, k)
        for cover in _iter_ball_assignments(members, k, recall)
    )
    hits = reduce(lambda acc, df: acc.union(df).distinct(), hits_per_cover)
    non_self_hits = hits.filter(F.col("id") != F.col("neighbour_id"))
    top_hits = top_n_by_key(non_self_hits, ["id"], [F.desc("score"), "neighbour_id"], k)
    duplicate_hits = duplicates.select(
        "id", F.posexplode("firsts").alias("rank", "neighbour_id")
    )
    return duplicate_hits.withColumns(
        {"rank": F.col("rank") + 1, "score": F.lit(1.0)}
    ).unionByName(top_hits)


def _find_excess_duplicates(fingerprints: DataFrame, k: int) -> DataFrame:
    """Return the ids after the first ``k + 1`` in each group of identical vectors.

    ``firsts`` holds the group's first ``k`` ids, which are the returned id's neighbours. Ties are
    broken by the smaller id, so a returned id is never another vector's neighbour.
    """
    large_groups = (
        top_n_by_key(fingerprints, ["print"], ["id"], k + 2)
        .groupBy("print")
        .agg(F.sort_array(F.collect_list("id")).alias("firsts"))
        .filter(F.size("firsts") == k + 2)
    )
    duplicates = lookup(fingerprints, large_groups, ["print"], "id", "inner")
    excess = duplicates.filter(F.col("id") > F.get("firsts", k))
    return excess.select("id", F.slice("firsts", 1, k).alias("firsts"))


class _PivotBlock(NamedTuple):
    """A block of pivots and their ball ids."""

    balls: np.ndarray
    ids: pa.ChunkedArray
    directions: np.ndarray


class _PivotSample:
    """A hash-based sample of about ``n`` of ``total`` members, collected one block at a time."""

    def __init__(self, members: DataFrame, total: int, n: int, seed: int):
        self._lots = members.withColumn(
            "lot", F.pmod(F.xxhash64("id", F.lit(seed)), total)
        )
        self.n, self.total = n, total
        self._draw_block = lru_cache(1)(self.draw)

    def draw(self, start: int, end: int) -> pa.Table:
        """Collect the members in hash buckets ``[start, end)``, one per bucket on average."""
        sample = self._lots.filter(F.col("lot").between(start, end - 1))
        return sample.orderBy("lot", "id").limit(2 * (end - start) + 64).toArrow()

    def __iter__(self) -> Iterator[_PivotBlock]:
        offset = 0
        for start in range(0, self.n, BLOCK_PIVOTS):
            if len(
                sample := self._draw_block(start, min(start + BLOCK_PIVOTS, self.n))
            ):
                yield _PivotBlock(
                    offset + np.arange(len(sample)),
                    sample["id"],
                    _to_float32_matrix(sample["vector"]),
                )
                offset += len(sample)


def _iter_ball_assignments(
    members: DataFrame, k: int, recall: float
) -> Iterator[DataFrame]:
    """Yield the members with their ``balls``, one cover at a time, until ``recall`` is reached."""
    n_members = max(1, members.count())
    n_pivots = PIVOTS_PER_ROOT * math.isqrt(n_members)
    pivots = _PivotSample(members, n_members, n_pivots, 0)
    sample = pivots.draw(n_pivots, n_pivots + math.ceil(TRIAL_NEIGHBOURS / k))
    uncovered_pairs = _exact_neighbour_pairs(members, sample, k)
    max_misses = int((1 - recall) * len(uncovered_pairs))
    for seed in count(1):
        overlaps = _required_overlaps(uncovered_pairs, pivots)
        target_overlap = np.sort(overlaps)[: len(overlaps) - max_misses].max(initial=0)
        # Each pivot is in its own ball, so k + 1 balls guarantee at least k other candidates.
        yield _assign_balls(
            members, pivots, max(k + 1, min(int(target_overlap), MAX_OVERLAP))
        )
        if target_overlap <= MAX_OVERLAP:
            return
        pivots = _PivotSample(members, n_members, n_pivots, seed)
        uncovered_pairs = uncovered_pairs[overlaps > MAX_OVERLAP]


def _assign_balls(members: DataFrame, pivots: _PivotSample, overlap: int) -> DataFrame:
    """Materialize the members with the ids of their nearest ``balls``, one pass per pivot block."""
    fields = {"balls": "array<bigint>", "scores": "array<double>"}
    members = members.withColumns(
        {name: F.array().cast(dtype) for name, dtype in fields.items()}
    )
    spark = members.sparkSession
    rows_per_ball = pivots.total * overlap / pivots.n
    for block in pivots:
        # Assume members average two or more balls per shard; oversized shards are split later.
        n_shards = max(
            4 * get_parallelism(spark),
            math.ceil(len(block.ids) * rows_per_ball / (2 * SHARD_ROWS)),
        )
        shared = spark.sparkContext.broadcast(_encode_shard_ids(block, n_shards))
        select_balls = partial(_select_nearest_balls, shared, overlap)
        inputs = F.struct("id", "vector", *fields)
        members = materialize(
            with_batch_fields(members, fields, select_balls, inputs, 8192), "balls"
        )
        shared.destroy()
    return members.drop("scores")


def _encode_shard_ids(block: _PivotBlock, n_shards: int) -> _PivotBlock:
    centroids = cells.fit_centroids(block.directions, n_shards)
    shard_ids = block.balls[0] + cells.nearest_centroid(
        block.directions, centroids
    ).astype(np.int64)
    return block._replace(balls=shard_ids << _PIVOT_BITS | block.balls)


def _select_nearest_balls(
    shared: Broadcast, overlap: int, members: pa.StructArray
) -> list[pa.Array]:
    (ids, packed, *current_best), block = members.flatten(), shared.value
    self_indices = pc.index_in(ids, block.ids).fill_null(-1).to_numpy()
    balls, scores = _merge_nearest_balls(
        _to_float32_matrix(packed),
        *map(to_matrix, current_best),
        block,
        overlap,
        self_indices,
    )
    offsets = range(0, balls.size + 1, balls.shape[1])
    return [pa.ListArray.from_arrays(offsets, balls.ravel()), to_lists(scores)]


def _exact_neighbour_pairs(members: DataFrame, sample: pa.Table, k: int) -> np.ndarray:
    """Pair each sampled vector with each of its ``k`` nearest neighbours, using exact search."""
    if not sample.num_rows:
        return np.empty((0, 2, 0))
    query_table = pa.table(
        {"query_id": np.arange(sample.num_rows), "vector": sample["vector"]}
    )
    queries = members.sparkSession.createDataFrame(query_table).withColumn(
        "k", F.lit(k + 1)
    )
    # Each sampled vector's top hit is itself, so rank 1 is dropped.
    hits = search.nearest(queries, members.withColumn("found", F.col("vector")))
    hits = hits.filter(F.col("rank") > 1).select("query_id", "found").toArrow()
    return np.stack(
        [
            _to_float32_matrix(sample["vector"].take(hits["query_id"])),
            _to_float32_matrix(hits["found"]),
        ],
        1,
    )


def _required_overlaps(pairs: np.ndarray, pivots: _PivotSample) -> np.ndarray:
    """Return the minimum overlap at which each pair shares a ball, at most ``MAX_OVERLAP + 1``."""
    overlaps = np.zeros(len(pairs), int)
    if len(pairs):
        vectors = np.concatenate(pairs)
        balls = scores = np.empty((len(vectors), 0), np.int32)
        for block in pivots:
            self_indices = np.full(len(vectors), -1)
            balls, scores = _merge_nearest_balls(
                vectors, balls, scores, block, MAX_OVERLAP, self_indices
            )
        for i, (left_balls, right_balls) in enumerate(zip(balls[::2], balls[1::2])):
            _, left_ranks, right_ranks = np.intersect1d(
                left_balls, right_balls, True, return_indices=True
            )
            overlaps[i] = 1 + np.maximum(left_ranks, right_ranks).min(
                initial=MAX_OVERLAP
            )
    return overlaps


def _to_float32_matrix(packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        to_matrix(packed).astype(np.float32)
        if len(packed)
        else np.empty((0, 0), np.float32)
    )


def _merge_nearest_balls(
    vectors: np.ndarray,
    balls: np.ndarray,
    scores: np.ndarray,
    block: _PivotBlock,
    n: int,
    self_indices: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge a block's balls into each vector's current top ``n`` and return the ids and scores.

    Results are sorted nearest first. ``self_indices`` holds each vector's index in the block, or -1
    if it is not one of the block's pivots.
    """
    results = []
    chunk_size = max_chunk_rows(block.ids)
    n_new = min(n, len(block.ids))
    for chunk in (
        slice(start, start + chunk_size) for start in range(0, len(vectors), chunk_size)
    ):
        new_scores = vectors[chunk] @ block.directions.T
        # Rank a pivot's own ball first, or rounding error could favour its near-duplicates' balls.
        pivot_rows = np.flatnonzero(self_indices[chunk] >= 0)
        new_scores[pivot_rows, self_indices[chunk][pivot_rows]] = np.inf
        top_indices = np.argpartition(new_scores, -n_new)[:, -n_new:]
        merged_balls = np.hstack([balls[chunk], block.balls[top_indices]])
        merged_scores = np.hstack(
            [scores[chunk], np.take_along_axis(new_scores, top_indices, axis=1)]
        )
        order = np.argsort(-merged_scores)[:, :n]
        results.append(
            [
                np.take_along_axis(array, order, axis=1)
                for array in (merged_balls, merged_scores)
            ]
        )
    return tuple(map(np.concatenate, zip(*results)))


def _compare_in_balls(members: DataFrame, k: int) -> DataFrame:
    """Return each vector's top ``k + 1`` hits within its balls per shard, without duplicate pairs.

    Large shards are hash-partitioned into blocks, and each pair of blocks is a separate task.
    """

    def compare_tile(rows: pa.Table) -> pa.Table:
        tile_blocks = {rows["block"][0].as_py(), rows["partner"][0].as_py()}
        id_order = pc.sort_indices(rows["id"]).to_numpy().astype(int)
        row_blocks = rows["block"].to_numpy()
        vectors = to_matrix(rows["vector"])
        balls = to_matrix(rows["balls"])
        hits = []
        for ball, ball_rows in _iter_ball_members(
            balls, id_order, rows["shard"][0].as_py()
        ):
            sides = [
                ball_rows[row_blocks[ball_rows] == block_id] for block_id in tile_blocks
            ]
            if all(map(len, sides)):
                for pair in zip(sides, reversed(sides)):
                    hits += _top_neighbours_in_ball(vectors, balls, ball, *pair, k + 1)
        if not hits:
            return pa.table({})
        query_rows, candidate_rows, scores = map(np.concatenate, zip(*hits))
        order = np.lexsort((id_order.argsort()[candidate_rows], -scores, query_rows))
        top_indices = order[
            np.arange(len(order))
            - np.searchsorted(query_rows[order], query_rows[order])
            <= k
        ]
        id_columns = (
            rows["id"].take(side[top_indices]) for side in (query_rows, candidate_rows)
        )
        return pa.table(
            [*id_columns, scores[top_indices]], ["id", "neighbour_id", "score"]
        )

    shard_members = members.withColumn(
        "shard", F.explode(F.array_distinct(F.transform("balls", _shard)))
    )
    tile_key = ["shard", F.least("block", "partner"), F.greatest("block", "partner")]
    return (
        joiner(_block_counts(members, shard_members), "shard", MAX_BROADCAST_KEYS)(
            shard_members, "id"
        )
        .withColumn("block", F.pmod(F.hash("id"), F.col("n_blocks")))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        .groupBy(tile_key)
        .applyInArrow(compare_tile, "id string, neighbour_id string, score double")
    )


def _shard(ball: Column) -> Column:
    return F.shiftright(ball, _PIVOT_BITS)


def _block_counts(members: DataFrame, shard_members: DataFrame) -> DataFrame:
    """Return ``shard, n_blocks`` such that any two blocks fit in a task and large balls are split."""
    size = F.count("*")
    blocks_for_memory = F.when(
        size > SHARD_ROWS, F.ceil(2 * size / SHARD_ROWS)
    ).otherwise(1)
    shards = shard_members.groupBy("shard").agg(blocks_for_memory.alias("n_blocks"))
    ball_sizes = (
        members.select(F.explode("balls").alias("ball")).groupBy("ball").count()
    )
    blocks_for_skew = ball_sizes.select(
        _shard(F.col("ball")), F.ceil(F.col("count") / tiles.TILE_ROWS)
    )
    return (
        shards.union(blocks_for_skew)
        .groupBy("shard")
        .agg(F.max("n_blocks").alias("n_blocks"))
    )


def _iter_ball_members(
    balls: np.ndarray, rows: np.ndarray, shard: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Iterate over a shard's balls as ``(ball id, member rows)``, keeping the order of ``rows``."""
    row_indices, column_indices = np.nonzero(balls[rows] >> _PIVOT_BITS == shard)
    assignments = balls[rows[row_indices], column_indices]
    order = assignments.argsort(kind="stable")
    ball_ids, starts = np.unique(assignments[order], return_index=True)
    return zip(ball_ids, np.split(rows[row_indices[order]], starts[1:]))


def _top_neighbours_in_ball(
    vectors: np.ndarray,
    balls: np.ndarray,
    ball: int,
    query_rows: np.ndarray,
    candidate_rows: np.ndarray,
    n: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each query's top ``n`` candidates, dropping pairs that share a ball with a lower id."""
    candidate_vectors = vectors[candidate_rows]
    n = min(n, len(candidate_rows))
    chunk_size = max_chunk_rows(candidate_rows)
    for chunk in np.split(query_rows, range(chunk_size, len(query_rows), chunk_size)):
        scores = vectors[chunk] @ candidate_vectors.T
        # Candidates are sorted by id, so subtracting a fraction of a rounding step breaks ties.
        sort_keys = np.rint(scores * 10**SCORE_DECIMALS) - np.linspace(
            0, 0.5, len(candidate_rows)
        )
        rows = np.repeat(np.arange(len(scores)), n)
        columns = np.argpartition(sort_keys, -n)[:, -n:].ravel()

        earlier_balls = np.where(balls[chunk] < ball, balls[chunk], -1)
        is_new = (
            earlier_balls[rows, :, None] != balls[candidate_rows[columns], None, :]
        ).all(axis=(1, 2))
        rows, columns = rows[is_new], columns[is_new]
        yield chunk[rows], candidate_rows[columns], search.round_scores(
            scores[rows, columns]
        )
