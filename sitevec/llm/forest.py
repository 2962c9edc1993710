"""Approximate nearest-neighbour search by cosine similarity, using a random-projection forest.

Each tree level has one random direction, and each node splits at the median projection (Dasgupta
and Freund, STOC 2008; Hyvonen et al., IEEE Big Data 2016). A query traverses all trees with a
single priority queue to find the nearest leaves. Queries and rows are then joined by leaf, and the
candidates are reranked by exact cosine similarity.

Rows with a null id, or whose vector is null, empty, zero or has a null or non-finite component, are
ignored. Rows are deduplicated by id. Shorter vectors are zero-padded.
"""

import heapq
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from sitevec.llm.vectors import select_finite_vectors, to_padded_matrix, rank_hits
from sitevec.operators.batches import (
    Batches,
    max_chunk_rows,
    map_batches,
    normalise_rows,
    with_batch_column,
)
from sitevec.operators.keyed import sample_by_hash, top_n_by_key
from sitevec.operators.tiles import MAX_SHARDS, TILE_ROWS, compare_in_tiles
from sitevec.schemas import LONG, make_struct
from sitevec.session import materialize

HITS_SCHEMA = make_struct(query_id=LONG, id=LONG, score=DoubleType())

# The sample is collected to the driver, so cap it at 32 MB.
MAX_SAMPLE_VALUES = 1 << 22

# Minimum number of sample rows per node for nodes to be fitted with their own median.
ROWS_PER_MEDIAN = 16

# Number of rows sampled to measure recall, and the minimum leaves a query probes per tree.
RECALL_QUERIES = 256
MIN_LEAVES_PER_TREE = 4

# Upper bound on the rounding error between a matrix product and the exact score.
ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class RandomProjectionForest:
    """Projection ``directions[tree, level]`` and their split thresholds ``cuts[tree, level, node]``.

    Below level ``fitted``, a node's threshold comes from the sample of its ancestor at that level.
    Tree depth can therefore grow with the table while the model size stays bounded by the sample.
    """

    directions: np.ndarray
    cuts: np.ndarray
    fitted: int

    @classmethod
    def fit(cls, sample: np.ndarray, n_trees: int, depth: int, seed: int) -> Self:
        """Draw orthogonal directions from the spread of sampled unit vectors; fit median splits."""
        rng = np.random.default_rng(seed)
        fitted_depth = min(
            depth - 1, max(1, len(sample) // ROWS_PER_MEDIAN).bit_length() - 1
        )
        centred = sample - sample.sum(axis=0) / max(1, len(sample))
        directions = np.empty((n_trees, depth, sample.shape[1]))
        thresholds = np.zeros((n_trees, depth, 1 << fitted_depth))
        for tree in range(n_trees):
            basis = np.linalg.qr(
                centred.T @ rng.standard_normal((len(sample), depth))
            ).Q
            directions[tree] = np.resize(basis.T, directions[tree].shape)
            nodes = [sample @ directions[tree].T]
            for level in range(depth):
                medians = [
                    np.median(node[:, level]) if len(node) else 0.0 for node in nodes
                ]
                thresholds[tree, level, : len(nodes)] = medians
                if level < fitted_depth:
                    right_masks = [
                        node[:, level] > median for node, median in zip(nodes, medians)
                    ]
                    nodes = [
                        node[side]
                        for node, mask in zip(nodes, right_masks)
                        for side in (~mask, mask)
                    ]
        return cls(directions, thresholds, fitted_depth)

    @property
    def n_leaves(self) -> int:
        return len(self.cuts) << self.cuts.shape[1]

    def units(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Return L2-normalised vectors, zero-padded to at least the forest's dimension."""
        return normalise_rows(to_padded_matrix(vectors, self.directions.shape[2]))

    def leaves(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each row's leaf id in each tree. Leaf ids are unique across the forest."""
        n_trees, depth, _ = self.directions.shape
        trees = np.arange(n_trees)
        node = np.zeros((len(unit_vectors), n_trees), np.int64)
        for level in range(depth):
            threshold = self.cuts[trees, level, node >> max(0, level - self.fitted)]
            node = 2 * node + (unit_vectors @ self.directions[:, level].T > threshold)
        return trees << depth | node

    def walk(self, unit_vector: np.ndarray) -> Iterator[int]:
        """Yield all leaves nearest first, by summed squared distance to the splits crossed."""
        n_trees, depth, n_dims = self.directions.shape
        projections = (self.directions @ unit_vector[:n_dims]).tolist()
        queue = [(0.0, tree, 0, 0) for tree in range(n_trees)]
        while queue:
            distance, tree, start_level, node = heapq.heappop(queue)
            for level in range(start_level, depth):
                threshold = self.cuts.item(
                    tree, level, node >> max(0, level - self.fitted)
                )
                margin = projections[tree][level] - threshold
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (distance + margin**2, tree, level + 1, node ^ 1))
            yield tree << depth | node


@dataclass(frozen=True)
class ForestIndex:
    """A fitted forest and all valid rows as ``id, vector, leaves``."""

    forest: RandomProjectionForest
    rows: DataFrame
    leaf_rows: int


def build_forest(
    df: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    n_trees: int = 8,
    leaf_rows: int = 128,
    sample_rows: int = 16_384,
    seed: int = 0,
) -> ForestIndex:
    """Build a forest index with trees deep enough for about ``leaf_rows`` rows per leaf.

    Splits are fitted on a sample capped at ``sample_rows`` vectors and ``MAX_SAMPLE_VALUES`` values.
    """
    vectors = materialize(
        _filter_nonzero_vectors(df, id_column, vector_column), "vectors"
    )
    n_rows, n_dims = vectors.agg(
        F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))
    ).first()
    sample_size = max(1, min(sample_rows, MAX_SAMPLE_VALUES // n_dims))
    sample = sample_by_hash(
        vectors, sample_size, F.xxhash64("id", F.lit(seed)), n_rows
    ).toArrow()["vector"]
    depth = max(1, (max(n_rows - 1, 0) // leaf_rows).bit_length())
    forest = RandomProjectionForest.fit(
        np.unique(normalise_rows(to_padded_matrix(sample, n_dims)), axis=0),
        n_trees,
        depth,
        seed,
    )

    def assign_leaves(batch: pa.Array) -> pa.Array:
        leaves = forest.leaves(forest.units(batch))
        return pa.ListArray.from_arrays(
            np.arange(len(batch) + 1) * n_trees, leaves.ravel()
        )

    indexed = with_batch_column(
        vectors, "leaves", "array<bigint>", assign_leaves, "vector"
    )
    return ForestIndex(forest, materialize(indexed, "forest"), leaf_rows)


def search_forest(
    index: ForestIndex,
    queries: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    recall: float = 0.96,
) -> DataFrame:
    """Return each query's ``k`` approximate nearest neighbours: ``query_id, rank, id, score``.

    The row with the query's own id is excluded. Scores are exact cosine similarities, and ties are
    broken by smaller id. The result is empty if there are no queries or no indexed rows. The number
    of leaves probed per query is calibrated to reach ``recall`` against a brute-force search for
    ``RECALL_QUERIES`` of the indexed rows.

    Adjacent leaves are grouped into cells. A query is shuffled once per cell, and oversized cells
    are split into tiles. Among identical vectors only the ``k + 1`` smallest ids are compared,
    since no other can be a hit.
    """
    forest = index.forest
    pruned = top_n_by_key(index.rows, ["vector"], ["id"], k + 1).drop("rank")
    candidates = materialize(pruned, "contenders")
    n_probes = _estimate_leaf_probes(forest, candidates, k, recall)
    leaves_per_cell = max(
        TILE_ROWS // index.leaf_rows, math.ceil(forest.n_leaves / MAX_SHARDS)
    )

    def route_queries(batch: pa.Array) -> pa.Array:
        probe_lists = (
            sorted(islice(forest.walk(vector), n_probes))
            for vector in forest.units(batch)
        )
        leaves_by_cell = [
            [
                list(leaves)
                for _, leaves in groupby(
                    probe_list, lambda leaf: leaf // leaves_per_cell
                )
            ]
            for probe_list in probe_lists
        ]
        return pa.array(leaves_by_cell, pa.list_(pa.list_(pa.int64())))

    def rerank_blocks(
        query_batch: pa.Table, blocks: Iterable[pa.Table]
    ) -> Iterator[pa.Table]:
        return (
            _rerank(forest, query_batch, block, k, _group_by_leaf(query_batch, block))
            for block in blocks
        )

    query_vectors = _filter_nonzero_vectors(
        queries, id_column, vector_column
    ).withColumnRenamed("id", "query_id")
    routed = with_batch_column(
        query_vectors, "stops", "array<array<bigint>>", route_queries, "vector", 64
    )
    probes = (
        materialize(routed, "routes")
        .withColumn("leaves", F.explode("stops"))
        .drop("stops")
    )
    entries = candidates.select("id", "vector", F.explode("leaves").alias("leaf"))
    hits = compare_in_tiles(
        probes.withColumn(
            "cells", F.array(F.floor(F.col("leaves")[0] / leaves_per_cell))
        ),
        entries.withColumn("cell", F.floor(F.col("leaf") / leaves_per_cell)),
        rerank_blocks,
        HITS_SCHEMA,
    )
    return rank_hits(hits, k)


def _filter_nonzero_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors = select_finite_vectors(df, id_column, vector_column)
    return vectors.filter(F.exists("vector", lambda value: value != 0))


def _estimate_leaf_probes(
    forest: RandomProjectionForest, df: DataFrame, k: int, recall: float
) -> int:
    """Estimate from a sample of rows how many leaves a query must probe to reach ``recall``."""
    sample = sample_by_hash(df, RECALL_QUERIES, F.xxhash64("id"))
    queries = sample.select(F.col("id").alias("query_id"), "vector").toArrow()

    def brute_force_search(batches: Batches) -> Batches:
        for block in map(pa.table, batches):
            all_pairs = [(np.arange(queries.num_rows), np.arange(block.num_rows))]
            hits = _rerank(forest, queries, block, k, all_pairs)
            leaves = block["leaves"].take(
                pc.index_in(hits["id"], block["id"].combine_chunks())
            )
            yield from hits.append_column("leaves", leaves).to_batches()

    exact_hits = map_batches(
        df, brute_force_search, f"{HITS_SCHEMA.toDDL()}, leaves array<bigint>"
    )
    missed = top_n_by_key(
        exact_hits, ["query_id"], [F.desc("score"), "id"], k
    ).collect()
    leaf_iters = dict(
        zip(
            queries["query_id"].to_pylist(),
            map(forest.walk, forest.units(queries["vector"])),
        )
    )
    max_missed, n_probes, step = (
        (1 - recall) * len(missed),
        0,
        MIN_LEAVES_PER_TREE * len(forest.cuts),
    )
    while not n_probes or len(missed) > max(max_missed, 0):
        probed = {
            query_id: set(islice(leaf_iter, step))
            for query_id, leaf_iter in leaf_iters.items()
        }
        missed = [hit for hit in missed if probed[hit.query_id].isdisjoint(hit.leaves)]
        leaf_iters = {hit.query_id: leaf_iters[hit.query_id] for hit in missed}
        n_probes += step
        step = math.ceil(n_probes / 8)
    return n_probes


CandidateGroups = Iterable[tuple[np.ndarray, np.ndarray]]


def _group_by_leaf(queries: pa.Table, rows: pa.Table) -> CandidateGroups:
    """Yield, for each leaf, the indices of the queries that probe it and of the rows it contains."""
    probed_leaves = pc.list_flatten(queries["leaves"]).to_numpy()
    query_idx = pc.list_parent_indices(queries["leaves"]).to_numpy()
    row_leaves = rows["leaf"].to_numpy()
    for leaf in np.intersect1d(probed_leaves, row_leaves):
        yield query_idx[probed_leaves == leaf], np.flatnonzero(row_leaves == leaf)


def _rerank(
    forest: RandomProjectionForest,
    queries: pa.Table,
    rows: pa.Table,
    k: int,
    groups: CandidateGroups,
) -> pa.Table:
    """Return each query's top ``k`` among its candidate rows.

    Candidates are shortlisted with a matrix product and then rescored pairwise, so that identical
    vectors get identical scores regardless of their position.
    """
    query_ids = queries["query_id"].to_numpy()
    ids = rows["id"].to_numpy()
    row_vectors = forest.units(rows["vector"])
    query_vectors = forest.units(queries["vector"])[:, : row_vectors.shape[1]]
    hits = [(query_ids[:0], ids[:0], np.empty(0))]
    for query_idx, row_idx in groups:
        for chunk in np.array_split(
            query_idx, math.ceil(len(query_idx) / max_chunk_rows(row_idx))
        ):
            approx_scores = query_vectors[chunk] @ row_vectors[row_idx].T
            cutoff = (
                np.sort(approx_scores)[:, -min(k + 1, len(row_idx)), None]
                - ROUNDING_TOLERANCE
            )
            left, right = np.nonzero(
                (approx_scores >= cutoff) & (query_ids[chunk, None] != ids[row_idx])
            )
            left = chunk[left]
            right = row_idx[right]
            step = max_chunk_rows(row_vectors.T)
            scores = np.empty(len(left))
            for start in range(0, len(left), step):
                part = slice(start, start + step)
                scores[part] = (
                    query_vectors[left[part]] * row_vectors[right[part]]
                ).sum(axis=1)
            hits.append(_top_k_hits(query_ids[left], ids[right], scores, k))
    return pa.table(
        list(_top_k_hits(*map(np.concatenate, zip(*hits)), k)), HITS_SCHEMA.names
    )


def _top_k_hits(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each query's top ``k`` hits, deduplicating rows found in several trees."""
    order = np.lexsort((ids, -scores, query_ids))
    is_duplicate = (np.diff(query_ids[order]) == 0) & (np.diff(ids[order]) == 0)
    order = np.delete(order, np.flatnonzero(is_duplicate))
    sorted_query_ids = query_ids[order]
    top_idx = order[
        np.arange(len(order)) - np.searchsorted(sorted_query_ids, sorted_query_ids) < k
    ]
    return query_ids[top_idx], ids[top_idx], scores[top_idx]
