"""Find near-duplicate vectors, such as one company's mirror domains or domains sharing a parked page.

Two vectors are linked if their score meets the threshold. Vectors are partitioned into cells. If
linked vectors lie in different cells, the cell boundary passes between them, so one of the two is
within half the link distance of it. Each vector therefore probes its own cell and every cell whose
boundary is within that margin (``reach``), which finds every link. There is no limit on matches per
vector, and every reported score is exact.

Most probes find nothing, and their number grows with the number of cells. They therefore use small
quantized vectors (sketches), which produce no false negatives. The sketches are materialized once,
and each task computes the probes between the blocks that it reads, so probes are never written out.
Full vectors are shuffled only for candidates, and only to the cells where they may have a link.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitevec.functions.vectors import DIMS
from sitevec.models import cells
from sitevec.operators import search, tiles
from sitevec.operators.batches import max_chunk_rows, to_matrix, with_batch_fields
from sitevec.operators.blocks import map_block_pairs
from sitevec.operators.components import connected_components
from sitevec.operators.keyed import prefilter_by_keys
from sitevec.operators.packing import (
    ROUNDING_TOLERANCE,
    cosine_ceilings,
    materialize_with_fingerprints,
    dequantize_vectors,
    quantize_vectors,
)
from sitevec.operators.skew import lookup
from sitevec.schemas import INT, STRING, make_struct
from sitevec.session import materialize, get_shuffle_partitions

# Minimum similarity score at which two sites are treated as the same company.
NEAR_DUPLICATE_MIN_SCORE = 0.95

# Default ``reach``, as a fraction of the link distance. It finds every link; smaller values may not.
EXACT_BORDER_MARGIN = 1 / 2

# Salt buckets per shuffle partition, used to spread out the pairing of exact duplicates.
SALTS_PER_PARTITION = 8


def find_near_duplicate_pairs(
    vectors: DataFrame,
    min_score: float = NEAR_DUPLICATE_MIN_SCORE,
    reach: float = EXACT_BORDER_MARGIN,
) -> DataFrame:
    """Return each pair of valid vectors that scores at least ``min_score``, exactly once.

    The result has ``score`` and the structs ``a`` and ``b``, which hold all columns except
    ``vector``; ``a`` has the smaller ``id``. Only distinct vectors are compared, but exact duplicates
    still produce quadratically many pairs. Use ``find_near_duplicate_groups`` for linear-size output.
    """
    payload_cols = [
        "id",
        *(name for name in vectors.columns if name not in ("id", "vector")),
    ]
    salt = F.pmod(
        F.xxhash64("id"),
        SALTS_PER_PARTITION * get_shuffle_partitions(vectors.sparkSession),
    )
    fingerprinted = materialize_with_fingerprints(
        vectors.select(
            "id", F.struct(*payload_cols).alias("row"), salt.alias("salt"), "vector"
        )
    )
    representatives = fingerprinted.groupBy("print").agg(
        F.min("id").alias("id"),
        F.count("*").alias("n"),
        F.collect_set("salt").alias("salts"),
    )
    groups = representatives.select(
        "id", F.struct("print", "n", "salts").alias("group")
    )
    assigned, centroids_bc = _place(fingerprinted, groups, min_score)
    # Every pair needs a score, so clear the core flag to compare core vectors too.
    unflagged = assigned.withColumn("core", F.lit(False))
    links = _find_group_links(
        *_filter_candidates(unflagged, fingerprinted, centroids_bc, min_score, reach),
        min_score,
    )
    self_links = assigned.filter(F.col("group.n") > 1).select(
        "group", "group", F.lit(1.0)
    )

    all_links = links.union(self_links).withColumn(
        "same", F.col("a.print") == F.col("b.print")
    )
    pairs = materialize(all_links, "links")
    for side in ("a", "b"):
        pairs = _expand_group_members(pairs, side, fingerprinted)
    return pairs.filter(~F.col("same") | (F.col("a.id") < F.col("b.id"))).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "score"
    )


def _find_group_links(
    assigned: DataFrame, shard_width: int, min_score: float
) -> DataFrame:
    """Return ``a, b, score`` per link between distinct vectors, with each endpoint's ``group``."""
    endpoint = F.struct("id", "group", "cell", "cells")
    queries = assigned.select(
        F.col("id").alias("query_id"), endpoint.alias("guest"), "vector", "cells"
    )
    candidates = assigned.select("id", endpoint.alias("host"), "vector", "cell")
    kernel = search.ThresholdKernel(min_score, query_columns=["guest"])
    schema = search.hit_schema(queries, candidates, ["guest"])
    hits = tiles.compare_in_tiles(queries, candidates, kernel, schema, shard_width)
    # A link is found twice if each endpoint probes the other's cell. Keep the smaller query id's hit.
    is_mutual = F.array_contains("host.cells", F.col("guest.cell"))
    return hits.filter(~is_mutual | (F.col("guest.id") < F.col("host.id"))).select(
        F.col("guest.group").alias("a"), F.col("host.group").alias("b"), "score"
    )


def _expand_group_members(
    links: DataFrame, side: str, fingerprinted: DataFrame
) -> DataFrame:
    """Replace the group in column ``side`` with each member's ``row``, using a salted join."""
    join_keys = ["print", "salt"]
    salted = links.select(
        "*", f"{side}.print", F.explode(f"{side}.salts").alias("salt")
    ).drop(side)
    # Fix the partition count: the join's input is small, but its output can be very large.
    repartitioned = salted.repartition(
        get_shuffle_partitions(links.sparkSession), *join_keys
    )
    return repartitioned.join(
        fingerprinted.select(*join_keys, F.col("row").alias(side)).hint("merge"),
        join_keys,
    ).drop(*join_keys)


def find_near_duplicate_groups(
    vectors: DataFrame,
    min_score: float = NEAR_DUPLICATE_MIN_SCORE,
    reach: float = EXACT_BORDER_MARGIN,
) -> DataFrame:
    """Return ``id, group_id`` per valid vector; ``group_id`` is its connected component's smallest id.

    Pairs are never enumerated. Exact duplicates are reduced to one representative. Core vectors,
    those within half the link angle of their centroid, are all linked, so they are not compared with
    each other. Each tile emits only a spanning forest of the links that it finds.
    """
    fingerprinted = materialize_with_fingerprints(vectors.select("id", "vector"))
    representatives = fingerprinted.groupBy("print").agg(F.min("id").alias("node"))
    assigned, centroids_bc = _place(
        fingerprinted, representatives.select(F.col("node").alias("id")), min_score
    )

    core_df = assigned.filter("core").select("id", "cell")
    core_min_ids = core_df.groupBy("cell").agg(F.min("id").alias("query_id"))
    # Safe to broadcast: one row per cell, so at most ``cells.MAX_CELLS`` rows.
    core_links = core_df.join(F.broadcast(core_min_ids), "cell").drop("cell")
    candidates, shard_width = _filter_candidates(
        assigned, fingerprinted, centroids_bc, min_score, reach
    )
    forest_links = tiles.compare_in_tiles(
        candidates.select(F.col("id").alias("query_id"), "vector", "cells"),
        candidates.select("id", "vector", "cell"),
        SpanningForestKernel(min_score),
        make_struct(query_id=STRING, id=STRING),
        shard_width,
    )
    links = core_links.unionByName(forest_links).filter(
        F.col("id") != F.col("query_id")
    )
    components = connected_components(links, "id", "query_id")
    groups = representatives.join(components, "node", "left").select(
        "print", F.coalesce("root", "node").alias("group_id")
    )
    return lookup(fingerprinted.select("id", "print"), groups, ["print"], "id").drop(
        "print"
    )


@dataclass(frozen=True)
class SpanningForestKernel:
    """A kernel that reduces each block's links to a spanning forest with the same connectivity.

    Both sides are sorted first, so that a retried task selects the same links.
    """

    min_score: float

    def __call__(
        self, queries: pa.Table, blocks: Iterable[pa.Table]
    ) -> Iterator[pa.Table]:
        queries, blocks = queries.sort_by("query_id"), (
            block.sort_by("id") for block in blocks
        )
        for candidates, scores in search.score_blocks(search.cosines, queries, blocks):
            rows, columns = _spanning_forest(
                scores >= search.min_cosine_for_score(self.min_score)
            )
            endpoints = queries["query_id"].take(rows), candidates["id"].take(columns)
            yield pa.table(endpoints, ["query_id", "id"])


def _spanning_forest(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a spanning forest's row and column indices, with one edge per row and adjacent component."""
    labels = np.arange(adjacency.shape[1])
    degrees = adjacency.sum(axis=1)
    leaf_rows = np.flatnonzero(degrees == 1)
    rows = [leaf_rows]
    columns = [adjacency[leaf_rows].argmax(axis=1)]
    for row in np.flatnonzero(degrees > 1):
        neighbours = np.flatnonzero(adjacency[row])
        components, first_indices = np.unique(labels[neighbours], return_index=True)
        rows.append(np.full(len(components), row))
        columns.append(neighbours[first_indices])
        if len(components) > 1:
            labels[np.isin(labels, components)] = components[0]
    return np.concatenate(rows), np.concatenate(columns)


def _place(
    fingerprinted: DataFrame, distinct_df: DataFrame, min_score: float
) -> tuple[DataFrame, Broadcast]:
    """Return ``distinct_df`` with ``sketch``, ``cell`` and ``core`` added, and the broadcast centroids."""
    vectors = fingerprinted.select("id", "vector")
    n_vectors = distinct_df.count()
    centroids = np.eye(1, DIMS)
    if n_vectors:
        learned_centroids = cells.learn_centres(
            vectors, n_vectors, cells.choose_cell_count(n_vectors)
        )
        # Keep each dense cluster in one cell, where its core vectors need no pairwise comparison.
        centroids = cells.deduplicate_centroids(learned_centroids, min_score)
    centroids_bc = fingerprinted.sparkSession.sparkContext.broadcast(centroids)

    def assign_cells(chunk: pa.Array) -> list[pa.Array]:
        unit_vectors = to_matrix(chunk)
        scores = unit_vectors @ centroids_bc.value.T
        is_core = pa.array(scores.max(axis=1) >= math.cos(math.acos(min_score) / 2))
        return [
            quantize_vectors(unit_vectors),
            pa.array(scores.argmax(axis=1), pa.int32()),
            is_core,
        ]

    fields = {"sketch": "binary", "cell": "int", "core": "boolean"}
    assigned = with_batch_fields(
        vectors, fields, assign_cells, "vector", max_chunk_rows(centroids)
    )
    return (
        materialize(assigned.drop("vector").join(distinct_df, "id"), "placed"),
        centroids_bc,
    )


def _filter_candidates(
    assigned: DataFrame,
    fingerprinted: DataFrame,
    centroids_bc: Broadcast,
    min_score: float,
    reach: float,
) -> tuple[DataFrame, int]:
    """Return rows that may have a link, with ``vector`` and ``cells`` to probe, and the cells per shard."""
    min_cosine = search.min_cosine_for_score(min_score)
    margin = math.sqrt(2 - 2 * min_cosine) * reach

    def probe_block(queries: pa.Table, targets: pa.Table) -> Iterator[pa.Table]:
        for cell, cell_queries, members in _iter_cell_probes(
            queries, targets, centroids_bc.value, margin
        ):
            yield from _find_candidate_endpoints(
                cell, cell_queries, members, min_cosine
            )

    sketches = assigned.select("id", F.col("sketch").alias("vector"), "cell", "core")
    endpoints = map_block_pairs(
        sketches, probe_block, make_struct(id=assigned.schema["id"].dataType, visit=INT)
    )
    probes = endpoints.groupBy("id").agg(F.collect_set("visit").alias("cells"))
    candidates = materialize(assigned.drop("sketch").join(probes, "id"), "suspects")
    with_vectors = prefilter_by_keys(
        fingerprinted.select("id", "vector"), candidates, "id"
    ).join(candidates, "id")
    n_rows, n_cells = assigned.agg(
        F.count("*"), F.zeroifnull(F.max("cell")) + 1
    ).first()
    shard_width = tiles.cells_per_shard(
        n_cells, n_rows, get_shuffle_partitions(assigned.sparkSession)
    )
    return materialize(with_vectors, "suspects"), shard_width


def _iter_cell_probes(
    queries: pa.Table, targets: pa.Table, centroids: np.ndarray, margin: float
) -> Iterator[tuple[int, pa.Table, pa.Table]]:
    """Yield each target cell, the queries that may be within ``margin`` of its boundary, and its members.

    A sketch's distance to a boundary matches that of its vector, up to the quantization error. Core
    vectors do not probe their own cell.
    """
    dequantized, errors = dequantize_vectors(queries["vector"])
    query_cells = queries["cell"].to_numpy()
    is_core = queries["core"].to_numpy()
    unique_cells, inverse = np.unique(query_cells, return_inverse=True)
    own_cell_scores = np.vecdot(
        dequantized, centroids[unique_cells].astype(np.float32)[inverse]
    )
    for cell_groups in batched(
        tiles.iter_cell_groups([targets]), max_chunk_rows(queries)
    ):
        target_centroids = centroids[[cell for cell, _ in cell_groups]]
        distances = np.sqrt(
            np.maximum(2 - 2 * centroids[unique_cells] @ target_centroids.T, 0)
        ).astype(np.float32)
        score_gaps = (
            own_cell_scores[:, None]
            - dequantized @ target_centroids.astype(np.float32).T
        )
        within_margin = (
            score_gaps <= (margin + errors) * distances[inverse] + ROUNDING_TOLERANCE
        )
        for (cell, members), probe_mask in zip(cell_groups, within_margin.T):
            if len(
                query_rows := np.flatnonzero(
                    probe_mask & ~(is_core & (query_cells == cell))
                )
            ):
                yield cell, queries.select(["id", "vector"]).take(query_rows), members


def _find_candidate_endpoints(
    cell: int, queries: pa.Table, targets: pa.Table, min_cosine: float
) -> Iterator[pa.Table]:
    """Yield ``id, visit`` for rows that may reach ``min_cosine`` with another row.

    ``visit`` is the probed cell for queries, and null for targets.
    """
    ids = queries["id"].combine_chunks()
    targets = targets.append_column(
        "row", pc.index_in(targets["id"], ids).fill_null(-1)
    )
    query_mask = np.zeros(len(ids), bool)
    target_masks = []
    for block, upper_bounds in search.score_blocks(cosine_ceilings, queries, [targets]):
        may_match = upper_bounds >= min_cosine
        self_rows = block["row"].to_numpy()
        may_match[self_rows[self_rows >= 0], self_rows >= 0] = False
        query_mask |= may_match.any(axis=1)
        target_masks.append(may_match.any(axis=0))
    if query_mask.any():
        query_ids = ids.filter(query_mask)
        target_ids = targets["id"].filter(np.concatenate(target_masks))
        yield pa.table(
            {"id": query_ids, "visit": np.full(len(query_ids), cell, np.int32)}
        )
        yield pa.table(
            {"id": target_ids, "visit": pa.nulls(len(target_ids), pa.int32())}
        )
