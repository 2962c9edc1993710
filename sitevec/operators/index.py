"""A persistent inverted file (IVF) index for approximate nearest neighbour search.

Each vector is assigned to the cell of its nearest learned centroid, with a few vectors per cell. A
query probes only its nearest cells. The number of cells, ``probes``, is calibrated at build time
against exact searches for a held-out sample: well-clustered data needs few probes, and unclustered
data needs many. Scores are always exact.

Cell size stays constant as the store grows. When there are too many centroids to broadcast, the
top-level cells are split into a ``SubcellTree``. The number of subcells probed per cell,
``breadth``, is calibrated in the same way.

Calibration does not cover out-of-distribution vectors, so the index also records ``fit``, a
baseline similarity between the build's vectors and their nearest centroids. A query that falls
short of ``fit`` widens its search by the shortfall. A new vector that falls short by more than
``slack`` goes to a final outlier cell, which every query probes. Rebuild when that cell grows large.
"""

import math
from bisect import bisect_left
from collections.abc import Callable
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

from sitevec.functions.vectors import DIMS, is_valid_vector, truncate_dims
from sitevec.models import cells
from sitevec.operators import search
from sitevec.operators.batches import (
    max_chunk_rows,
    to_index_lists,
    to_lists,
    to_matrix,
    normalise_rows,
    with_batch_column,
    with_batch_fields,
)
from sitevec.operators.keyed import sample_by_hash, prefilter_by_keys
from sitevec.operators.packing import pack_vectors
from sitevec.operators.subcells import FANOUT, SubcellTree, levels_needed, root_cell
from sitevec.schemas import INT, LONG, STRING, VECTOR_TYPE, make_struct
from sitevec.session import cached, run_concurrently, materialize
from sitevec.sources.outputs import KeyedTable, Table

# Average cell size. It is fixed, so the fraction that a query scans shrinks as the store grows.
VECTORS_PER_CELL = 16

# Adjacent cells per partition (the ``shelf`` column). A search reads or skips whole partitions.
CELLS_PER_PARTITION = 32

# The recall that calibration targets, and the number of queries used to measure it.
TARGET_RECALL = 0.97
CALIBRATION_QUERIES = 200

# Limits for small stores: hold out at most one vector in this many, and probe at least this many cells.
MIN_CALIBRATION_STRIDE = 8
MIN_PROBES = 8

# Candidate breadths for calibration, each about sqrt(2) times the previous one.
SEARCH_BREADTHS = (1, 2, 3, 4, 6, 8, 11, 16, 23, 32, 45, 64, 91, 128, 181, FANOUT)

ENTRY_SCHEMA = make_struct(id=STRING, cell=LONG, vector=BinaryType(), shelf=LONG)
_CALIBRATION_FIELDS = dict(
    depth=LONG, probes=LONG, slack=DoubleType(), fit=DoubleType(), breadth=LONG
)
CELL_SCHEMA = make_struct(
    cell=INT, centre=VECTOR_TYPE, n_vectors=LONG, **_CALIBRATION_FIELDS
)


class Layout(NamedTuple):
    """An index's top level: up to ``cells.MAX_CELLS`` cells. The outlier cell has a zero centroid."""

    centres: np.ndarray
    sizes: np.ndarray
    depth: int = 0
    probes: int = MIN_PROBES
    slack: float = 0.0
    fit: float = -1.0
    breadth: int = FANOUT

    @classmethod
    def around(cls, learned_centroids: np.ndarray, depth: int = 0) -> "Layout":
        """Create a layout with one empty cell per centroid, plus the outlier cell."""
        centroids = np.vstack([learned_centroids, np.zeros(DIMS)])
        return cls(centroids, np.zeros(len(centroids), np.int64), depth)

    def cell_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell assignment for each vector."""
        scores = vectors @ self.centres.T
        scores[:, -1] = self.fit - self.slack
        return scores.argmax(axis=1).astype(np.int32)

    def cells_to_search(self, vectors: np.ndarray, top_k: np.ndarray) -> np.ndarray:
        """Return a mask of the cells each query probes: its nearest, extended to cover ``top_k`` hits."""
        best_scores, gaps = _centroid_score_gaps(vectors, self.centres)
        kth = min(self.probes, gaps.shape[1]) - 1
        probe_mask = gaps <= np.partition(gaps, kth)[:, kth, None] + np.maximum(
            self.fit - best_scores, 0
        )
        probe_mask[:, -1] = True
        for row in np.flatnonzero(probe_mask @ self.sizes < top_k):
            order = np.argsort(gaps[row])
            n_required = np.searchsorted(np.cumsum(self.sizes[order]), top_k[row]) + 1
            probe_mask[row, order[:n_required]] = True
        return probe_mask

    def lack(self, vectors: np.ndarray) -> np.ndarray:
        """Return how far each query's best centroid score falls short of ``fit``, or 0."""
        return np.maximum(self.fit - (vectors @ self.centres.T).max(axis=1), 0)


class VectorIndex:
    """An index stored in a folder as the tables ``cells``, ``parts`` and ``entries`` (clustered by cell)."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.entries = KeyedTable(spark, f"{folder}/entries", ENTRY_SCHEMA, ["id"])
        self.cells = Table(spark, f"{folder}/cells", CELL_SCHEMA)

    def build(self, df: DataFrame, column: str, recall: float = TARGET_RECALL) -> Self:
        """Train centroids on the valid vectors and index those vectors. Rows must be unique by ``id``."""
        valid_df = search.filter_usable_vectors(df.select("id", column), column)
        with cached(pack_vectors(valid_df)) as vectors:
            n_vectors = vectors.count()
            if not n_vectors:
                self.entries.replace(vectors)
                self._save_layout(Layout.around(np.empty((0, DIMS))))
                return self
            n_holdout = min(CALIBRATION_QUERIES, n_vectors // MIN_CALIBRATION_STRIDE)
            holdout = sample_by_hash(
                vectors, n_holdout, F.xxhash64("id"), n_vectors
            ).toArrow()
            training_df = vectors.filter(~F.col("id").isin(holdout["id"].to_pylist()))
            layout = self._learn(training_df, n_vectors)
            self.entries.replace(_cluster_by_cell(self._file(vectors, layout)))
        sizes, calibrated = run_concurrently(
            self.spark,
            lambda: _compute_cell_sizes(self.entries.read(), layout),
            lambda: (
                self._measure(holdout["vector"], layout, recall)
                if n_holdout
                else layout
            ),
        )
        self._save_layout(calibrated._replace(sizes=sizes))
        return self

    def upsert(self, df: DataFrame, column: str, label: str | None = None) -> Self:
        """Upsert rows without retraining the centroids. Rows must be unique by ``id``.

        An id whose new vector is invalid is deleted from the index. Only the changed rows are
        written, and cell sizes are updated incrementally.
        """
        layout = self.layout()
        changes = df.select("id", column)
        new_entries = self._file(
            pack_vectors(search.filter_usable_vectors(changes, column)), layout
        )
        invalid_df = changes.filter(~is_valid_vector(truncate_dims(column)))
        old_entries = prefilter_by_keys(self.entries.read(), changes, "id").join(
            changes, "id", "left_semi"
        )
        removed_counts = _compute_cell_sizes(old_entries, layout)
        added_counts = _compute_cell_sizes(
            self.entries.upsert(new_entries, label, delete=invalid_df), layout
        )
        self._save_layout(
            layout._replace(sizes=layout.sizes - removed_counts + added_counts)
        )
        return self

    def search(self, queries: DataFrame) -> DataFrame:
        """Search like ``search.nearest``, but read only the partitions that the queries probe.

        If a query's subcells hold fewer than ``k`` vectors, it falls back to all subcells of its cells.
        """
        layout = self.layout()
        routed = self._route(queries, layout)
        subcell_tree = self._parts(layout)
        if not layout.depth:
            return self._scan(routed)
        routed = materialize(routed, "routes")
        hits = materialize(
            self._scan(subcell_tree.descend(routed, layout.breadth)), "hits"
        )
        hit_counts = hits.groupBy("query_id").agg(F.max("rank").alias("k"))
        incomplete_queries = routed.join(hit_counts, ["query_id", "k"], "left_anti")
        fallback_hits = self._scan(subcell_tree.descend(incomplete_queries, FANOUT))
        return hits.join(incomplete_queries, "query_id", "left_anti").unionByName(
            fallback_hits
        )

    def layout(self) -> Layout:
        """Load the saved centroids, cell sizes and calibration parameters."""
        saved = self.cells.read().toArrow().sort_by("cell")
        if not saved.num_rows:
            raise FileNotFoundError(f"no index has been built in {self.cells.path}")
        params = {
            name: saved[name][0].as_py()
            for name in _CALIBRATION_FIELDS
            if saved[name][0].is_valid
        }
        return Layout(
            to_matrix(saved["centre"]), saved["n_vectors"].to_numpy(), **params
        )

    def _save_layout(self, layout: Layout) -> None:
        cell_ids = np.arange(len(layout.centres), dtype=np.int32)
        params = (
            np.full(len(cell_ids), getattr(layout, name))
            for name in _CALIBRATION_FIELDS
        )
        table = pa.table(
            [cell_ids, to_lists(layout.centres), layout.sizes, *params],
            CELL_SCHEMA.names,
        )
        self.cells.replace(self.spark.createDataFrame(table, CELL_SCHEMA).coalesce(1))

    def _parts(self, layout: Layout) -> SubcellTree:
        return SubcellTree(self.spark, f"{self.folder}/parts", layout.depth)

    def _learn(self, vectors: DataFrame, n_vectors: int) -> Layout:
        n_target_cells = math.ceil(n_vectors / VECTORS_PER_CELL)
        n_cells = min(n_target_cells, cells.MAX_CELLS)
        centroids = cells.learn_centres(vectors, n_vectors, n_cells)
        layout = Layout.around(centroids, levels_needed(n_cells, n_target_cells))
        if layout.depth:
            assigned = self._place(vectors, layout)
            self._parts(layout).learn(assigned, len(layout.centres), VECTORS_PER_CELL)
        return layout

    def _place(self, vectors: DataFrame, layout: Layout) -> DataFrame:
        """Add each vector's top-level ``cell``, materializing the result if subcell levels will read it."""
        layout_bc = self.spark.sparkContext.broadcast(layout)

        def assign_cells(chunk: pa.Array) -> pa.Array:
            return pa.array(layout_bc.value.cell_of(to_matrix(chunk)))

        assigned = with_batch_column(
            vectors, "cell", INT, assign_cells, "vector", max_chunk_rows(layout.centres)
        )
        return materialize(assigned, "placed") if layout.depth else assigned

    def _file(self, vectors: DataFrame, layout: Layout) -> DataFrame:
        assigned = self._parts(layout).file(self._place(vectors, layout))
        return assigned.withColumn("shelf", _cell_partition(F.col("cell")))

    def _route(self, queries: DataFrame, layout: Layout) -> DataFrame:
        layout_bc = self.spark.sparkContext.broadcast(layout)

        def route_chunk(chunk: pa.StructArray) -> list[pa.Array]:
            vectors, top_k = chunk.flatten()
            unit_vectors = normalise_rows(to_matrix(vectors))
            probe_mask = layout_bc.value.cells_to_search(unit_vectors, top_k.to_numpy())
            return [
                to_index_lists(probe_mask),
                pa.array(layout_bc.value.lack(unit_vectors)),
            ]

        fields = {"probed": "array<int>", "lack": "double"}
        chunk_size = max_chunk_rows(layout.centres)
        return with_batch_fields(
            queries, fields, route_chunk, F.struct("vector", "k"), chunk_size
        )

    def _scan(self, routed: DataFrame) -> DataFrame:
        queries = routed.withColumn(
            "cells", F.array_distinct(F.transform("probed", _cell_partition))
        )
        entries = self.entries.read().toDF("id", "home", "vector", "cell")
        return search.nearest(queries, entries, _make_probe_scorer).drop("home")

    def _measure(
        self, holdout: pa.ChunkedArray, layout: Layout, recall: float
    ) -> Layout:
        """Calibrate ``fit`` and the search parameters to reach ``recall`` on the held-out vectors."""
        table = pa.table({"query_id": np.arange(len(holdout)), "vector": holdout})
        queries = self.spark.createDataFrame(table).withColumn(
            "k", F.lit(search.DEFAULT_TOP_K + 1)
        )
        entries = self.entries.read().withColumnRenamed("cell", "home")
        # Skip the top hit, which is the query vector itself.
        neighbours = search.nearest(queries, entries).filter(F.col("rank") > 1)
        hits = neighbours.withColumn(
            "top", root_cell(F.col("home"), layout.depth)
        ).toArrow()
        # If there are subcells, reserve half of the allowed misses for them.
        top_level_recall = (1 + recall) / 2 if layout.depth else recall
        best_scores, gaps = _centroid_score_gaps(to_matrix(holdout), layout.centres)
        hit_indices = hits["query_id"].to_numpy(), hits["top"].to_numpy()
        ranks_and_gaps = gaps.argsort().argsort()[hit_indices] + 1, gaps[hit_indices]
        probes, slack = (
            np.quantile(x, top_level_recall, method="higher").item()
            for x in ranks_and_gaps
        )
        fit = np.quantile(best_scores, 1 - recall).item()
        layout = layout._replace(probes=max(probes, MIN_PROBES), slack=slack, fit=fit)
        if not layout.depth:
            return layout
        routed = self._route(queries.withColumn("k", F.lit(0)), layout)
        ground_truth = self.spark.createDataFrame(hits.select(["query_id", "home"]))

        def meets_recall(breadth: int) -> bool:
            probes_df = self._parts(layout).descend(routed, breadth)
            probed = probes_df.select("query_id", F.explode("probed").alias("home"))
            return ground_truth.join(
                probed, ground_truth.columns, "left_semi"
            ).count() >= recall * len(hits)

        breadth_index = bisect_left(
            SEARCH_BREADTHS, True, hi=len(SEARCH_BREADTHS) - 1, key=meets_recall
        )
        return layout._replace(breadth=SEARCH_BREADTHS[breadth_index])


def _cell_partition(cell: Column) -> Column:
    return F.floor(cell / CELLS_PER_PARTITION)


def _make_probe_scorer(queries: pa.Table) -> Callable[[pa.Table], np.ndarray]:
    """Return a function that scores each query only against the entries in its probed cells."""
    unit_vectors = normalise_rows(to_matrix(queries["vector"]))
    probes = queries["probed"]
    probed_cells = pc.list_flatten(probes).to_numpy()
    query_rows = pc.list_parent_indices(probes).to_numpy()

    def score(entries: pa.Table) -> np.ndarray:
        vectors = to_matrix(entries["vector"])
        entry_cells = entries["home"].to_numpy()
        scores = np.full((len(unit_vectors), len(vectors)), -np.inf)
        for cell in np.intersect1d(probed_cells, entry_cells):
            rows = query_rows[probed_cells == cell]
            columns = np.flatnonzero(entry_cells == cell)
            scores[rows[:, None], columns] = unit_vectors[rows] @ vectors[columns].T
        return scores

    return score


def _compute_cell_sizes(entries: DataFrame, layout: Layout) -> np.ndarray:
    counts = (
        entries.groupBy(root_cell(F.col("cell"), layout.depth).alias("cell"))
        .count()
        .toArrow()
    )
    sizes = np.zeros(len(layout.centres), np.int64)
    sizes[counts["cell"].to_numpy()] = counts["count"].to_numpy()
    return sizes


def _centroid_score_gaps(
    vectors: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's best centroid score, and each centroid's gap to that score."""
    scores = vectors @ centroids.T
    best_scores = scores.max(axis=1, keepdims=True)
    return best_scores, best_scores - scores


def _cluster_by_cell(entries: DataFrame) -> DataFrame:
    """Sort by cell so Parquet statistics enable data skipping. Skewed partitions are split."""
    return entries.hint("rebalance", "shelf").sortWithinPartitions("cell")
