"""Index levels below the broadcast centroids, built by recursively splitting cells into subcells.

This is a k-means tree (Nister and Stewenius, CVPR 2006) whose nodes are stored as table rows, so it
can scale beyond a single machine. Each row holds the centroids of one cell's subcells, and vectors
are routed to it by a join. Subcell ``p`` of cell ``c`` is cell ``c * FANOUT + p`` one level down.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType

from sitevec.functions.vectors import DIMS
from sitevec.models import cells
from sitevec.operators import tiles
from sitevec.operators.batches import to_matrix, normalise_rows
from sitevec.operators.keyed import top_n_by_key
from sitevec.schemas import INT, LONG, make_struct
from sitevec.session import materialize, ship_package
from sitevec.sources.outputs import Table

# Each cell has at most FANOUT subcells.
FANOUT_BITS = 8
FANOUT = 1 << FANOUT_BITS

# A single task trains a cell's subcell centroids on at most this many of its distinct vectors. On
# the leaf level, that is usually all of them.
TRAINING_ROWS = 8192

NODE_SCHEMA = make_struct(level=INT, cell=LONG, n_parts=INT, centres=BinaryType())


def levels_needed(n_cells: int, target_cells: int) -> int:
    """Return the number of levels needed to split ``n_cells`` into ``target_cells`` cells."""
    return math.ceil(((target_cells - 1) // n_cells).bit_length() / FANOUT_BITS)


def root_cell(cell: Column, depth: int) -> Column:
    """Return the top-level cell that contains a leaf cell."""
    return F.shiftright(cell, FANOUT_BITS * depth)


class SubcellTree:
    """A k-means tree of ``depth`` levels, stored in ``folder``. At depth 0, cells are not split."""

    def __init__(self, spark: SparkSession, folder: str, depth: int):
        self.nodes = Table(spark, folder, NODE_SCHEMA)
        self.depth = depth

    def learn(self, vectors: DataFrame, n_cells: int, target_cell_size: int) -> None:
        """Train the tree on ``id, cell, vector`` rows until leaves average ``target_cell_size``.

        Every cell gets at least one subcell, so that any vector added later can be assigned.
        """
        spark, all_nodes = self.nodes.spark, None
        parents = spark.range(n_cells).toDF("cell")
        for level in range(self.depth):
            trained_df = _train_nodes(
                vectors, parents, level, self.depth - level, target_cell_size
            )
            nodes = materialize(trained_df, "parts")
            all_nodes = nodes if all_nodes is None else all_nodes.union(nodes)
            if level + 1 < self.depth:
                first_child = F.col("cell") * FANOUT
                child = F.explode(
                    F.sequence(first_child, first_child + F.col("n_parts") - 1)
                )
                vectors = _reassign_cells(vectors, nodes)
                parents = nodes.select(child.alias("cell"))
        if all_nodes is not None:
            self.nodes.replace(all_nodes.orderBy("level", "cell"))

    def file(self, vectors: DataFrame) -> DataFrame:
        """Assign ``id, cell, vector`` rows to leaf cells, taking the nearest subcell per level."""
        for nodes in self._levels():
            vectors = _reassign_cells(vectors, nodes)
        return vectors

    def descend(self, queries: DataFrame, n_probes: int) -> DataFrame:
        """At each level, replace a query's ``probed`` cells by their ``n_probes`` nearest subcells.

        Subcells that score at most the query's ``lack`` margin below those are also probed. The
        result has one row per query and parent cell, so array sizes do not grow with the index.
        """
        for nodes in self._levels():
            queries = _probe_next_level(queries, nodes, n_probes)
        return queries

    def _levels(self) -> Iterator[DataFrame]:
        return (
            self.nodes.read().where(F.col("level") == level)
            for level in range(self.depth)
        )


def _train_nodes(
    vectors: DataFrame,
    parents: DataFrame,
    level: int,
    levels_left: int,
    target_cell_size: int,
) -> DataFrame:
    """Train one ``NODE_SCHEMA`` row per parent cell.

    Vectors are deduplicated first, since no split can separate identical vectors.
    """

    def fit_node(group: pa.Table) -> pa.Table:
        [size], samples = (
            group["size"].drop_null().to_pylist(),
            group.sort_by("lot")["vector"],
        )
        centroids = np.zeros((1, DIMS))
        if size:
            n_subcells = min(
                FANOUT, math.ceil((size / target_cell_size) ** (1 / levels_left))
            )
            centroids = cells.fit_centroids(to_matrix(samples.drop_null()), n_subcells)
        node = (
            level,
            group["cell"][0].as_py(),
            len(centroids),
            centroids.astype(np.float32).tobytes(),
        )
        return pa.table(
            [[value] for value in node], schema=to_arrow_schema(NODE_SCHEMA)
        )

    ship_package(vectors.sparkSession)
    hashed = vectors.select("cell", "vector", F.xxhash64("vector").alias("lot"))
    counts = hashed.groupBy("cell").agg(F.count_distinct("lot").alias("size"))
    sizes = parents.join(counts, "cell", "left").fillna(0, "size")
    sample = top_n_by_key(
        hashed.dropDuplicates(["cell", "lot"]), ["cell"], ["lot"], TRAINING_ROWS
    )
    training_df = sample.unionByName(sizes, allowMissingColumns=True)
    return training_df.groupBy("cell").applyInArrow(fit_node, NODE_SCHEMA)


def _reassign_cells(vectors: DataFrame, nodes: DataFrame) -> DataFrame:
    queries = vectors.select(
        F.col("id").alias("query_id"),
        "vector",
        F.array("cell").alias("probed"),
        F.lit(0.0).alias("lack"),
    )
    probes = _probe_next_level(queries, nodes, 1)
    return probes.select(
        F.col("query_id").alias("id"), F.col("probed")[0].alias("cell"), "vector"
    )


def _probe_next_level(queries: DataFrame, nodes: DataFrame, n_probes: int) -> DataFrame:
    def select_subcells(
        batch: pa.Table, blocks: Iterable[pa.Table]
    ) -> Iterator[pa.Table]:
        unit_vectors = normalise_rows(to_matrix(batch["vector"]))
        for node in (node for block in blocks for node in block.to_pylist()):
            scores = (
                unit_vectors
                @ np.frombuffer(node["centres"], np.float32).reshape(-1, DIMS).T
            )
            cutoff = (
                np.sort(scores)[:, -min(n_probes, node["n_parts"])]
                - batch["lack"].to_numpy()
            )
            query_idx, subcell_idx = np.nonzero(scores >= cutoff[:, None])
            offsets = np.searchsorted(query_idx, np.arange(len(scores) + 1))
            probed = pa.ListArray.from_arrays(
                offsets, node["id"] * FANOUT + subcell_idx
            )
            yield batch.append_column("probed", probed)

    schema = queries.drop("probed").schema.toNullable().add("probed", ArrayType(LONG))
    query_df = queries.withColumnRenamed("probed", "cells")
    probes = tiles.compare_tiled(
        query_df, nodes.withColumn("id", F.col("cell")), select_subcells, schema
    )
    return materialize(probes, "probes")
