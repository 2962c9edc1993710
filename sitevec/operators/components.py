"""Connected components using the large-star/small-star algorithm (Kiveris et al., SoCC 2014)."""

from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitevec.operators.batches import Batches, map_batches
from sitevec.operators.skew import lookup
from sitevec.session import cached, materialize

# Number of Arrow batches of edges that a task contracts at a time.
BATCHES_PER_CONTRACTION = 64


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return ``node, root`` for each non-root node, where the root is its component's smallest node.

    Each task first contracts the edges in its own partition. Paths that span partitions then take
    a logarithmic number of iterations, whatever their length. Each iteration is materialised to
    shared storage, the edge count never grows, and edges of high-degree nodes are salted to avoid
    skew.
    """
    pairs = df.select(src_col, dst_col).toDF("node", "root").hint("rebalance")
    # A task's output depends on its input row order, so materialise it before any shuffle.
    edges = materialize(map_batches(pairs, _contract_edges, pairs.schema), "links")
    while not _is_star_forest(edges):
        with cached(_large_star(edges)) as large_star_edges:
            edges = materialize(_small_star(large_star_edges), "links")
    return edges


def _contract_edges(batches: Batches) -> Batches:
    """Replace each group of edges with an edge from each node to its smallest reachable node."""
    for edges in map(pa.Table.from_batches, batched(batches, BATCHES_PER_CONTRACTION)):
        nodes = (
            pa.chunked_array(edges["node"].chunks + edges["root"].chunks)
            .unique()
            .sort()
        )
        endpoints = np.array(
            [pc.index_in(column, nodes).to_numpy() for column in edges.columns]
        )
        parent = np.arange(len(nodes))
        while (parent[endpoints[0]] != parent[endpoints[1]]).any():
            np.minimum.at(
                parent, parent[endpoints].max(axis=0), parent[endpoints].min(axis=0)
            )
            while (parent != parent[parent]).any():
                parent = parent[parent]
        non_roots = np.flatnonzero(parent != np.arange(len(nodes)))
        yield pa.record_batch(
            {"node": nodes.take(non_roots), "root": nodes.take(parent[non_roots])}
        )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has no other edge."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("points", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("points") == 1) & (F.col("links") > 1)).isEmpty()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of itself and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined_df = lookup(edges, min_neighbours, ["root"], "node")
    return joined_df.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = lookup(edges, _min_neighbours(edges), ["node"], "root")
    node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined_df.select(
        node.alias("node"), F.col("lowest").alias("root")
    ).distinct()
