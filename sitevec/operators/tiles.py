"""Blocked comparison of query vectors with candidate vectors, using blocks of bounded size.

The cross product is never materialized as rows. A *kernel* multiplies a block of queries with
blocks of candidates and returns only the pairs it selects. Both sides have a ``vector`` column. If
candidates have a ``cell`` and queries a ``cells`` array, each query is compared only with the
candidates in its cells.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sitevec.operators.batches import Batches, map_batches
from sitevec.operators.skew import joiner
from sitevec.session import ship_package

# Queries are broadcast only within both limits; otherwise both sides are shuffled into tiles.
MAX_BROADCAST_QUERIES = 8192
MAX_BROADCAST_BYTES = 128 << 20

# Approximate number of rows per side in a tile: 16 MB of 256-dimensional vectors.
TILE_ROWS = 8192

# The tile grid (block counts per shard) is broadcast if it has at most this many rows.
MAX_SHARDS = 65_536

Kernel = Callable[[pa.Table, Iterable[pa.Table]], Iterator[pa.Table]]


def compare_tiled(
    queries: DataFrame, candidates: DataFrame, kernel: Kernel, schema: StructType
) -> DataFrame:
    """Apply a kernel so that every query is compared with each of its candidates exactly once.

    Small query sets are broadcast: the candidates are scanned once without a shuffle, and the
    filter on probed cells is pushed down to the source. Larger sets use ``compare_in_tiles``.
    """
    head = queries.limit(MAX_BROADCAST_QUERIES + 1).toArrow()
    if head.num_rows > MAX_BROADCAST_QUERIES or head.nbytes > MAX_BROADCAST_BYTES:
        return compare_in_tiles(queries, candidates, kernel, schema)
    if not head.num_rows:
        return queries.sparkSession.createDataFrame([], schema).limit(0)
    if "cells" in queries.columns:
        cell_ids_sql = ", ".join(
            map(str, pc.unique(pc.list_flatten(head["cells"])).to_pylist())
        )
        candidates = candidates.where(f"cell IN ({cell_ids_sql or 'NULL'})")
    broadcast_queries = queries.sparkSession.sparkContext.broadcast(
        head.combine_chunks()
    )

    def scan_partition(batches: Batches) -> Batches:
        for hits in _apply_kernel_by_cell(
            kernel, broadcast_queries.value, map(pa.table, batches)
        ):
            yield from hits.to_batches()

    return map_batches(candidates, scan_partition, schema)


def compare_in_tiles(
    queries: DataFrame,
    candidates: DataFrame,
    kernel: Kernel,
    schema: StructType,
    cells_per_shard: int = 1,
) -> DataFrame:
    """Apply a kernel to inputs of any size by joining on tile ids. Both sides are read twice.

    Adjacent cells are grouped into shards, and a query is sent once to each shard it probes. Within
    a shard, both sides are hash-partitioned into blocks of about ``TILE_ROWS`` rows, and each pair
    of query block and candidate block forms a tile. A hot cell is therefore split into many tiles
    instead of one large task. Hits are streamed out of a tile as they are found. Queries must have
    a ``query_id`` column and candidates an ``id`` column.
    """

    def get_shard(cell: Column) -> Column:
        return F.floor(cell / cells_per_shard)

    has_cells = "cells" in queries.columns
    shards = (
        F.array_distinct(F.transform("cells", get_shard)) if has_cells else F.lit([0])
    )
    queries = queries.withColumn("_shard", F.explode(shards))
    candidates = candidates.withColumn(
        "_shard", get_shard(F.col("cell")) if has_cells else F.lit(0)
    )
    join_grid = joiner(_tile_grid(queries, candidates, TILE_ROWS), "_shard", MAX_SHARDS)

    def assign_tiles(
        df: DataFrame, side: str, id_col: str, other_side: str
    ) -> DataFrame:
        return join_grid(df, id_col).select(
            "_shard",
            F.pmod(F.xxhash64(id_col), F.col(f"_{side}_blocks")).alias(f"{side}_block"),
            F.explode(F.sequence(F.lit(0), F.col(f"_{other_side}_blocks") - 1)).alias(
                f"{other_side}_block"
            ),
            F.struct(df.drop("_shard").columns).alias(side),
        )

    arrow_schema = to_arrow_schema(schema)

    def process_tile(batches: Batches) -> Batches:
        tile = pa.Table.from_batches(batches)
        sides = tile["query"].drop_null(), tile["candidate"].drop_null()
        if all(map(len, sides)):
            query_block, candidate_block = map(pa.Table.from_struct_array, sides)
            for hits in _apply_kernel_by_cell(kernel, query_block, [candidate_block]):
                yield from hits.cast(arrow_schema).to_batches()

    ship_package(queries.sparkSession)
    return (
        assign_tiles(queries, "query", "query_id", "candidate")
        .unionByName(
            assign_tiles(candidates, "candidate", "id", "query"),
            allowMissingColumns=True,
        )
        .groupBy("_shard", "query_block", "candidate_block")
        .applyInArrow(process_tile, schema)
    )


def _tile_grid(queries: DataFrame, candidates: DataFrame, block_rows: int) -> DataFrame:
    """Return the query and candidate block counts for each shard that has rows on both sides."""
    is_query = F.col("asks")
    return (
        queries.select("_shard", F.lit(True).alias("asks"))
        .unionByName(candidates.select("_shard", F.lit(False).alias("asks")))
        .groupBy("_shard")
        .agg(
            F.ceil(F.count_if(is_query) / block_rows).alias("_query_blocks"),
            F.ceil(F.count_if(~is_query) / block_rows).alias("_candidate_blocks"),
        )
        .where(F.least("_query_blocks", "_candidate_blocks") > 0)
    )


def cells_per_shard(n_cells: int, n_rows: int, n_tasks: int) -> int:
    """Return the number of cells that fill a tile, capped to leave several shards per task."""
    return max(1, n_cells // max(4 * n_tasks, math.ceil(2 * n_rows / TILE_ROWS)))


def _apply_kernel_by_cell(
    kernel: Kernel, queries: pa.Table, blocks: Iterable[pa.Table]
) -> Iterator[pa.Table]:
    """Apply the kernel to each cell's candidates and the queries that probe that cell."""
    if "cells" not in queries.column_names:
        yield from kernel(queries, blocks)
        return
    cell_lists = queries["cells"].combine_chunks()
    cell_ids = cell_lists.flatten().to_numpy()
    query_idx = pc.list_parent_indices(cell_lists).to_numpy()
    queries = queries.drop("cells").combine_chunks()
    for cell, groups in groupby(iter_cell_groups(blocks), itemgetter(0)):
        if len(matching_idx := query_idx[cell_ids == cell]):
            yield from kernel(queries.take(matching_idx), map(itemgetter(1), groups))


def iter_cell_groups(blocks: Iterable[pa.Table]) -> Iterator[tuple[int, pa.Table]]:
    """Yield ``(cell, rows)`` pairs from each block, sorted by cell within the block."""
    for block in blocks:
        sorted_block = block.sort_by("cell")
        cells, starts = np.unique(sorted_block["cell"].to_numpy(), return_index=True)
        for cell, (start, end) in zip(
            cells, pairwise([*starts, sorted_block.num_rows])
        ):
            yield cell, sorted_block.slice(start, end - start).drop("cell")
