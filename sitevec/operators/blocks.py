"""All-pairs comparison by block nested loop self-join, shuffling and writing each row only once.

A join on tile ids replicates a row for every tile it belongs to. When most block pairs have to be
compared, those copies grow quadratically with the table size. Here blocks are materialised once and
tasks read them in pairs. Read volume is still quadratic, but it uses no extra disk space.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sitevec.operators.batches import Batches, map_batches
from sitevec.session import get_parallelism, materialize

# Approximate maximum number of rows per block: 11 MB of sketches and their ids.
BLOCK_ROWS = 32_768

# Lower bound on the block size when it is reduced to use all cores.
MIN_BLOCK_ROWS = 4096

BlockKernel = Callable[[pa.Table, pa.Table], Iterator[pa.Table]]


def map_block_pairs(df: DataFrame, visit: BlockKernel, schema: StructType) -> DataFrame:
    """Call ``visit(queries, candidates)`` on every ordered pair of blocks.

    Every ordered pair of rows, including self-pairs, is covered exactly once. ``df`` needs a unique
    ``id`` and a ``cell`` column with at most ``cells.MAX_CELLS`` distinct values. It is read twice.
    """
    arrow_schema = to_arrow_schema(schema)

    def visit_both_directions(batches: Batches) -> Iterator[pa.Table]:
        for batch in batches:
            for is_self_pair, *blocks in zip(*batch.columns):
                left, right = (
                    pa.Table.from_struct_array(block.values) for block in blocks
                )
                yield from visit(left, right)
                if not is_self_pair.as_py():
                    yield from visit(right, left)

    def process_pairs(batches: Batches) -> Batches:
        for result in visit_both_directions(batches):
            yield from result.cast(arrow_schema).to_batches()

    blocks_df = materialize(_group_into_blocks(df), "blocks")
    left_df = blocks_df.toDF("a", "left")
    right_df = blocks_df.toDF("b", "right")
    pairs_df = left_df.join(
        right_df.hint("shuffle_replicate_nl"), F.col("a") <= F.col("b")
    )
    return map_batches(
        pairs_df.select(F.col("a") == F.col("b"), "left", "right"),
        process_pairs,
        schema,
    )


def _group_into_blocks(df: DataFrame) -> DataFrame:
    """Return ``block, rows`` by concatenating cells and splitting them into evenly sized blocks.

    A hot cell spans multiple blocks. Cell order is randomised to avoid skew: comparisons between
    similar cells would otherwise be concentrated in a few block pairs.
    """
    spark = df.sparkSession
    cell_counts = (
        df.groupBy("cell").agg(F.count("*").alias("_size")).toArrow().sort_by("cell")
    )
    permuted_counts = cell_counts.take(
        np.random.default_rng(0).permutation(cell_counts.num_rows)
    )
    sizes = permuted_counts["_size"].to_numpy()
    offsets_df = spark.createDataFrame(
        permuted_counts.append_column("_start", [sizes.cumsum() - sizes])
    )

    block_size = min(
        BLOCK_ROWS, max(MIN_BLOCK_ROWS, math.ceil(sizes.sum() / get_parallelism(spark)))
    )
    position = F.col("_start") + F.pmod(F.xxhash64("id"), F.col("_size"))
    return (
        df.join(F.broadcast(offsets_df), "cell")
        .select(
            (position / block_size).cast("int").alias("block"),
            F.struct(df.columns).alias("row"),
        )
        .repartitionById(max(1, math.ceil(sizes.sum() / block_size)), "block")
        .groupBy("block")
        .agg(F.collect_list("row").alias("rows"))
    )
