"""Contiguous, size-balanced sharding via global prefix sums, using only built-in functions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitevec.llm.frames import unwrap_rows, wrap_rows
from sitevec.session import materialize


def assign_shards(
    df: DataFrame, n_shards: int, size: Column, order_by: Sequence[Column]
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot``, the row's dense zero-based index within its shard.

    Rows are sorted by ``order_by`` and their cumulative size is split into ``n_shards`` equal
    ranges. Each row goes to the shard containing its midpoint, so shards are contiguous and differ
    from the target size by at most the largest row. A row larger than the target size can leave a
    shard empty.

    Null keys sort first. Tied and duplicate rows each get their own slot, smallest first. Null or
    negative sizes count as 0, and if all sizes are 0, every row goes to shard 0. Empty input yields
    empty output.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    doubled_midpoint = (2 * F.col("before") + F.col("size")).cast("decimal(20, 0)")
    doubled_total = F.greatest(2 * F.col("total"), F.lit(1))
    shard = F.call_function("div", doubled_midpoint * n_shards, doubled_total)
    sharded_df = prefix_sums(df, size, order_by).withColumn(
        "shard", F.least(shard, F.lit(n_shards - 1)).cast("int")
    )
    # Safe to broadcast: at most one row per shard.
    shard_starts_df = sharded_df.groupBy("shard").agg(F.min("rank").alias("start"))
    return unwrap_rows(
        sharded_df.join(F.broadcast(shard_starts_df), "shard"),
        shard=F.col("shard"),
        slot=F.col("rank") - F.col("start"),
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write the output of ``assign_shards`` to a new directory, partitioned as ``shard=<n>``.

    Reading a shard's files in name order yields its rows in slot order. A large shard may be
    written by multiple tasks.
    """
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(output_dir)


def prefix_sums(df: DataFrame, size: Column, order_by: Sequence[Column]) -> DataFrame:
    """Return ``row, size, rank, before, total``, with the count and total size of preceding rows.

    Rows are range-partitioned on the sort key, with a tiebreaker so that runs of equal keys can be
    split. Only the per-partition totals go through a single task; sums within partitions run in
    parallel. Row ids and partition ids are materialized before use, so that they stay stable across
    task retries.
    """
    key = F.struct(*(column.alias(f"key{i}") for i, column in enumerate(order_by)))
    size = F.greatest(size.cast("bigint"), F.lit(0))
    numbered_df = wrap_rows(df, key=key, size=size, tie=F.monotonically_increasing_id())
    partitioned_df = materialize(numbered_df, "numbered").repartitionByRange(
        "key", "size", "tie"
    )
    ranges_df = materialize(
        partitioned_df.withColumn("range", F.spark_partition_id()), "ranges"
    )

    def sum_preceding(column: Column | str, window: Window) -> Column:
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(column).over(preceding_rows), F.lit(0))

    totals_df = ranges_df.groupBy("range").agg(
        F.count("*").alias("rows"), F.sum("size").alias("size")
    )
    offsets_df = totals_df.select(
        "range",
        sum_preceding("rows", Window.orderBy("range")).alias("rows_before"),
        sum_preceding("size", Window.orderBy("range")).alias("size_before"),
        F.sum("size").over(Window.partitionBy()).alias("total"),
    )
    range_window = Window.partitionBy("range").orderBy("key", "size", "tie")
    # Safe to broadcast: at most one row of offsets per shuffle partition.
    return ranges_df.join(F.broadcast(offsets_df), "range").select(
        "row",
        "size",
        (F.col("rows_before") + sum_preceding(F.lit(1), range_window)).alias("rank"),
        (F.col("size_before") + sum_preceding("size", range_window)).alias("before"),
        "total",
    )
