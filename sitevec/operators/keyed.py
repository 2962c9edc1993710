"""Key-based ranking, deduplication, sampling, filtering and joins."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Maximum number of key hashes to broadcast (8 MB).
MAX_BROADCAST_KEYS = 1 << 20

# Maximum number of keys to push down to a scan as a filter.
MAX_PUSHED_KEYS = 1024


def top_n_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in the column named by ``rank``.

    Spark limits each group to ``n`` rows before the shuffle, so even a heavily skewed key shuffles
    only ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank, row_number).filter(F.col(rank) <= n)


def latest_by_key(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_by`` value (last write wins)."""
    return top_n_by_key(
        df, keys, [F.desc(column) for column in order_by], 1, "_rank"
    ).drop("_rank")


def sample_by_hash(
    df: DataFrame, n: int, hash_col: Column, total: int | None = None
) -> DataFrame:
    """Sample at most ``n`` of ``total`` rows by ``hash_col``, independently of partitioning.

    Only about ``2 * n`` rows are sorted, regardless of the number of tasks.
    """
    total = max(1, df.count() if total is None else total)
    return (
        df.filter(F.pmod(hash_col, F.lit(total)) < 2 * n + 64)
        .orderBy(hash_col)
        .limit(n)
    )


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Before a join, drop rows of a large table that cannot match ``keys_df``, without a shuffle.

    A small key set is pushed down to the scan, which enables data skipping on tables written by
    ``write_for_lookups``. If ``keys_df`` has more than ``MAX_BROADCAST_KEYS`` rows, ``df`` is
    returned unfiltered.
    """
    hashes = (
        keys_df.select(F.xxhash64(key).alias("_hash"))
        .limit(MAX_BROADCAST_KEYS + 1)
        .toArrow()
    )
    if hashes.num_rows > MAX_BROADCAST_KEYS:
        return df
    if len(hashes["_hash"].unique()) <= MAX_PUSHED_KEYS:
        keys = [value for [value] in keys_df.select(key).distinct().collect()]
        return df.filter(F.col(key).isin(keys))
    hashes_df = F.broadcast(df.sparkSession.createDataFrame(hashes))
    return df.join(hashes_df, F.xxhash64(key) == F.col("_hash"), "left_semi")


def join_sparse(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left-join wide rows when few of them have a match, without shuffling the unmatched rows.

    ``df`` is scanned twice. Falls back to a regular left join if ``lookup_df`` has more than
    ``MAX_BROADCAST_KEYS`` rows.
    """
    if lookup_df.count() > MAX_BROADCAST_KEYS:
        return df.join(lookup_df, key, "left")
    hashes = F.broadcast(lookup_df.select(F.xxhash64(key).alias("_hash")))
    hash_matches = F.xxhash64(key) == F.col("_hash")
    joined = df.join(hashes, hash_matches, "left_semi").join(lookup_df, key, "left")
    return joined.unionByName(
        df.join(hashes, hash_matches, "left_anti"), allowMissingColumns=True
    )


def split_by_range(df: DataFrame, column: str, n: int) -> list[DataFrame]:
    """Split ``df`` into ``n`` DataFrames of similar size, by ascending ranges of a non-null column."""
    fractions = [i / n for i in range(1, n)]
    quantiles = (
        df.select(F.percentile_approx(column, fractions, 100)).first()[0]
        if fractions
        else []
    )
    bounds = [None, *(quantiles or [0] * len(fractions)), None]
    splits = []
    for low, high in pairwise(bounds):
        split_df = df if low is None else df.filter(F.col(column) > low)
        splits.append(
            split_df if high is None else split_df.filter(F.col(column) <= high)
        )
    return splits
