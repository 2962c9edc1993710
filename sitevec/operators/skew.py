"""Salting for hot keys, such as a shared host that a third of all companies list as their website.

Hot keys are detected from a small sample. The sample only affects how the work is distributed:
every row is processed, and the result is the same for any sample.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitevec.session import materialize, get_shuffle_partitions

# Each salt bucket holds about a quarter of the rows of an average shuffle partition.
SAMPLES_PER_PARTITION = 32
SAMPLES_PER_BUCKET = 8
MAX_SAMPLE_SIZE = 32_768
MAX_SALT_BUCKETS = MAX_SAMPLE_SIZE // SAMPLES_PER_BUCKET


def lookup(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    salt_col: str,
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to a lookup table that is unique on the join keys, salting hot keys in ``df``.

    A hot key's rows are salted by hashing ``salt_col``, which should have high cardinality within
    the key. Its lookup row is replicated to every salt bucket, which adds at most
    ``MAX_SALT_BUCKETS`` rows in total.
    """
    hot_keys = _sample_hot_keys(df, keys, F.lit(0))
    if not hot_keys:
        return df.join(table, list(keys), how)
    counts = {
        key: str(len(samples) // SAMPLES_PER_BUCKET)
        for key, samples in hot_keys.items()
    }
    n_buckets = F.coalesce(_lookup_by_key_hash(keys, counts), F.lit(1))
    salted_df = df.withColumn("_salt", F.pmod(F.hash(salt_col), n_buckets))
    replicated_df = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_buckets - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def joiner(
    table: DataFrame, key: str, max_rows: int
) -> Callable[[DataFrame, str], DataFrame]:
    """Return a function ``(df, salt_col)`` that inner-joins ``df`` to a narrow lookup table.

    The table must be unique on ``key``. It is broadcast if it has at most ``max_rows`` rows;
    otherwise it is materialized and joined with ``lookup``.
    """
    head = table.limit(max_rows + 1).toArrow()
    if head.num_rows <= max_rows:
        broadcast_df = F.broadcast(
            table.sparkSession.createDataFrame(head, table.schema)
        )
        return lambda df, salt_col: df.join(broadcast_df, key)
    materialized_df = materialize(table, "lookup")
    return lambda df, salt_col: lookup(df, materialized_df, [key], salt_col, "inner")


def range_salt(df: DataFrame, keys: Sequence[str], position: Column) -> Column:
    """Return a salt expression that splits each hot key into contiguous ranges of ``position``.

    Buckets are numbered from 0 in ``position`` order, and the salt is null for all other keys.
    There are at most ``MAX_SALT_BUCKETS`` distinct (hot key, bucket) pairs.
    """
    bounds = {
        key: sorted(samples)[
            SAMPLES_PER_BUCKET : 1 - SAMPLES_PER_BUCKET : SAMPLES_PER_BUCKET
        ]
        for key, samples in _sample_hot_keys(df, keys, position).items()
    }
    if not bounds:
        return F.lit(None).cast("int")
    key_bounds = _lookup_by_key_hash(
        keys, {key: _array_sql(vals) for key, vals in bounds.items()}
    )
    depth = max(map(len, bounds.values())).bit_length()
    strides = F.lit([1 << level for level in reversed(range(depth))])

    def bisect_step(bucket: Column, stride: Column) -> Column:
        should_advance = F.get(key_bounds, bucket + stride - 1) <= position
        return F.when(should_advance, bucket + stride).otherwise(bucket)

    return F.when(key_bounds.isNotNull(), F.aggregate(strides, F.lit(0), bisect_step))


def _sample_hot_keys(
    df: DataFrame, keys: Sequence[str], value: Column
) -> dict[int, list]:
    """Return sampled values by key hash, for keys that fill at least two salt buckets."""
    n_samples = min(
        SAMPLES_PER_PARTITION * get_shuffle_partitions(df.sparkSession), MAX_SAMPLE_SIZE
    )
    n_rows = df.count()
    if n_rows < 4 * n_samples:
        return {}
    sample = (
        df.select(F.xxhash64(*keys), value).sample(n_samples / n_rows, seed=0).collect()
    )
    by_key = defaultdict(list)
    for key, sampled_value in sample[:MAX_SAMPLE_SIZE]:
        by_key[key].append(sampled_value)
    return {
        key: values
        for key, values in by_key.items()
        if len(values) >= 2 * SAMPLES_PER_BUCKET
    }


def _lookup_by_key_hash(keys: Sequence[str], literals: dict[int, str]) -> Column:
    """Map the hash of each row's keys to its SQL literal, or to null if there is no entry."""
    entries = ", ".join(f"{key}L, {literal}" for key, literal in literals.items())
    return F.try_element_at(F.expr(f"map({entries})"), F.xxhash64(*keys))


def _array_sql(value: list | int) -> str:
    return (
        f"array({', '.join(map(_array_sql, value))})"
        if isinstance(value, list)
        else f"{value}L"
    )
