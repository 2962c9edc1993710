"""Skew-resistant ordered window operations that avoid sending a hot key to a single task.

Inputs need a ``position`` column. ``range_salt`` splits each hot key into salt buckets, and windows
run within each bucket. One summary row per bucket then carries state across bucket boundaries.
There are at most ``skew.MAX_SALT_BUCKETS`` summary rows, so they are broadcast.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sitevec.operators.skew import range_salt


def differs(previous: Column, current: Column) -> Column:
    """Return whether two values differ, using null-safe equality."""
    return ~previous.eqNullSafe(current)


def assign_run_numbers(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    is_boundary: Callable[[Column, Column], Column] = differs,
) -> DataFrame:
    """Split each key's rows into runs, starting a new one where ``is_boundary(previous, current)``.

    Adds ``run`` and ``row_no``, both 1-based within the key, and ``next_position``, the position of
    the key's next row. Keys must not be null, and positions must be unique within a key.
    """
    salted, bucket_window, key_window = _split_hot_keys(df, keys)
    is_run_start = (F.col("row_no") == 1) | is_boundary(
        F.col("_previous"), F.col("_value")
    )
    local_runs = (
        salted.withColumn("_value", value)
        .withColumns(
            {
                "row_no": F.row_number().over(bucket_window).cast("long"),
                "_previous": F.lag("_value").over(bucket_window),
                "next_position": F.lead("position").over(bucket_window),
            }
        )
        .withColumn(
            "run", F.count_if(is_run_start).over(_cumulative_window(bucket_window))
        )
    )
    summaries = (
        local_runs.filter(F.col("_piece").isNotNull())
        .groupBy(*keys, "_piece")
        .agg(
            F.min("position").alias("start"),
            F.min_by("_value", "row_no").alias("first"),
            F.max_by("_value", "row_no").alias("last"),
            F.max("row_no").alias("n_rows"),
            F.max("run").alias("n_runs"),
        )
    )
    continues_run = (F.row_number().over(key_window) > 1) & ~is_boundary(
        F.lag("last").over(key_window), F.col("first")
    )
    offsets = summaries.withColumn(
        "n_new", F.col("n_runs") - continues_run.cast("long")
    ).select(
        *keys,
        "_piece",
        (F.sum("n_new").over(_cumulative_window(key_window)) - F.col("n_runs")).alias(
            "_runs_before"
        ),
        (F.sum("n_rows").over(_cumulative_window(key_window)) - F.col("n_rows")).alias(
            "_rows_before"
        ),
        F.lead("start").over(key_window).alias("_next_start"),
    )
    return local_runs.join(F.broadcast(offsets), [*keys, "_piece"], "left").select(
        *df.columns,
        (F.col("run") + F.zeroifnull("_runs_before")).alias("run"),
        (F.col("row_no") + F.zeroifnull("_rows_before")).alias("row_no"),
        F.coalesce("next_position", "_next_start").alias("next_position"),
    )


def forward_fill(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Fill nulls in a column with the key's last non-null value at an earlier position.

    Applied to the union of two tables, this is an as-of join without a per-key cross product. Rows
    with a null key must have a null value, which stays null.
    """
    salted, bucket_window, key_window = _split_hot_keys(df, keys)
    last_value = F.max_by(column, F.when(F.col(column).isNotNull(), F.col("position")))
    preceding_buckets = key_window.rowsBetween(Window.unboundedPreceding, -1)
    fill_values = (
        salted.filter(F.col("_piece").isNotNull())
        .groupBy(*keys, "_piece")
        .agg(last_value.alias("last"))
        .select(
            *keys,
            "_piece",
            F.last("last", ignorenulls=True).over(preceding_buckets).alias("_carried"),
        )
    )
    return (
        salted.withColumn(
            column,
            F.last(column, ignorenulls=True).over(_cumulative_window(bucket_window)),
        )
        .join(F.broadcast(fill_values), [*keys, "_piece"], "left")
        .withColumn(column, F.coalesce(column, "_carried"))
        .select(df.columns)
    )


def _split_hot_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, WindowSpec, WindowSpec]:
    """Return the rows salted with ``_piece``, a window within each bucket, and one across buckets."""
    return (
        df.withColumn("_piece", range_salt(df, keys, F.col("position"))),
        Window.partitionBy(*keys, "_piece").orderBy("position"),
        Window.partitionBy(*keys).orderBy("_piece"),
    )


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
