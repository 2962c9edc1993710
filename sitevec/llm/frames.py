"""DataFrame helpers for avoiding column name collisions and join skew."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sitevec.operators.batches import with_batch_column
from sitevec.operators.skew import lookup
from sitevec.session import materialize

# A table is broadcast only if its estimated size (JSON plus a per-row overhead) is within the limit.
MAX_BROADCAST_BYTES = 32 << 20
ROW_OVERHEAD_BYTES = 64


def wrap_rows(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct and add temporary columns without collisions."""
    return df.select(F.struct("*").alias("row"), *_alias_columns(temp_columns))


def unwrap_rows(wrapped: DataFrame, **outputs: Column) -> DataFrame:
    """Restore the columns nested by ``wrap_rows`` and append outputs, replacing same-named ones."""
    names = [
        name
        for name in wrapped.schema["row"].dataType.names
        if name.lower() not in outputs
    ]
    return wrapped.select(
        *_alias_columns({name: F.col("row")[name] for name in names} | outputs)
    )


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def with_struct_fields(
    df: DataFrame,
    fields: StructType,
    function: Callable[[pa.Array], pa.Array],
    source: Column,
    chunk_rows: int = 1024,
) -> DataFrame:
    """Add the fields of a computed struct as columns, without needing a temporary column name."""
    first_field = fields.names[0]
    computed = with_batch_column(df, first_field, fields, function, source, chunk_rows)
    return computed.withColumns(
        {name: F.col(first_field)[name] for name in fields.names}
    )


def text_digest(text: Column) -> Column:
    """Return the text's SHA-256 digest truncated to 16 bytes. Null is treated as empty."""
    return F.unhex(F.substring(F.sha2(F.coalesce(text, F.lit("")), 256), 1, 32))


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_by: str, how: str = "left"
) -> DataFrame:
    """Join a DataFrame to a lookup table that is unique on the join key.

    The lookup table is materialized and its size estimated. A small table is broadcast to avoid
    shuffling ``df``; a larger one uses a shuffle join with hot keys salted by ``salt_by``.
    """
    lookup_df = materialize(lookup_df, key)
    size_bytes = F.sum(F.octet_length(F.to_json(F.struct("*"))) + ROW_OVERHEAD_BYTES)
    may_fit = lookup_df.count() * ROW_OVERHEAD_BYTES <= MAX_BROADCAST_BYTES
    if may_fit and (lookup_df.agg(size_bytes).first()[0] or 0) <= MAX_BROADCAST_BYTES:
        return df.join(F.broadcast(lookup_df), key, how)
    return lookup(df, lookup_df, [key], salt_by, how)
