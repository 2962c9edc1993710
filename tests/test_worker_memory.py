"""Tests for the size limit on Arrow batches sent to Python workers."""

import pyarrow as pa
from pyspark.sql import functions as F

from sitevec.operators.batches import map_batches, with_batch_column

ARROW_MAX_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_arrow_batch_size_is_bounded_for_long_texts(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    def get_buffer_size_column(chunk):
        return pa.repeat(chunk.get_total_buffer_size(), len(chunk))

    texts_df = spark.range(1000, numPartitions=1).select(
        F.rpad("id", 40_000, "x").alias("text")
    )
    batch_sizes = [
        size for [size] in map_batches(texts_df, get_batch_sizes, "size long").collect()
    ]
    assert sum(batch_sizes) >= 40_000_000 and max(batch_sizes) < 5 << 20
    buffer_sizes_df = with_batch_column(
        texts_df, "size", "long", get_buffer_size_column, "text"
    )
    assert buffer_sizes_df.agg(F.max("size")).first()[0] < 5 << 20


def test_session_batch_size_config_is_not_overridden(spark):
    session = spark.newSession()
    session.conf.set(ARROW_MAX_BYTES_KEY, "12345")
    map_batches(session.range(1), lambda batches: batches, "id long")
    assert session.conf.get(ARROW_MAX_BYTES_KEY, None) == "12345"
