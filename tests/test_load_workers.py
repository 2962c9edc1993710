"""Tests for Python worker reuse during a load."""

import os

import pyarrow as pa

from sitevec.operators.batches import map_batches
from sitevec.streaming.runs import await_all, start_foreach_batch


def get_worker_parent_pid(df):
    """Return the set of parent PIDs of the Python workers that process the DataFrame."""

    def emit_parent_pid(batches):
        return (pa.record_batch({"pid": [os.getppid()]}) for _ in batches)

    return {pid for [pid] in map_batches(df, emit_parent_pid, "pid long").collect()}


def test_restarted_stream_reuses_worker_pool(spark, out):
    parent_pids = [get_worker_parent_pid(spark.range(1))]

    def record_parent_pids(batch_df, label):
        parent_pids.append(get_worker_parent_pid(batch_df))

    for _ in range(2):
        spark.range(1).write.mode("append").parquet(out.path("in"))
        stream_df = spark.readStream.schema("id long").parquet(out.path("in"))
        await_all(start_foreach_batch(stream_df, record_parent_pids, out.path("seen")))
    assert len(parent_pids[0]) == 1 and parent_pids == [parent_pids[0]] * 3
