"""Tests for the memory overhead of vector scoring."""

import tracemalloc

import numpy as np
import pyarrow as pa

from sitevec.operators import search
from sitevec.operators.batches import to_lists


def test_high_dimensional_vectors_are_scored_without_full_copy():
    matrix = np.random.default_rng(0).standard_normal((4000, 1536))
    candidates = pa.table({"id": np.arange(len(matrix)), "vector": to_lists(matrix)})
    query = pa.table(
        {"query_id": [0], "k": [1], "dims": [1536], "vector": to_lists(matrix[-1:])}
    )
    tracemalloc.start()
    [hits] = search.TopKKernel(search.prefix_cosines)(query, [candidates])
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert hits["id"].to_pylist() == [3999] and peak_bytes < matrix.nbytes / 4
