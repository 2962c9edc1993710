"""Tests for the shuffle volume of near-duplicate vector search."""

import numpy as np
import pyarrow as pa
import pytest

from sitevec.operators import packing
from sitevec.operators.batches import normalise_rows
from sitevec.plans import neighbours
from tests.costs import record_tile_bytes
from tests.support import make_clustered_vectors, collect_tuples, write_tables

DUPLICATE_PAIRS = [(f"{n:06d}", f"{2000 + n:06d}") for n in range(5)]

# Every vector is close to most of the 44 cells, so shuffling full vectors would replicate each up to 44 times.
MAX_TRANSFER_BYTES = 8 * 2005 * 2048


@pytest.fixture(scope="module")
def shapeless_store(tmp_path_factory):
    originals = make_clustered_vectors(2000, noise=100)
    matrix = np.concatenate(
        [originals, originals[:5] + 0.2 * make_clustered_vectors(5, 1, noise=100)]
    )
    vectors = [
        {"id": f"{n:06d}", "embedding": v} for n, v in enumerate(matrix.tolist())
    ]
    request = {"request_id": 1, "query_vector": vectors[0]["embedding"]}
    data_dir = tmp_path_factory.mktemp("shapeless")
    return write_tables(data_dir, stored_vectors=vectors, search_requests=[request]).dir


@pytest.mark.parametrize("dims", [3, 256, 1536])
def test_quantized_score_is_an_upper_bound_on_cosine_similarity(dims):
    gaussian = np.random.default_rng(0).standard_normal((100, dims))
    # With one dominant component, all the others round to zero with errors of the same sign.
    skewed = np.eye(3, dims) + 0.49 / 127
    matrix = normalise_rows(np.concatenate([gaussian, gaussian**7, skewed, -skewed]))
    quantized = pa.table({"vector": packing.quantize_vectors(matrix)})
    overestimate = packing.cosine_ceilings(quantized)(quantized) - matrix @ matrix.T
    assert overestimate.min() >= 0 and np.median(overestimate) < 0.05


def test_pair_search_avoids_shuffling_full_vectors(spark, shapeless_store, monkeypatch):
    shuffled_bytes = record_tile_bytes(monkeypatch)
    assert (
        collect_tuples(
            neighbours.mirror_site_pairs(spark, shapeless_store), "id_a", "id_b"
        )
        == DUPLICATE_PAIRS
    )
    assert 0 < sum(shuffled_bytes) < MAX_TRANSFER_BYTES


def test_distinct_search_avoids_shuffling_full_vectors(
    spark, shapeless_store, monkeypatch
):
    shuffled_bytes = record_tile_bytes(monkeypatch)
    hits_df = neighbours.search_distinct_companies(spark, shapeless_store)
    assert collect_tuples(hits_df.filter("score > 0.9"), "id", "n_sites") == [
        ("000000", 2)
    ]
    assert 0 < sum(shuffled_bytes) < MAX_TRANSFER_BYTES


def test_grouping_avoids_shuffling_full_vectors(spark, shapeless_store, monkeypatch):
    shuffled_bytes = record_tile_bytes(monkeypatch)
    groups_df = neighbours.company_site_groups(spark, shapeless_store)
    assert (
        collect_tuples(groups_df.filter("id != group_id"), "group_id", "id")
        == DUPLICATE_PAIRS
    )
    assert 0 < sum(shuffled_bytes) < MAX_TRANSFER_BYTES


def test_vectors_without_near_duplicates_are_not_replicated_to_tiles(
    spark, shapeless_store, monkeypatch
):
    shuffled_bytes = record_tile_bytes(monkeypatch)
    groups_df = neighbours.company_site_groups(spark, shapeless_store)
    assert (
        collect_tuples(groups_df.filter("id != group_id"), "group_id", "id")
        == DUPLICATE_PAIRS
    )
    assert 0 < sum(shuffled_bytes) <= 2 * len(DUPLICATE_PAIRS) * 2048
