"""Tests for the vector index and similarity self-joins, checked against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sitevec.models import cells
from sitevec.operators import mirrors, tiles
from sitevec.operators.batches import normalise_rows
from sitevec.operators.components import connected_components
from sitevec.operators.index import VectorIndex
from sitevec.operators.neighbours import _iter_ball_assignments, find_nearest_neighbours
from sitevec.operators.packing import pack_vectors
from sitevec.plans import neighbours
from sitevec.plans.upkeep_sql import UPSERT_BOTH_STORES
from sitevec.session import preferring
from tests.support import (
    assert_rows_equal,
    best,
    make_clustered_vectors,
    check_hits_and_get_recall,
    rows,
    collect_tuples,
    unit_vectors,
    make_vector_df,
    write_tables,
)


def stored(data):
    return unit_vectors(data.sql("FROM stored_vectors"), "id", "embedding")


def requests(data):
    return unit_vectors(data.sql("FROM search_requests"), "request_id", "query_vector")


def brute_force_similar_pairs(matrix):
    return np.argwhere(np.triu((matrix @ matrix.T).round(6) >= 0.95, 1))


def brute_force_components(matrix):
    """Return, for each row, the smallest row index in its connected component."""
    component = np.arange(len(matrix))
    for pair in brute_force_similar_pairs(matrix):
        if component[pair[0]] != component[pair[1]]:
            component[component == component[pair].max()] = component[pair].min()
    return component


def test_approximate_search(spark, data):
    hits = rows(neighbours.approx_similar_companies(spark, data.dir))
    assert (
        check_hits_and_get_recall(
            hits, requests(data), stored(data), "request_id", "id"
        )
        >= 0.9
    )


def test_search_after_upserts_returns_only_current_vectors(spark, data):
    hits = rows(neighbours.approx_search_after_upserts(spark, data.dir))
    current = unit_vectors(data.sql(UPSERT_BOTH_STORES), "id", "embedding")
    assert (
        check_hits_and_get_recall(hits, requests(data), current, "request_id", "id")
        >= 0.9
    )


def test_all_company_neighbours(spark, data):
    hits = rows(neighbours.all_company_neighbours(spark, data.dir))
    assert (
        check_hits_and_get_recall(
            hits, stored(data), stored(data), "id", "neighbour_id"
        )
        >= 0.9
    )


VECTOR_DISTRIBUTIONS = {
    "peer_groups": lambda: make_clustered_vectors(3000, 1, 250),
    "shapeless": lambda: make_clustered_vectors(600, noise=100),
    "copies": lambda: np.concatenate(
        [make_clustered_vectors(800), np.tile(make_clustered_vectors(1), (400, 1))]
    ),
    "near_copies": lambda: np.concatenate(
        [make_clustered_vectors(800), make_clustered_vectors(400, 2, 1, 1e-9)]
    ),
    "few": lambda: make_clustered_vectors(4),
}


@pytest.mark.parametrize("shape", VECTOR_DISTRIBUTIONS)
def test_knn_maintains_recall_when_balls_are_split(spark, monkeypatch, shape):
    monkeypatch.setattr(tiles, "TILE_ROWS", 60)
    matrix = VECTOR_DISTRIBUTIONS[shape]()
    corpus = [f"{n:06d}" for n in range(len(matrix))], matrix
    hits = rows(find_nearest_neighbours(make_vector_df(spark, matrix), 10))
    assert check_hits_and_get_recall(hits, corpus, corpus, "id", "neighbour_id") >= 0.9


def test_unclustered_vectors_use_multiple_covers_instead_of_one_ball(
    spark, monkeypatch
):
    monkeypatch.setattr("sitevec.operators.neighbours.MAX_OVERLAP", 16)
    matrix = make_clustered_vectors(1500, noise=100)
    vectors = make_vector_df(spark, matrix)
    corpus = ([f"{n:06d}" for n in range(1500)], matrix)
    covers = list(_iter_ball_assignments(pack_vectors(vectors), 10, 0.96))
    assert len(covers) > 1 and all(len(cover.first()["balls"]) > 10 for cover in covers)
    hits = rows(find_nearest_neighbours(vectors, 10))
    assert check_hits_and_get_recall(hits, corpus, corpus, "id", "neighbour_id") >= 0.9


def test_pivots_exceeding_broadcast_limit_give_the_same_neighbours(spark, monkeypatch):
    vectors = make_vector_df(spark, make_clustered_vectors(1200, 1, 100))
    expected = collect_tuples(find_nearest_neighbours(vectors, 10))
    monkeypatch.setattr("sitevec.operators.neighbours.BLOCK_PIVOTS", 200)
    monkeypatch.setattr("sitevec.operators.neighbours.MAX_BROADCAST_KEYS", 200)
    assert collect_tuples(find_nearest_neighbours(vectors, 10)) == expected


def test_fraction_of_pairs_compared_decreases_as_store_grows(spark):
    def fraction_compared(n):
        vectors = pack_vectors(
            make_vector_df(spark, make_clustered_vectors(n, 1, n // 12))
        )
        [cover] = _iter_ball_assignments(vectors, 10, 0.96)
        balls_df = cover.select(F.explode("balls").alias("ball"))
        return (
            sum(size**2 for _, size in balls_df.groupBy("ball").count().collect())
            / n**2
        )

    assert fraction_compared(16_000) < min(0.1, fraction_compared(1000) / 3)


@pytest.mark.parametrize(
    "noise, max_share", [(0.8, 0.2), (100, 1)], ids=["clusters", "shapeless"]
)
def test_search_breadth_adapts_to_data_distribution(spark, out, noise, max_share):
    matrix = make_clustered_vectors(2500, 1, 30, noise)
    query_vectors = make_clustered_vectors(50, 2, 30, noise)
    index = VectorIndex(spark, out.path("index")).build(
        make_vector_df(spark, matrix), "vector"
    )
    queries_df = make_vector_df(spark, query_vectors).selectExpr(
        "int(id) AS query_id", "vector", "10 AS k"
    )
    ground_truth = (list(range(50)), query_vectors), (
        [f"{n:06d}" for n in range(2500)],
        matrix,
    )
    assert (
        check_hits_and_get_recall(
            rows(index.search(queries_df)), *ground_truth, "query_id", "id"
        )
        >= 0.9
    )
    layout = index.layout()
    rows_scanned = layout.cells_to_search(query_vectors, np.full(50, 10)) @ layout.sizes
    assert rows_scanned.mean() / len(matrix) <= max_share


def test_fraction_of_index_scanned_decreases_as_index_grows(spark, out):
    def fraction_scanned(n):
        # Keep 12 top-level clusters at every size, while the number of subclusters grows with n.
        def make_company_vectors(count, seed):
            return make_clustered_vectors(count, seed, 12, 0) + make_clustered_vectors(
                count, seed, n // 20, 1
            )

        index = VectorIndex(spark, out.path(str(n)))
        layout = index.build(
            make_vector_df(spark, make_company_vectors(n, 1)), "vector"
        ).layout()
        probed_cells = layout.cells_to_search(
            normalise_rows(make_company_vectors(50, 2)), np.full(50, 10)
        )
        return (probed_cells @ layout.sizes).mean() / n

    assert fraction_scanned(19_200) < fraction_scanned(1200) / 2


def test_out_of_distribution_queries_and_upserts_maintain_recall(spark, out):
    initial = make_clustered_vectors(1600, 1, 80, 0.3)
    drifted = make_clustered_vectors(400, 2, noise=100)
    index = VectorIndex(spark, out.path("index")).build(
        make_vector_df(spark, initial), "vector"
    )
    query_vectors = make_clustered_vectors(50, 3, noise=100)
    queries_df = make_vector_df(spark, query_vectors).selectExpr(
        "int(id) AS query_id", "vector", "10 AS k"
    )
    for matrix in (initial, np.concatenate([initial, drifted])):
        index.upsert(make_vector_df(spark, matrix), "vector")
        ground_truth = (list(range(50)), query_vectors), (
            [f"{n:06d}" for n in range(len(matrix))],
            matrix,
        )
        assert (
            check_hits_and_get_recall(
                rows(index.search(queries_df)), *ground_truth, "query_id", "id"
            )
            >= 0.9
        )
    assert len(drifted) <= index.layout().sizes[-1] < len(drifted) + len(initial) / 10


def test_upsert_updates_and_deletes_entries_idempotently(spark, out):
    matrix = make_clustered_vectors(40)
    index = VectorIndex(spark, out.path("index")).build(
        make_vector_df(spark, matrix), "vector"
    )
    changes_df = make_vector_df(spark, [matrix[5], np.zeros(256), matrix[0][:9]])
    entries = collect_tuples(index.upsert(changes_df, "vector").entries.read())
    assert collect_tuples(index.upsert(changes_df, "vector").entries.read()) == entries
    cell_sizes = index.layout().sizes
    assert np.array_equal(
        cell_sizes, np.bincount([row[1] for row in entries], minlength=len(cell_sizes))
    )

    query_df = make_vector_df(spark, matrix[5:6], "query_id").withColumn(
        "k", F.lit(100)
    )
    hits = collect_tuples(index.search(query_df), "rank", "id", "score")
    assert hits[:2] == [(1, "000000", 1.0), (2, "000005", 1.0)]
    assert sorted(int(key) for _, key, _ in hits) == [0, *range(3, 40)]


@pytest.mark.parametrize("top_cells, depth", [(24, 1), (1, 2)])
def test_cells_split_recursively_beyond_broadcast_limit(
    spark, out, monkeypatch, top_cells, depth
):
    monkeypatch.setattr(cells, "MAX_CELLS", top_cells)
    matrix = np.concatenate(
        [
            make_clustered_vectors(6000, 1, 300),
            np.tile(make_clustered_vectors(1), (3000, 1)),
        ]
    )
    index = VectorIndex(spark, out.path("index")).build(
        make_vector_df(spark, matrix), "vector"
    )
    sizes = [size for _, size in index.entries.read().groupBy("cell").count().collect()]
    assert sum(sizes) == len(matrix) and len(sizes) > 300 and np.median(sizes) <= 24
    assert index.layout().depth == depth and index.layout().breadth < 16

    query_vectors = make_clustered_vectors(50, 2, 300)
    queries_df = make_vector_df(spark, query_vectors).selectExpr(
        "int(id) AS query_id", "vector", "10 AS k"
    )
    ground_truth = (list(range(50)), query_vectors), (
        [f"{n:06d}" for n in range(len(matrix))],
        matrix,
    )
    assert (
        check_hits_and_get_recall(
            rows(index.search(queries_df)), *ground_truth, "query_id", "id"
        )
        >= 0.9
    )


def test_split_cells_support_upserts_and_large_k(spark, out, monkeypatch):
    monkeypatch.setattr(cells, "MAX_CELLS", 12)
    initial = make_clustered_vectors(1600, 1, 80, 0.3)
    query_vectors = make_clustered_vectors(50, 3, noise=100)
    matrix = np.concatenate([initial[::-1], make_clustered_vectors(400, 2, noise=100)])
    index = VectorIndex(spark, out.path("index")).build(
        make_vector_df(spark, initial), "vector"
    )
    index.upsert(make_vector_df(spark, matrix), "vector")
    assert index.layout().sizes.sum() == len(matrix)
    large_k_query_df = make_vector_df(spark, initial[:1], "query_id").withColumn(
        "k", F.lit(1900)
    )
    assert index.search(large_k_query_df).select("id").distinct().count() == 1900

    monkeypatch.setattr(tiles, "MAX_BROADCAST_QUERIES", 10)
    monkeypatch.setattr(tiles, "MAX_SHARDS", 5)
    queries_df = make_vector_df(spark, query_vectors).selectExpr(
        "int(id) AS query_id", "vector", "10 AS k"
    )
    ground_truth = (list(range(50)), query_vectors), (
        [f"{n:06d}" for n in range(len(matrix))],
        matrix,
    )
    assert (
        check_hits_and_get_recall(
            rows(index.search(queries_df)), *ground_truth, "query_id", "id"
        )
        >= 0.9
    )


def test_mirror_site_pairs(spark, data):
    ids, matrix = stored(data)
    names = dict(
        data.duck.sql("SELECT id, metadata.company_name FROM stored_vectors").fetchall()
    )
    expected = [
        {
            "id_a": ids[a],
            "id_b": ids[b],
            "score": round(float(matrix[a] @ matrix[b]), 6),
        }
        | {"same_name": names[ids[a]] is not None and names[ids[a]] == names[ids[b]]}
        for a, b in brute_force_similar_pairs(matrix)
    ]
    assert_rows_equal(neighbours.mirror_site_pairs(spark, data.dir), expected)


def test_finds_all_near_duplicate_pairs_in_large_dataset(spark):
    originals = make_clustered_vectors(17_000, 1, 200)
    near_duplicates = originals[:3000] + 0.31 * make_clustered_vectors(
        3000, 2, noise=100
    )
    matrix = np.concatenate(
        [
            originals,
            near_duplicates / np.linalg.norm(near_duplicates, axis=1, keepdims=True),
        ]
    )
    expected = {
        (start + a, b)
        for start in range(0, len(matrix), 1000)
        for a, b in np.argwhere(
            matrix[start : start + 1000] @ matrix.T >= 0.9499995
        ).tolist()
        if start + a < b
    }
    pairs_df = mirrors.find_near_duplicate_pairs(make_vector_df(spark, matrix))
    actual = set(collect_tuples(pairs_df.selectExpr("int(a.id) a", "int(b.id) b")))
    assert actual == expected and len(expected) > 2915


@pytest.fixture
def across_a_border(monkeypatch):
    """Return vectors that start with a near-duplicate pair spanning a cell boundary, then a dense cluster."""
    background = make_clustered_vectors(9000, 2, noise=100)
    axes = np.eye(background.shape[1])
    monkeypatch.setattr(cells, "learn_centres", lambda *_: axes[:2])
    dense_cluster = normalise_rows(
        axes[0] + 0.05 * make_clustered_vectors(400, 1, noise=100)
    )
    # Each vector of the pair lies almost half the distance threshold from the boundary between the two cells.
    midpoint, normal = normalise_rows(np.array([axes[0] + axes[1], axes[0] - axes[1]]))
    boundary_pair = normalise_rows(
        np.array([midpoint + 0.1554 * normal, midpoint - 0.1554 * normal])
    )
    return np.concatenate([boundary_pair, dense_cluster, background])


def test_finds_pair_across_cell_boundary_near_dense_cluster(spark, across_a_border):
    matrix = across_a_border
    vectors = make_vector_df(spark, matrix)
    expected = brute_force_similar_pairs(matrix)
    pairs = collect_tuples(
        mirrors.find_near_duplicate_pairs(vectors).selectExpr(
            "int(a.id) a", "int(b.id) b"
        )
    )
    assert (
        len(pairs) == len(expected)
        and pairs[0] == (0, 1)
        and np.array_equal(pairs, expected)
    )
    groups = collect_tuples(
        mirrors.find_near_duplicate_groups(vectors), "id", "group_id"
    )
    assert [int(group) for _, group in groups] == brute_force_components(
        matrix
    ).tolist()


@pytest.fixture
def crowded_store(across_a_border, tmp_path):
    vectors = [
        {"id": f"{n:06d}", "embedding": v}
        for n, v in enumerate(across_a_border.tolist())
    ]
    request = {"request_id": 1, "query_vector": vectors[0]["embedding"]}
    return write_tables(tmp_path, stored_vectors=vectors, search_requests=[request]).dir


def test_site_pairs_are_exact_by_default_near_dense_cluster(
    spark, across_a_border, crowded_store
):
    pairs_df = neighbours.mirror_site_pairs(spark, crowded_store)
    actual = collect_tuples(pairs_df.selectExpr("int(id_a) a", "int(id_b) b"))
    assert np.array_equal(actual, brute_force_similar_pairs(across_a_border))


def test_site_groups_are_exact_by_default_near_dense_cluster(
    spark, across_a_border, crowded_store
):
    groups = collect_tuples(
        neighbours.company_site_groups(spark, crowded_store), "id", "group_id"
    )
    assert np.array_equal(
        [int(group) for _, group in groups], brute_force_components(across_a_border)
    )


def test_distinct_search_deduplicates_by_default_near_dense_cluster(
    spark, crowded_store
):
    hits_df = neighbours.search_distinct_companies(spark, crowded_store)
    assert collect_tuples(hits_df.filter("id < '000002'"), "id", "n_sites") == [
        ("000000", 2)
    ]


def test_exact_duplicate_pairs_are_spread_across_partitions(spark):
    pairs_df = mirrors.find_near_duplicate_pairs(
        make_vector_df(spark, np.tile(make_clustered_vectors(1), (1000, 1)))
    )
    partition_counts_df = (
        pairs_df.withColumn("task", F.spark_partition_id()).groupBy("task").count()
    )
    counts = [count for _, count in partition_counts_df.collect()]
    assert sum(counts) == 1000 * 999 / 2 and max(counts) < sum(counts) / 3


def test_company_site_groups(spark, data):
    ids, matrix = stored(data)
    group_by_id = {
        row["id"]: row["id"] for row in data.sql("SELECT id FROM stored_vectors")
    }
    group_by_id |= {
        key: ids[root] for key, root in zip(ids, brute_force_components(matrix))
    }
    group_ids = list(group_by_id.values())
    expected = [
        dict(id=key, group_id=g, n_sites=group_ids.count(g))
        for key, g in group_by_id.items()
    ]
    assert_rows_equal(neighbours.company_site_groups(spark, data.dir), expected)


def test_distinct_search_returns_each_company_once(spark, data):
    (ids, matrix), expected = stored(data), []
    roots, sizes = np.unique(brute_force_components(matrix), return_counts=True)
    group_sizes = {ids[root]: int(n) for root, n in zip(roots, sizes)}
    names = dict(
        data.duck.sql("SELECT id, metadata.company_name FROM stored_vectors").fetchall()
    )
    top_k = dict(
        data.duck.sql("SELECT request_id, top_k FROM search_requests").fetchall()
    )
    for request_id, query in zip(*requests(data)):
        k = 10 if top_k[request_id] is None else top_k[request_id]
        expected += [
            dict(
                request_id=request_id,
                rank=rank,
                id=key,
                company_name=names[key],
                score=score,
            )
            | {"n_sites": group_sizes[key]}
            for rank, (key, score) in enumerate(
                best(group_sizes, matrix[roots] @ query, k), 1
            )
        ]
    assert_rows_equal(neighbours.search_distinct_companies(spark, data.dir), expected)


def test_long_chains_and_dense_clusters_across_cells_and_tiles(spark, monkeypatch):
    monkeypatch.setattr(tiles, "TILE_ROWS", 100)
    rng = np.random.default_rng(3)
    chain = [make_clustered_vectors(1, seed=5, noise=100)[0]]
    for step in make_clustered_vectors(300, seed=6, noise=100):
        next_vector = chain[-1] + 0.3 * step
        chain.append(next_vector / np.linalg.norm(next_vector))
    dense_clusters = [
        make_clustered_vectors(150, 7, 1, noise) for noise in (0, 0.05, 0.22)
    ]
    matrix = rng.permutation(
        np.concatenate([chain, *dense_clusters, make_clustered_vectors(300, seed=8)])
    )

    vectors = make_vector_df(spark, matrix)
    groups = collect_tuples(
        mirrors.find_near_duplicate_groups(vectors), "id", "group_id"
    )
    assert [int(group) for _, group in groups] == brute_force_components(
        matrix
    ).tolist()
    pairs = collect_tuples(
        mirrors.find_near_duplicate_pairs(vectors).selectExpr(
            "int(a.id) a", "int(b.id) b"
        )
    )
    assert np.array_equal(pairs, brute_force_similar_pairs(matrix))


@pytest.fixture(params=["1", "10000"], ids=["in_passes", "in_one_task"])
def links_per_batch(request, spark):
    with preferring(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": request.param}
    ):
        yield


def test_connected_components_of_long_shuffled_chain(spark, links_per_batch):
    rng = np.random.default_rng(0)
    nodes = rng.permutation(500)
    edges = rng.permutation(np.column_stack([nodes[:-1], nodes[1:]]))
    components_df = connected_components(
        spark.createDataFrame(edges.tolist(), ["a", "b"]), "a", "b"
    )
    assert collect_tuples(components_df) == [(node, 0) for node in range(1, 500)]


def test_connected_components_with_high_degree_node(spark, links_per_batch):
    star_df = spark.range(3000).selectExpr("id + 10 AS a", "1500L AS b")
    edges_df = star_df.union(
        spark.createDataFrame([(3, 2), (2, 3), (1, 3), (5, 5)], star_df.schema)
    )
    expected = [(2, 1), (3, 1), *((node, 10) for node in range(11, 3010))]
    assert collect_tuples(connected_components(edges_df, "a", "b")) == expected
