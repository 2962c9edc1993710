"""Tests that exact search matches brute force under the broadcast and tiled strategies."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sitevec.operators import search, tiles
from sitevec.operators.batches import to_lists
from sitevec.plans import searches
from sitevec.plans.rules_sql import LATEST_COMPANIES, LATEST_PAGES, site
from sitevec.plans.searches_sql import LOOKALIKE_COMPANIES, SIMILAR_COMPANIES_FILTERED
from sitevec.plans.texts_sql import LATEST_TEXTS
from tests.support import (
    assert_rows_equal,
    best,
    make_clustered_vectors,
    group_records,
    collect_tuples,
    unit_vectors,
    make_vector_df,
    word_vector,
)

STORED_VECTORS = np.concatenate(
    [make_clustered_vectors(200), np.tile(make_clustered_vectors(1), (100, 1))]
)
QUERY_VECTORS = np.concatenate(
    [make_clustered_vectors(60, seed=1), -STORED_VECTORS[:1]]
)
STORED_IDS = [f"{n:06d}" for n in range(len(STORED_VECTORS))]


@pytest.fixture
def small_tiles(monkeypatch):
    monkeypatch.setattr(tiles, "MAX_BROADCAST_QUERIES", 3)
    monkeypatch.setattr(tiles, "TILE_ROWS", 25)


@pytest.fixture(params=["broadcast", "tiles", "two_step_merge"])
def strategy(request, monkeypatch):
    if request.param == "tiles":
        request.getfixturevalue("small_tiles")
    if request.param == "two_step_merge":
        monkeypatch.setattr(search, "PARTITIONS_PER_MERGE", 2)


def test_nearest_breaks_ties_by_id(spark, strategy):
    queries_df = make_vector_df(spark, QUERY_VECTORS, "query_id").withColumn(
        "k", F.lit(7)
    )
    hits_df = search.nearest(
        queries_df, make_vector_df(spark, STORED_VECTORS).repartition(5)
    )
    assert collect_tuples(hits_df, "query_id", "rank", "id", "score") == [
        (f"{n:06d}", rank, *hit)
        for n, query in enumerate(QUERY_VECTORS)
        for rank, hit in enumerate(best(STORED_IDS, STORED_VECTORS @ query, 7), 1)
    ]


def test_similarity_join_returns_each_pair_once(spark, strategy):
    hits_df = search.similarity_join(
        make_vector_df(spark, QUERY_VECTORS, "query_id"),
        make_vector_df(spark, STORED_VECTORS),
        0.6,
    )
    expected_pairs = np.argwhere((QUERY_VECTORS @ STORED_VECTORS.T).round(6) >= 0.6)
    assert collect_tuples(hits_df, "query_id", "id") == [
        (f"{q:06d}", STORED_IDS[s]) for q, s in expected_pairs
    ]


def test_tiled_search_supports_filters_and_composite_query_ids(
    spark, awkward, small_tiles
):
    filtered_df = searches.similar_companies_filtered(spark, awkward.dir)
    assert_rows_equal(filtered_df, awkward.sql(SIMILAR_COMPANIES_FILTERED))
    assert_rows_equal(
        searches.lookalike_companies(spark, awkward.dir),
        awkward.sql(LOOKALIKE_COMPANIES),
    )


def test_top_k_kernel_merges_results_across_batches():
    k_values = [1, 3, 40, 1000]
    queries = pa.table(
        {
            "query_id": range(4),
            "k": k_values,
            "vector": to_lists(QUERY_VECTORS[[0] * 4]),
        }
    )
    candidates = pa.table(
        {"id": STORED_IDS[::-1], "vector": to_lists(STORED_VECTORS[::-1])}
    )
    [hits] = search.TopKKernel()(queries, map(pa.table, candidates.to_batches(16)))
    for query_id, k in enumerate(k_values):
        actual = [
            (h["id"], h["score"]) for h in hits.to_pylist() if h["query_id"] == query_id
        ]
        assert actual == best(STORED_IDS, STORED_VECTORS @ QUERY_VECTORS[0], k)


def test_search_by_text(spark, data):
    def embed_records(records, key_col, text_col):
        return unit_vectors(
            [row | {"v": word_vector(row[text_col])} for row in records], key_col, "v"
        )

    corpus = {row["company_website"]: row for row in data.sql(LATEST_TEXTS)}
    requests = {row["request_id"]: row for row in data.sql("FROM search_requests")}
    websites, vectors = embed_records(
        corpus.values(), "company_website", "scraped_text"
    )
    expected = []
    for request_id, query in zip(
        *embed_records(requests.values(), "request_id", "query_text")
    ):
        top_k = requests[request_id]["top_k"]
        hits = best(websites, vectors @ query, 10 if top_k is None else top_k)
        expected += [
            {"request_id": request_id, "rank": rank, "company_website": website}
            | {"company_name": corpus[website]["company_name"], "score": score}
            for rank, (website, score) in enumerate(hits, 1)
        ]
    assert_rows_equal(searches.search_by_text(spark, data.dir), expected)


def test_ingest_and_find_peers(spark, data):
    indexed_rows = data.sql(f"""
        SELECT id, company_name, employee_size, page_text
        FROM {LATEST_COMPANIES} JOIN {LATEST_PAGES} ON url = company_website
        WHERE length(page_text) >= 100""")
    example_sites = data.sql(
        f"""
        SELECT DISTINCT sha256({site("url")}) AS id
        FROM (SELECT unnest(example_websites) AS url FROM search_requests) WHERE url IS NOT NULL"""
    )
    names_by_id = {row["id"]: row["company_name"] for row in indexed_rows}
    expected = []
    for size_group in group_records(indexed_rows, "employee_size").values():
        embedded_rows = [
            row | {"vector": word_vector(row["page_text"])} for row in size_group
        ]
        ids, vectors = unit_vectors(embedded_rows, "id", "vector")
        for query_id in set(ids) & {row["id"] for row in example_sites}:
            ranked = best(ids, vectors @ vectors[ids.index(query_id)], len(ids))
            peers = [hit for hit in ranked if hit[0] != query_id][:5]
            expected += [
                dict(
                    query_id=query_id,
                    rank=rank,
                    id=peer_id,
                    company_name=names_by_id[peer_id],
                    score=score,
                )
                for rank, (peer_id, score) in enumerate(peers, 1)
            ]
    assert expected
    assert_rows_equal(searches.ingest_and_find_peers(spark, data.dir), expected)
