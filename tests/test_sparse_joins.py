"""Tests for sparse joins, which avoid shuffling unmatched rows."""

import re

import pytest

from sitevec.operators import keyed, search
from sitevec.plans import neighbours
from sitevec.session import preferring
from tests.support import make_clustered_vectors, rows, write_tables


@pytest.mark.parametrize("max_keys", [1, 100])
def test_sparse_join_matches_left_join_with_null_and_duplicate_keys(
    spark, monkeypatch, max_keys
):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_KEYS", max_keys)
    left_df = spark.createDataFrame(
        list(enumerate(["a", "a", "b", None])), "n int, id string"
    )
    right_df = spark.createDataFrame(
        list(enumerate(["a", "a", "c", None])), "m int, id string"
    )
    actual_df = keyed.join_sparse(left_df, right_df, "id")
    expected_df = left_df.join(right_df, "id", "left")
    assert sorted(rows(actual_df), key=str) == sorted(rows(expected_df), key=str)


def test_distinct_search_does_not_shuffle_sites_without_duplicates(
    spark, tmp_path, monkeypatch, capsys
):
    def nearest_spy(queries, candidates):
        captured_candidates.append(candidates)
        return search.nearest(queries, candidates)

    captured_candidates = []
    matrix = make_clustered_vectors(20, noise=100).tolist()
    vectors = [
        {"id": f"{n:02d}", "embedding": v} for n, v in enumerate(matrix + matrix[:1])
    ]
    data = write_tables(tmp_path, stored_vectors=vectors)
    monkeypatch.setattr(neighbours, "nearest", nearest_spy)
    neighbours.search_distinct_companies(spark, data.dir)
    with preferring(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert sorted(row.n_sites for row in captured_candidates[0].collect()) == [
            1
        ] * 19 + [2]
        captured_candidates[0].explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=(\d+)", capsys.readouterr().out
    )
    assert max(map(int, shuffle_row_counts)) == 2
