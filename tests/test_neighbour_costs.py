"""Tests for the shuffle volume of the k-nearest-neighbour self-join."""

from sitevec.operators import neighbours
from tests.support import make_clustered_vectors, collect_tuples, make_vector_df


def test_vectors_are_replicated_to_fewer_tasks_than_assigned_balls(spark, monkeypatch):
    row_counts = []
    original_joiner = neighbours.joiner

    def counting_joiner(*args):
        return lambda df, key: row_counts.append(df.count()) or original_joiner(*args)(
            df, key
        )

    monkeypatch.setattr(neighbours, "joiner", counting_joiner)
    assert (
        neighbours.find_nearest_neighbours(
            make_vector_df(spark, make_clustered_vectors(1500)), 10
        ).count()
        == 15_000
    )
    assert 1500 <= sum(row_counts) < 6 * 1500


def test_oversized_shards_give_the_same_neighbours(spark, monkeypatch):
    vectors = make_vector_df(spark, make_clustered_vectors(600))
    expected = collect_tuples(neighbours.find_nearest_neighbours(vectors, 10))
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 40)
    assert collect_tuples(neighbours.find_nearest_neighbours(vectors, 10)) == expected
