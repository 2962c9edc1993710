"""Tests for the grouped prefix-filter Jaccard join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from sitevec.llm import jaccard, jobs, jobs_sql
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    kept_clashes,
    generate_text,
    sql,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, rows, collect_tuples


def brute_force_components(records, shingle_size, threshold):
    shingle_sets = []
    for _, text in records:
        tokens = (text or "").encode().lower().split()
        starts = range(max(len(tokens) - shingle_size, 0) + 1) if tokens else []
        shingle_sets.append(
            {tuple(tokens[start : start + shingle_size]) for start in starts}
        )
    components = [{n} for n in range(len(records))]
    link_counts = [0] * len(records)
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and overlap >= Fraction(str(threshold)) * (
            len(left) + len(right) - overlap
        ):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            for member in (
                (merged := components[a] | components[b])
                if b not in components[a]
                else ()
            ):
                components[member] = merged
    component_ids = [
        min({records[n][0] for n in component} - {None}, default=None)
        for component in components
    ]
    result_rows = zip(
        [doc_id for doc_id, _ in records],
        map(len, shingle_sets),
        component_ids,
        link_counts,
    )
    return [
        dict(zip(("doc_id", "n_shingles", "component_id", "n_links"), row))
        for row in result_rows
    ]


def make_near_duplicate_corpus():
    """Build a corpus with edit chains, near and exact duplicates, a shared passage and edge cases."""
    rng, texts = random.Random(0), []
    for seed in range(8):
        words = generate_text(rng.randint(10, 200), seed).split()
        for step in range(12):
            words.insert(rng.randrange(len(words)), f"edit{step}")
            texts.append(" ".join(words))
    base_words = generate_text(120, 99).split()
    for i in range(150):
        position = rng.randrange(len(base_words))
        texts.append(
            " ".join(
                [*base_words[:position], f"own{i % 100}", *base_words[position + 1 :]]
            )
        )
    texts += [f"{generate_text(80, 98)} {generate_text(i, i)}" for i in range(40)]
    texts += [
        f"{generate_text(size, size)} serial{n}"
        for size in (8, 12, 16, 60)
        for n in range(10)
    ]
    texts += [generate_text(16, 16)]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 12))) for _ in range(60)]
    texts += ["the same text again and again"] * 150
    numeric_tokens = [str(i) for i in range(22)]
    texts += [" ".join(numeric_tokens[:length]) for length in (11, 12, 14, 20, 22)]
    texts += [None, None, "", " \n", "ÄB cd", "Äb\tCD", "äb cd", "a b"]
    texts += [generate_text(40_000, 1), generate_text(40_000, 1) + " end"]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (3, texts[3]),
        (None, texts[5]),
        (None, "alone"),
        (4, "twice used"),
    ]


def test_sample_matches_sql(spark, sample):
    expected = sql(sample.dir, "documents", jobs_sql.NEAR_DUPLICATE_LINKS)
    assert_rows_equal(jobs.link_near_duplicates(spark, sample.dir), expected)


@pytest.mark.parametrize(("words", "threshold"), [(3, 0.9), (5, 0.8), (1, 0.5)])
def test_splitting_large_groups_into_blocks_preserves_all_links(
    spark, monkeypatch, words, threshold
):
    monkeypatch.setattr(jaccard, "ROOM_SHINGLES", 30 * jaccard.MEMBER_SHINGLES)
    records = make_near_duplicate_corpus()
    result_df = jaccard.jaccard_join(
        with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, records)),
        words,
        threshold,
    )
    assert_rows_equal(result_df, brute_force_components(records, words, threshold))


def test_copies_with_unique_suffixes_are_compared_as_one_member(spark):
    text_col = F.concat(F.lit(f"{generate_text(60, 0)} number"), "id").alias("text")
    docs_df = spark.range(50_000).select(F.col("id").alias("doc_id"), text_col)
    counts_df = jaccard.jaccard_join(docs_df).groupBy("component_id", "n_links").count()
    assert collect_tuples(counts_df) == [(0, 49_999, 50_000)]


def test_deduplication_skips_pairs_in_already_connected_cluster(spark, monkeypatch):
    # Every edit occurs in many texts, so none of these texts collapse into a single member.
    base_words = generate_text(220, 97).split()
    edits = combinations(range(5, 145, 4), 2)
    cluster = [
        " ".join(
            "edit" if n in positions else word for n, word in enumerate(base_words)
        )
        for positions in edits
    ]
    records = [*enumerate([text for _, text in make_near_duplicate_corpus()] + cluster)]
    original_verify = jaccard._verify
    candidate_counts = []

    def verify_spy(candidates_df, threshold):
        candidate_counts.append(
            candidates_df.filter(F.col("size") == len(base_words) - 4).count()
        )
        return original_verify(candidates_df, threshold)

    monkeypatch.setattr(jaccard, "ROOM_SHINGLES", 15 * jaccard.MEMBER_SHINGLES)
    monkeypatch.setattr(jaccard, "CROWDED_ROOMS", 1)
    monkeypatch.setattr(jaccard, "_verify", verify_spy)
    deduplicated_df = jaccard.drop_near_duplicates(
        table(spark, DOCUMENTS_SCHEMA, records)
    )
    expected_ids = {
        (row["component_id"],) for row in brute_force_components(records, 5, 0.8)
    }
    assert collect_tuples(deduplicated_df, "doc_id") == sorted(expected_ids)
    # Comparing every pair of blocks in the cluster would replicate each member 40 times.
    assert 2 * len(cluster) <= sum(candidate_counts) < 4 * len(cluster)


def test_keeps_one_row_per_component(spark):
    text = generate_text(100, 0)
    other_text = generate_text(100, 1)
    records = [
        (5, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (2, text.upper()),
        (None, text),
    ]
    records += [
        (7, other_text),
        (8, None),
        (9, ""),
        (9, ""),
        (None, "a b"),
        (None, "A b"),
    ]
    docs_df = with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, records))
    deduplicated_df = jaccard.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and all(
        map(kept_clashes, rows(deduplicated_df))
    )
    assert collect_tuples(deduplicated_df, "doc_id") == [
        (None,),
        (2,),
        (7,),
        (8,),
        (9,),
        (9,),
    ]


def test_empty_input_and_invalid_threshold(spark):
    docs_df = table(spark, DOCUMENTS_SCHEMA, [])
    assert jaccard.jaccard_join(docs_df).collect() == []
    with pytest.raises(ValueError, match="threshold"):
        jaccard.jaccard_join(docs_df, threshold=0)
