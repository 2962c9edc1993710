"""Tests for the pairwise quality ranker and its score threshold."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from sitevec.llm import jobs, quality
from sitevec.llm.quality import N_FEATURES, Ranker
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    kept_clashes,
    generate_text,
    read,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import rows, collect_tuples

LABELS_SCHEMA = "doc_id bigint, quality int"

# Every fourth text is deliberately corrupted.
TEXTS = [
    generate_text(60 + n, n) if n % 4 else generate_text(60 + n, n).replace(" ", "$$$ ")
    for n in range(80)
]


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_held_out_accuracy_on_sample(spark, sample):
    scored_by_id = {
        row["doc_id"]: row for row in rows(jobs.score_quality(spark, sample.dir))
    }
    assert len(scored_by_id) == len(read(sample.dir, "documents"))
    for doc_id, row in scored_by_id.items():
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        assert row["held_out"] == held_out(doc_id)
    held_out_labels = [
        label for label in read(sample.dir, "labels") if held_out(label["doc_id"])
    ]
    for true_class in (0, 1):
        predicted = [
            scored_by_id[label["doc_id"]]["predicted"]
            for label in held_out_labels
            if label["quality"] == true_class
        ]
        assert np.mean(np.array(predicted) == true_class) >= 0.9


def test_scores_edge_cases_and_ignores_held_out_labels(spark, tmp_path_factory):
    edge_cases = [
        (80, None),
        (81, ""),
        (82, generate_text(150_000, 1)),
        (None, TEXTS[1]),
        (1, TEXTS[1]),
    ]

    def compute_scores(flip):
        labels = [(n, int((n % 4 > 0) != (flip and held_out(n)))) for n in range(80)]
        data_dir = write_corpus(
            spark,
            tmp_path_factory.mktemp("corpus"),
            documents=(DOCUMENTS_SCHEMA, [*enumerate(TEXTS), *edge_cases]),
            labels=(
                LABELS_SCHEMA,
                [*labels, labels[1], (2, None), (None, 0), (999, 0)],
            ),
        )
        return collect_tuples(jobs.score_quality(spark, data_dir), "doc_id", "score")

    scores = compute_scores(flip=False)
    assert scores == compute_scores(flip=True) and len(scores) == 85
    by_id = dict(scores)
    assert all(0 <= score <= 1 for score in by_id.values())
    assert (
        by_id[80] == by_id[81]
        and by_id[None] == by_id[1]
        and by_id[82] > 0.3 > by_id[4]
    )


def compute_repetition_ratios(spark, texts):
    """Return each text's fractions of repeated words, repeated lines and bytes saved by compression."""
    features_df = quality.with_features(
        table(spark, DOCUMENTS_SCHEMA, enumerate(texts))
    )
    return [
        row["features"][-3:] for row in rows(features_df.drop("text").orderBy("doc_id"))
    ]


@pytest.mark.parametrize("n_lines", [1000, 40_000])
def test_detects_repetition_at_any_distance(spark, n_lines):
    # Use lines of random hex digits so that nothing repeats within the block.
    rng = np.random.default_rng(0)
    block = "".join(rng.bytes(48).hex(" ", 8) + "\r\n" for _ in range(n_lines))
    unique, repeated, single_line, blank = compute_repetition_ratios(
        spark, [block, 4 * block, 4 * block.replace("\r\n", " "), " " * len(block)]
    )
    assert unique[:2] == [0, 0] and repeated[:2] == [0.75, 0.75]
    assert single_line[:2] == [0.75, 0] and blank[:2] == [0, 0]
    assert 1 - repeated[2] == pytest.approx((1 - unique[2]) / 4, rel=0.1)


def test_fit_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights, (left, right) = rng.normal(0, 0.5, N_FEATURES), rng.normal(
        size=(2, 20_000, N_FEATURES)
    )
    left_wins = rng.random((20_000, 1)) < 1 / (
        1 + np.exp((right - left) @ true_weights[:, None])
    )
    ranker = Ranker.fit(
        np.where(left_wins, left, right), np.where(left_wins, right, left)
    )
    assert np.allclose(ranker.weights, true_weights, atol=0.1)


def test_filters_with_explicit_preference_pairs_and_quantile(spark):
    pairs_df = table(spark, "one string, other string", zip(TEXTS[1::4], TEXTS[::4]))
    pairs_df = quality.with_features(
        quality.with_features(pairs_df, "one", "better"), "other", "worse"
    )
    ranker = Ranker.from_pairs(pairs_df)
    docs_df = with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, enumerate(TEXTS)))
    features_df = quality.with_features(docs_df)
    filtered_rows = rows(
        quality.filter_by_quality(
            docs_df, ranker, quality.quantile_threshold(features_df, ranker, 0.25)
        )
    )
    assert sorted(row["doc_id"] for row in filtered_rows) == [
        n for n in range(80) if n % 4
    ]
    assert list(filtered_rows[0]) == docs_df.columns and all(
        map(kept_clashes, filtered_rows)
    )
    for quantile, expected_count in [(0, 80), (1, 0)]:
        threshold = quality.quantile_threshold(features_df, ranker, quantile)
        assert (
            quality.filter_by_quality(docs_df, ranker, threshold).count()
            == expected_count
        )


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, 0)]])
def test_keeps_all_documents_without_preference_pairs(spark, labels):
    docs_df = table(spark, DOCUMENTS_SCHEMA, enumerate(TEXTS[:5]))
    _, ranker, threshold = jobs.train_quality_ranker(
        docs_df, table(spark, LABELS_SCHEMA, labels)
    )
    assert quality.filter_by_quality(docs_df, ranker, threshold).count() == 5
    assert (
        quality.filter_by_quality(
            docs_df.filter(F.lit(False)), ranker, threshold
        ).count()
        == 0
    )
