"""A quality filter trained on pairwise preferences (Bradley and Terry, Biometrika 1952).

A document's raw score (its Bradley-Terry strength) is a weighted sum of its features. The
probability that one document is preferred to another is the logistic function of their score
difference. Pairs give no absolute cutoff, so the threshold is a quantile of the corpus's scores.

Features depend only on the text and cover all of it. Null text is treated as empty, and both are
scored. Identical texts get identical scores, and ties at the threshold are all kept or all dropped.
"""

import math
import re
import string
from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from sitevec.llm.texts import (
    LINE_END,
    WHITESPACE,
    TEXT_CHUNK_BYTES,
    iter_text_chunks,
    iter_utf8_values,
)
from sitevec.operators.batches import to_lists, to_matrix, with_batch_column
from sitevec.operators.keyed import sample_by_hash

# Non-ASCII bytes count as lowercase letters, and any byte not listed counts as a symbol.
BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t\r\v\f",
    b"\n",
    b".",
    b",;:",
    b"!?",
    b"'\"()-",
)

# Each knot adds a hinge feature: how far the word count falls below it, on a log scale.
WORD_COUNT_KNOTS = (2, 8, 16, 32, 64, 256, 4096)

N_FEATURES = len(BYTE_CLASSES) + len(WORD_COUNT_KNOTS) + 5

# Training pairs sampled per minority-class example when learning from labels.
PAIRS_PER_EXAMPLE = 16

# Bin width and range of the raw score histogram. Scores beyond the limit are clamped to it.
RAW_SCORE_STEP = 1 / 64
RAW_SCORE_LIMIT = 512

# Quality score of a document exactly at the threshold.
MIN_QUALITY_SCORE = 0.3


def with_features(
    docs: DataFrame, text_col: str = "text", output_col: str = "features"
) -> DataFrame:
    """Add a column of character class, length and repetition features, computed on the full text.

    Repeated words and lines are detected at any distance. The compression window also spans the
    full text, up to the 2 GiB string limit, though at long range it only looks for long matches.
    """
    return with_batch_column(
        docs,
        output_col,
        "array<double>",
        lambda t: to_lists(_extract_features(t)),
        text_col,
    )


def _extract_features(texts: pa.Array) -> np.ndarray:
    # Level 1 alone misses distant repeats. The window shrinks to fit each text.
    long_range_params = zstandard.ZstdCompressionParameters(
        compression_level=1, window_log=zstandard.WINDOWLOG_MAX, enable_ldm=True
    )
    compress_short = zstandard.ZstdCompressor(level=1).compress
    compress_long = zstandard.ZstdCompressor(
        compression_params=long_range_params
    ).compress
    byte_counts = np.zeros((len(texts), 256))
    stats = np.zeros((len(texts), 5))
    for row, text in enumerate(iter_utf8_values(texts)):
        for chunk in iter_text_chunks(text):
            byte_counts[row] += np.bincount(
                np.frombuffer(chunk, np.uint8), minlength=256
            )
        compress = compress_short if len(text) <= TEXT_CHUNK_BYTES else compress_long
        stats[row] = (
            *_count_total_and_distinct(text, bytes.split, WHITESPACE),
            *_count_total_and_distinct(text, bytes.splitlines, LINE_END),
            len(compress(text)),
        )
    size, (n_words, distinct_words, n_lines, distinct_lines, compressed_size) = (
        byte_counts.sum(1),
        stats.T,
    )
    class_counts = [
        byte_counts[:, list(byte_class)].sum(axis=1) for byte_class in BYTE_CLASSES
    ]
    return np.column_stack(
        [
            *(
                np.sqrt(count / np.maximum(size, 1))
                for count in [*class_counts, size - sum(class_counts)]
            ),
            *(np.log(np.maximum(knot / (n_words + 1), 1)) for knot in WORD_COUNT_KNOTS),
            np.log1p(size / np.maximum(n_words, 1)),
            (n_words - distinct_words) / np.maximum(n_words, 1),
            (n_lines - distinct_lines) / np.maximum(n_lines, 1),
            np.maximum(size - compressed_size, 0) / np.maximum(size, 1),
        ]
    )


def _count_total_and_distinct(
    text: bytes, split: Callable[[bytes], list[bytes]], boundary: re.Pattern[bytes]
) -> tuple[int, int]:
    """Split the text and return the total and distinct token counts.

    Long texts are processed chunk by chunk, keeping only a 64-bit hash of each token.
    """
    if len(text) <= TEXT_CHUNK_BYTES:
        return len(tokens := split(text)), len(set(tokens))
    count, hashes = 0, []
    for tokens in map(split, iter_text_chunks(text, boundary)):
        count += len(tokens)
        hashes.append(np.fromiter(map(xxh3_64_intdigest, set(tokens)), np.uint64))
    (all_hashes := np.concatenate(hashes)).sort()
    return count, (
        1 + np.count_nonzero(all_hashes[1:] != all_hashes[:-1]) if count else 0
    )


@dataclass(frozen=True)
class Ranker:
    """A linear model mapping features to a raw score. With no training pairs, all weights are 0."""

    weights: tuple[float, ...]

    @classmethod
    def from_pairs(cls, pairs: DataFrame, max_pairs: int = 200_000) -> Self:
        """Train on a sample of at most ``max_pairs`` rows of ``better, worse`` feature vectors."""
        valid_df = pairs.select("better", "worse").dropna()
        sample_key = F.xxhash64("better", "worse", F.monotonically_increasing_id())
        sample = sample_by_hash(
            valid_df.withColumn("lot", sample_key), max_pairs, F.col("lot")
        ).toArrow()
        return cls.fit(
            _to_feature_matrix(sample["better"]), _to_feature_matrix(sample["worse"])
        )

    @classmethod
    def from_labels(
        cls, docs: DataFrame, max_examples: int = 20_000, seed: int = 0
    ) -> Self:
        """Train on rows of ``features, label``, where label 1 is preferred to label 0.

        Random pairs are drawn from a sample of at most ``max_examples`` distinct rows per label.
        """

        def sample_examples(label: int) -> np.ndarray:
            class_df = docs.filter(F.col("label") == label).select("features")
            sample_df = sample_by_hash(
                class_df.distinct(),
                max_examples,
                F.xxhash64("features"),
                class_df.count(),
            )
            return _to_feature_matrix(sample_df.toArrow()["features"])

        positives = sample_examples(1)
        negatives = sample_examples(0)
        rng = np.random.default_rng(seed)
        n_pairs = PAIRS_PER_EXAMPLE * min(len(positives), len(negatives))
        return cls.fit(rng.choice(positives, n_pairs), rng.choice(negatives, n_pairs))

    @classmethod
    def fit(
        cls, better: np.ndarray, worse: np.ndarray, l2_penalty: float = 1e-4
    ) -> Self:
        """Minimise the regularised logistic loss on ``better - worse`` with damped Newton steps."""
        weights = np.zeros(N_FEATURES)
        if not len(better):
            return cls(tuple(weights.tolist()))
        std = np.maximum(np.concatenate([better, worse]).std(axis=0), 0.01)
        scaled_diffs = (better - worse) / std

        def loss(w: np.ndarray) -> float:
            return np.logaddexp(0, -(scaled_diffs @ w)).mean() + l2_penalty / 2 * w @ w

        while True:
            error_prob = np.exp(-np.logaddexp(0, scaled_diffs @ weights))
            neg_gradient = (
                scaled_diffs.T @ error_prob / len(scaled_diffs) - l2_penalty * weights
            )
            hessian = (
                (scaled_diffs.T * (error_prob * (1 - error_prob)))
                @ scaled_diffs
                / len(scaled_diffs)
            )
            step = np.linalg.solve(
                hessian + l2_penalty * np.eye(N_FEATURES), neg_gradient
            )
            if step @ neg_gradient < 1e-10:
                return cls(tuple((weights / std).tolist()))
            while loss(weights + step) > loss(weights):
                step /= 2
            weights += step

    def strength(self, features: Column) -> Column:
        """Return the raw score: the log-odds of being preferred, up to a shared constant."""
        return sum(features[i] * weight for i, weight in enumerate(self.weights))


def _to_feature_matrix(features: pa.ChunkedArray) -> np.ndarray:
    return to_matrix(features) if len(features) else np.empty((0, N_FEATURES))


def quantile_threshold(
    docs: DataFrame, ranker: Ranker, reject_fraction: float | None = None
) -> float:
    """Return the raw score threshold that rejects ``reject_fraction`` of rows, as ties allow.

    Rows are scored on ``features``. If no fraction is given, it is estimated from a nullable
    ``label`` column by interpolating the negative rate between the nearest labelled scores. In that
    case nothing is rejected unless both labels occur. Only a bounded-size histogram is collected to
    the driver.
    """
    raw_score = ranker.strength(F.col("features"))
    clamped = F.least(
        F.greatest(raw_score, F.lit(-RAW_SCORE_LIMIT)), F.lit(RAW_SCORE_LIMIT)
    )
    label = F.col("label") if reject_fraction is None else F.lit(None)
    histogram_df = docs.groupBy(F.floor(clamped / RAW_SCORE_STEP)).agg(
        F.count("*"), F.count_if(label == 0), F.count_if(label.isin(0, 1))
    )
    bins, counts, n_negative, n_labelled = np.array(
        sorted(histogram_df.collect()) or [(0, 0, 0, 0)]
    ).T
    if reject_fraction is not None:
        n_rejected = reject_fraction * counts.sum()
    elif 0 < n_negative.sum() < n_labelled.sum():
        has_labels = n_labelled > 0
        n_rejected = counts @ np.interp(
            bins, bins[has_labels], n_negative[has_labels] / n_labelled[has_labels]
        )
    else:
        n_rejected = 0
    cutoffs = np.concatenate(
        [[bins[0] - 1], (bins[:-1] + 1 + bins[1:]) / 2, [bins[-1] + 2]]
    )
    cumulative_counts = np.concatenate([[0], counts.cumsum()])
    return float(
        cutoffs[np.abs(cumulative_counts - n_rejected).argmin()] * RAW_SCORE_STEP
    )


def quality_score(features: Column, ranker: Ranker, threshold: float) -> Column:
    """Map the raw score monotonically to 0..1, giving ``MIN_QUALITY_SCORE`` at the threshold."""
    log_odds = (
        ranker.strength(features)
        - threshold
        + math.log(MIN_QUALITY_SCORE / (1 - MIN_QUALITY_SCORE))
    )
    return 1 / (1 + F.exp(-log_odds))


def filter_by_quality(
    docs: DataFrame, ranker: Ranker, threshold: float, text_col: str = "text"
) -> DataFrame:
    """Return the documents that meet the threshold, unchanged and without a shuffle."""
    temp_col = "_" * max(map(len, docs.columns)) + "features"
    meets_threshold = (
        quality_score(F.col(temp_col), ranker, threshold) >= MIN_QUALITY_SCORE
    )
    return (
        with_features(docs, text_col, temp_col).filter(meets_threshold).drop(temp_col)
    )
