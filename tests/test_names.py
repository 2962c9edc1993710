"""Tests for token-based name matching, checked against brute-force Jaccard similarity."""

import random
from fractions import Fraction

from pyspark.sql import functions as F

from sitevec.operators.names import MAX_PAIRED_WORDS, name_words, find_similar_names
from tests.support import evaluate_column, collect_tuples


def test_tokenises_unicode_names_into_sorted_distinct_words(spark):
    names = ["Müller & Söhne, MÜLLER-2", "漢字 café", "?!", None]
    expected = [["2", "müller", "söhne"], ["café", "漢字"], [], None]
    assert evaluate_column(spark, name_words, names) == expected


def test_short_and_long_names_match_brute_force(spark):
    rng = random.Random(0)

    def make_names(vocab_size, max_words):
        sizes = (rng.randint(1, max_words) for _ in range(150))
        return {
            tuple(sorted(map(str, rng.sample(range(vocab_size), size))))
            for size in sizes
        }

    query_names, known_names = (
        make_names(8, 5) | make_names(36, MAX_PAIRED_WORDS + 10) for _ in range(2)
    )
    scores = {
        (q, k): Fraction(len({*q} & {*k}), len({*q, *k}))
        for q in query_names
        for k in known_names
    }
    expected = [
        (list(q), list(k), float(s)) for (q, k), s in scores.items() if 3 * s >= 2
    ]
    input_dfs = (
        spark.createDataFrame([(list(n),) for n in names], ["words"])
        for names in (query_names, known_names)
    )
    assert collect_tuples(find_similar_names(*input_dfs, Fraction(2, 3))) == sorted(
        expected
    )


def test_common_words_do_not_inflate_candidate_pairs(spark, monkeypatch):
    comparisons = spark.sparkContext.accumulator(0)
    original_intersect = F.array_intersect
    counting_udf = F.udf(lambda words: comparisons.add(1) or words, "array<string>")
    monkeypatch.setattr(
        F, "array_intersect", lambda *cols: counting_udf(original_intersect(*cols))
    )

    def make_names_df(suffixes, *extra_names):
        names = [[f"acme{n}", "ltd", "systems"] for n in suffixes]
        return spark.createDataFrame(
            [(words,) for words in [*names, *extra_names]], ["words"]
        )

    query_df = make_names_df(range(200))
    known_df = make_names_df(range(199, 400), ["ltd", "systems"])
    scores = collect_tuples(
        find_similar_names(query_df, known_df, Fraction(2, 3)), "score"
    )
    assert scores == [(2 / 3,)] * 200 + [(1.0,)]
    assert 201 <= comparisons.value < 1000


def test_long_names_match_when_sharing_only_their_most_common_words(spark):
    sizes = [24, 25, 36, 37, 48, 49, 96, 97, 300]
    longer = [sorted(f"{size}w{n}" for n in range(size)) for size in sizes]
    shorter = [words[len(words) // 3 :] for words in longer]
    names_df = spark.createDataFrame(
        [(words,) for words in longer + shorter], ["words"]
    )
    matches_df = find_similar_names(names_df, names_df, Fraction(2, 3)).filter(
        "score < 1"
    )
    assert collect_tuples(matches_df, "asked", "known") == sorted(
        [*zip(longer, shorter), *zip(shorter, longer)]
    )
