"""Tests for resampling sources to target mixture weights."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sitevec.llm import frames, jobs, mixing
from tests.llm.support import (
    kept_clashes,
    read,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import group_records, rows, collect_tuples

SOURCED_DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"


def compute_reference_targets(source_sizes):
    names = sorted(source_sizes, key=lambda name: (name is None, name))
    uncapped_weights = {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)}
    targets = {}
    while uncapped_weights:
        remaining_budget = 1.5 * sum(source_sizes.values()) - sum(targets.values())
        shares = {
            name: remaining_budget * w / sum(uncapped_weights.values())
            for name, w in uncapped_weights.items()
        }
        if not (
            over_cap := [
                name for name in shares if shares[name] > 2 * source_sizes[name]
            ]
        ):
            return targets | shares
        for name in over_cap:
            targets[name] = 2 * source_sizes[name]
            del uncapped_weights[name]
    return targets


def test_targets_and_sampled_sizes_match_reference_with_edge_cases(
    spark, sample, tmp_path
):
    records = [
        (doc["doc_id"], doc["text"], doc["source"])
        for doc in read(sample.dir, "documents")
    ]
    records += [(-1, None, "blank"), (-2, " \t", "blank"), (-3, "a b\x0bc", None)]
    records += [
        (-4, "word " * 300_000, "\U0001f600"),
        (-5, "x y", "Ａ"),
        (None, "z", "src1"),
    ]
    data_dir = write_corpus(
        spark, tmp_path, documents=(SOURCED_DOCUMENTS_SCHEMA, [*records, records[0]])
    )
    source_by_id = {doc_id: name for doc_id, _, name in records}
    size_by_id = {
        doc_id: len((text or "").encode().split()) for doc_id, text, _ in records
    }
    actual = [
        row | {"source": source_by_id[row["doc_id"]]}
        for row in rows(jobs.mix_documents(spark, data_dir))
    ]
    assert len(actual) == len(records) + 1
    by_source = group_records(actual, "source")
    source_sizes = {
        name: sum(size_by_id[row["doc_id"]] for row in docs)
        for name, docs in by_source.items()
    }
    for name, target in compute_reference_targets(source_sizes).items():
        rate, docs = target / max(source_sizes[name], 1), by_source[name]
        for row in docs:
            assert (row["size"], row["source_size"]) == (
                size_by_id[row["doc_id"]],
                source_sizes[name],
            )
            assert row["target"] == pytest.approx(target)
            assert row["taken"] in (
                math.floor(rate) * row["size"],
                math.ceil(rate) * row["size"],
            )
        max_stddev = math.sqrt(sum(row["size"] ** 2 for row in docs)) / 2
        assert abs(sum(row["taken"] for row in docs) - target) <= 4 * max_stddev


def test_sampling_follows_rate_and_is_independent_of_execution_plan(spark, monkeypatch):
    sources = ["hot", None, "thin", "unplanned"]
    records = [(n, "text", sources[max(0, n % 5 - 1)]) for n in range(10_000)]
    plan_df = table(spark, "source string, rate double", zip(sources, [2.25, 1.0, 0.1]))
    docs_df = with_conflicting_columns(table(spark, SOURCED_DOCUMENTS_SCHEMA, records))
    mixed_df = mixing.mix_sources(docs_df, plan_df)
    assert mixed_df.columns == [*docs_df.columns, "copy"] and kept_clashes(
        mixed_df.first()
    )
    counts = Counter(collect_tuples(mixed_df, "source", "copy"))
    assert counts.keys() == {("hot", 0), ("hot", 1), ("hot", 2), (None, 0), ("thin", 0)}
    assert (counts["hot", 0], counts["hot", 1], counts[None, 0]) == (4000, 4000, 2000)
    assert 900 < counts["hot", 2] < 1100 and 150 < counts["thin", 0] < 250

    sampled = collect_tuples(mixed_df, "doc_id", "copy")
    assert sampled != collect_tuples(
        mixing.mix_sources(docs_df, plan_df, seed=1), "doc_id", "copy"
    )
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 0)
    assert sampled == collect_tuples(
        mixing.mix_sources(docs_df.repartition(5), plan_df), "doc_id", "copy"
    )


def test_caps_rates_when_budget_exceeds_source_capacity(spark):
    sources = [("a", 10, 1.0), ("b", 30, None), ("c", None, 5.0), ("d", 20, 0.0)]
    plan_df = mixing.plan_mix(
        table(spark, "source string, source_size bigint, weight double", sources), 3, 2
    )
    assert collect_tuples(plan_df, "source", "rate") == [
        ("a", 2),
        ("b", 0),
        ("c", 0),
        ("d", 0),
    ]


def test_empty_input(spark):
    docs_df = table(spark, SOURCED_DOCUMENTS_SCHEMA, [])
    plan_df = jobs.plan_word_mix(docs_df, mixing.word_count(F.col("text")))
    assert mixing.mix_sources(docs_df, plan_df).collect() == []
