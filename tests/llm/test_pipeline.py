"""Tests for each stage of the corpus pipeline."""

from collections import Counter

import corpus_pipeline
from sitevec.session import materialize
from tests.llm.support import (
    kept_clashes,
    generate_text,
    read,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_each_stage_processes_previous_stage_output(spark, sample):
    docs_by_id = {doc["doc_id"]: doc for doc in read(sample.dir, "documents")}
    labels = {label["doc_id"]: label["quality"] for label in read(sample.dir, "labels")}
    high_quality_texts = [
        docs_by_id[doc_id]["text"] for doc_id, quality in labels.items() if quality
    ]
    long_text = " ".join(high_quality_texts[:40])
    # Inject duplicates, deliberately low-quality text and empty rows.
    injected_texts = [
        long_text,
        long_text,
        f"{long_text} One more.",
        "BUY!! " * 99,
        generate_text(1, 0),
        "",
        None,
    ]
    records = [tuple(doc.values()) for doc in docs_by_id.values()]
    records += [
        (-9 + n, text, None, None, None) for n, text in enumerate(injected_texts)
    ]
    docs_df, id_counts = (
        with_conflicting_columns(
            table(spark, DOCUMENTS_SCHEMA, [*records, records[-7]])
        ),
        {},
    )
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, sample.dir), name)
        id_counts[name] = Counter(
            doc_id for (doc_id,) in docs_df.select("doc_id").collect()
        )

    label_matches = [
        (doc_id in id_counts["quality"]) == quality
        for doc_id, quality in labels.items()
    ]
    assert sum(label_matches) >= 0.98 * len(label_matches)
    assert [id_counts["quality"][n] for n in (-9, -8, -7, -6)] == [2, 1, 1, 0]
    assert id_counts["near_duplicates"] < id_counts["quality"]
    assert [id_counts["near_duplicates"][n] for n in (-9, -8, -7)] == [1, 0, 0]
    assert id_counts["mix"].keys() < id_counts["near_duplicates"].keys()
    assert (
        set(id_counts["mix"].values()) == {1, 2}
        and id_counts["tokenize"] == id_counts["mix"]
    )
    for row in rows(docs_df):
        assert row["round_trip"] and kept_clashes(row)
        assert row["n_tokens"] == (
            None if row["token_ids"] is None else len(row["token_ids"])
        )


def test_empty_corpus(spark, tmp_path):
    tables = {
        "documents": (DOCUMENTS_SCHEMA, []),
        "labels": ("doc_id bigint, quality int", []),
    }
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, **tables)).collect()
        == []
    )
