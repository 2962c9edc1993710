"""Tests for token limits and embedding models."""

import numpy as np
import pytest

from sitevec.models.hashing import GramHashModel
from sitevec.models.tokenizers import BpeTokenizer, WordTokenizer
from sitevec.operators.embedding import Embedder, embed_text
from sitevec.operators.retry import RetryPolicy
from sitevec.plans import texts
from tests.support import assert_rows_equal, cut_text, group_records, rows


def embed(spark, values, embedder):
    df = spark.createDataFrame(
        list(enumerate(values)), "n int, scraped_text string"
    ).coalesce(1)
    return sorted(rows(embed_text(df, embedder)), key=lambda row: row["n"])


def test_token_limit_is_inclusive():
    assert BpeTokenizer().cut(" a" * 8000, 8000) == (8000, " a" * 8000)
    assert BpeTokenizer().cut(" a" * 8001, 8000) == (8001, " a" * 8000)
    assert BpeTokenizer().cut("😀", 1) == (2, "\ufffd")
    assert WordTokenizer().cut(" a  b c", 2) == (3, "a b")


def test_token_count_is_exact_for_long_whitespace_run():
    text = "start" + " \n" * 600_000 + " end"
    assert BpeTokenizer().cut(text, 8000) == cut_text(text)


def test_token_counts_and_truncation_match_reference_tokenizer(spark, data):
    expected = []
    for row in data.sql("SELECT DISTINCT seq, scraped_text FROM scraped_companies"):
        count, prefix = (
            (None, None)
            if row["scraped_text"] is None
            else cut_text(row["scraped_text"])
        )
        truncated = (count or 0) > 8000
        expected.append(
            dict(seq=row["seq"], n_tokens=count, truncated=truncated, cut_text=prefix)
        )
    assert any(row["truncated"] for row in expected)
    assert_rows_equal(texts.truncate_tokens(spark, data.dir), expected)
    expected_counts = [
        {"seq": row["seq"], "n_tokens": row["n_tokens"]} for row in expected
    ]
    assert_rows_equal(texts.count_tokens(spark, data.dir), expected_counts)


def test_token_budget_report(spark, data):
    seen, usage_records = set(), []
    for row in data.sql("SELECT DISTINCT * FROM scraped_companies ORDER BY seq"):
        if (text := row["scraped_text"]) is not None:
            day = (
                np.datetime64(int(row["sent_at"].timestamp()), "s")
                .astype("M8[D]")
                .item()
            )
            usage_records.append(
                {"day": day, "tokens": cut_text(text)[0], "seen": text in seen}
            )
            seen.add(text)
    expected = [
        {
            "sent_day": day,
            "n_texts": len(group),
            "n_truncated": sum(usage["tokens"] > 8000 for usage in group),
            "billed_tokens": sum(min(usage["tokens"], 8000) for usage in group),
            "discarded_tokens": sum(max(usage["tokens"] - 8000, 0) for usage in group),
            "reusable_tokens": sum(
                min(usage["tokens"], 8000) for usage in group if usage["seen"]
            ),
        }
        for day, group in group_records(usage_records, "day").items()
    ]
    assert_rows_equal(texts.token_budget_report(spark, data.dir), expected)


def test_oversized_embedding_is_truncated_then_normalised(spark):
    [row] = embed(
        spark, ["some text"], Embedder(lambda batch: [[0.1] * 1536 for _ in batch])
    )
    assert row["embeddings"] == pytest.approx([0.0625] * 256, abs=1e-12)


def test_model_receives_truncated_text(spark):
    embedder = Embedder(
        lambda batch: [[len(text), 4] for text in batch], WordTokenizer(), 2
    )
    [row] = embed(spark, ["a b c d e"], embedder)
    assert (row["n_tokens"], row["embeddings"]) == (5, [0.6, 0.8])


def test_embedding_failure_is_isolated_to_its_row(spark):
    attempts = {"poison": 0, "flaky": 0}

    def model(batch):
        for text in set(batch) & set(attempts):
            attempts[text] += 1
        if "poison" in batch or ("flaky" in batch and attempts["flaky"] < 4):
            raise RuntimeError(f"try {attempts['poison']}")
        responses = {"empty": [], "nan": [float("nan")], "junk": "junk", "zero": [0, 0]}
        return [responses.get(text, [2]) for text in batch]

    values = ["good", "poison", "flaky", "empty", "nan", "junk", "zero", None]
    results = embed(spark, values, Embedder(model, retries=RetryPolicy(pause=0)))
    vectors = [row["embeddings"] for row in results]
    assert vectors == [[1], None, [1], None, None, None, [0, 0], None]
    assert results[1]["embed_error"] == "RuntimeError: try 4"


def test_transient_error_retries_whole_batch():
    requests = []

    def fail_once(items):
        requests.append(items)
        if len(requests) == 1:
            raise RuntimeError("busy")
        return items

    assert RetryPolicy(pause=0).call_each(fail_once, [1, 2, 3]) == [1, 2, 3]
    assert requests == [[1, 2, 3]] * 2


def test_gram_hash_model_distinguishes_texts_and_captures_similarity():
    values = [
        "steel pipes and steel tubes",
        "steel tubes and steel pipes",
        "fresh bread",
    ]
    values += ["漢字", "漢語"]
    vectors = np.array(GramHashModel()(values))
    normalised = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert len(np.unique(normalised, axis=0)) == len(values)
    assert normalised[0] @ normalised[1] > 0.5 > normalised[0] @ normalised[2]
    assert GramHashModel()(["", " \u00a0\x1f"]) == [None, None]
