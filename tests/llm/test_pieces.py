"""Tests for max-plus scan tokenization against the reference SentencePiece library."""

import os
import random
from functools import reduce
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from sitevec.llm import jobs, pieces
from sitevec.llm.piece_lattice import Lattice, load_lattice
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    kept_clashes,
    generate_text,
    read,
    table,
    with_conflicting_columns,
)
from tests.support import rows, collect_tuples

EDGE_CASE_TEXTS = [
    "",
    " ",
    "a" * 700,
    " " * 75 + "x" + " " * 33,
    "international" * 40,
    "<s>not a start</s> <unk> <0x41>",
    "漢字かな交じり文" * 30 + "\U0001f9ea\x00\r\n\t",
    "def f(x):\r\n        return {x: [x]}  # ß́",
    generate_text(400, 0),
]


def read_model_bytes():
    return Path(os.environ["TOKENIZER_DIR"], pieces.DEFAULT_MODEL).read_bytes()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_proto=read_model_bytes())


@pytest.fixture(scope="module")
def model(spark):
    return pieces.SentencePieceModel.load(spark)


def test_sample_token_ids_match_library_and_round_trip(spark, sample, library):
    docs = sorted(read(sample.dir, "documents"), key=lambda doc: doc["doc_id"])
    actual = collect_tuples(
        jobs.encode_documents(spark, sample.dir), "doc_id", "token_ids", "round_trip"
    )
    assert actual == [
        (doc["doc_id"], library.encode(doc["text"]), True) for doc in docs
    ]


@settings(deadline=None, max_examples=300)
@given(st.text("  aeinrst.\n▁é漢", max_size=60) | st.text(max_size=20))
def test_best_path_matches_bpe_encoding(library, text):
    lattice = load_lattice(read_model_bytes())
    token_ids = lattice.backtrace([lattice.normalize(text.encode())])
    assert token_ids.to_pylist() == [library.encode(text)]


def test_small_chunks_and_low_fan_in_preserve_token_ids(spark, model, library):
    records = [
        *enumerate(EDGE_CASE_TEXTS),
        (2, EDGE_CASE_TEXTS[2]),
        (2, EDGE_CASE_TEXTS[4]),
        (None, "x" * 40),
        (50, None),
    ]
    docs_df = with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, records))
    encoded_df = pieces.encode(docs_df, model, chunk_chars=16, fan_in=5)
    assert "text" not in encoded_df.columns
    actual = rows(pieces.decode(encoded_df, model))
    assert all(map(kept_clashes, actual))
    assert sorted(repr((row["doc_id"], row["text"])) for row in actual) == sorted(
        map(repr, records)
    )
    for row in actual:
        assert row["token_ids"] == (
            None if row["text"] is None else library.encode(row["text"])
        )


def test_encodes_large_texts_with_and_without_spaces(spark, model, library):
    texts = [generate_text(200_000, 1), "ab" * 600_000]
    encoded_df = pieces.encode(
        table(spark, DOCUMENTS_SCHEMA, enumerate(texts)), model, check=True
    )
    for row in rows(encoded_df):
        assert row["round_trip"] and row["token_ids"] == library.encode(
            texts[row["doc_id"]]
        )


def test_unigram_path_score_matches_library(spark, tmp_path):
    # Reuse the vocabulary with random scores so that the choice of path matters.
    proto = ModelProto.FromString(read_model_bytes())
    rng = random.Random(0)
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for piece in proto.pieces:
        piece.score = -rng.randrange(64, 1024) / 64 if piece.type == piece.NORMAL else 0
    (model_path := tmp_path / "unigram.model").write_bytes(proto.SerializeToString())
    library = SentencePieceProcessor(model_file=str(model_path))
    texts_df = table(spark, "text string", [(text,) for text in EDGE_CASE_TEXTS])
    encoded_df = pieces.encode(
        texts_df,
        pieces.SentencePieceModel.load(spark, str(model_path)),
        chunk_chars=17,
        fan_in=20,
    )
    ids_by_text = {library.decode(ids): ids for (ids,) in encoded_df.collect()}
    assert sorted(ids_by_text) == sorted(EDGE_CASE_TEXTS)
    for text, ids in ids_by_text.items():
        assert sum(map(library.get_score, ids)) == sum(
            map(library.get_score, library.encode(text))
        )


def test_max_plus_products_are_associative():
    a, b, c = (np.random.default_rng(n).integers(-9, 9, (n, n + 1)) for n in (2, 3, 4))
    assert (
        reduce(pieces.max_plus, (a, b, c)) == pieces.max_plus(a, pieces.max_plus(b, c))
    ).all()


def test_decode_handles_special_and_invalid_token_ids(spark, model, library):
    word_ids = library.encode("word")
    invalid_byte_id = library.piece_to_id("<0xFF>")
    id_lists = [
        [1, *word_ids, 2],
        [-1, *word_ids, None, 10**6],
        [invalid_byte_id],
        [],
        None,
    ]
    decoded_df = pieces.decode(
        table(spark, "n int, token_ids array<int>", enumerate(id_lists)), model
    )
    assert [text for _, text in collect_tuples(decoded_df, "n", "text")] == [
        "word",
        "word",
        "�",
        "",
        None,
    ]


def test_empty_input(spark, model):
    assert (
        jobs.encode_with_round_trip_check(
            table(spark, DOCUMENTS_SCHEMA, []), model
        ).collect()
        == []
    )


def test_rejects_model_without_byte_fallback():
    proto = ModelProto.FromString(read_model_bytes())
    proto.trainer_spec.byte_fallback = False
    with pytest.raises(ValueError, match="byte fallback"):
        Lattice(proto.SerializeToString())
