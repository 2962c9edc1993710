"""SentencePiece encoding via a max-plus parallel scan, and the matching decoder.

Large texts are split into fixed-length chunks, regardless of token boundaries. Each chunk yields a
transfer matrix holding the best score from every entry state to every exit state. Max-plus products
are associative, so a tree scan combines the matrices bottom-up and propagates the best states
top-down. Each chunk is then backtraced independently between its two boundary states. A text that
fits in one chunk has a single state at each end, so it is backtraced directly, without a shuffle.
"""

import math
import os
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256
from itertools import accumulate, starmap
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType

from sitevec.llm.frames import (
    MAX_BROADCAST_BYTES,
    text_digest,
    unwrap_rows,
    with_struct_fields,
)
from sitevec.llm.piece_lattice import Chunk, Lattice, load_lattice
from sitevec.llm.texts import iter_utf8_values
from sitevec.operators.batches import Batches, map_batches, with_batch_column
from sitevec.operators.skew import lookup
from sitevec.schemas import INT, make_struct
from sitevec.session import materialize

DEFAULT_MODEL = "piece_bpe_32k.model"

# Characters per backtrace batch for chunked texts; batches of unchunked texts hold up to four times
# as many. Larger batches contain more repeated words.
BATCH_CHARS = 1 << 22

MATRIX_TYPE = "array<array<double>>"
ENCODED_SCHEMA = make_struct(token_ids=ArrayType(INT), round_trip=BooleanType())


@dataclass(frozen=True)
class SentencePieceModel:
    """A unigram or BPE model with byte fallback, sent once to each executor."""

    content: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> Self:
        """Load a ``.model`` file, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``."""
        if not path and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"name a model, or set TOKENIZER_DIR to the folder of {DEFAULT_MODEL}"
            )
        content = Path(
            path or f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_MODEL}"
        ).read_bytes()
        if len(content) > MAX_BROADCAST_BYTES:
            raise ValueError("the model is too large to broadcast")
        return cls(spark.sparkContext.broadcast(content))

    @property
    def lattice(self) -> Lattice:
        return load_lattice(self.content.value)


def encode(
    docs: DataFrame,
    model: SentencePieceModel,
    text_col: str = "text",
    chunk_chars: int = 16_384,
    fan_in: int = 64,
    check: bool = False,
) -> DataFrame:
    """Tokenize documents, replacing the text column with ``token_ids``. No BOS or EOS id is added.

    The ids match the SentencePiece library for any ``chunk_chars``, except that ties between
    equal-scoring unigram paths may be broken differently. Null text yields null, and empty text an
    empty array. All rows are returned, including duplicates, but each distinct large text is
    encoded only once. Each node of the scan tree combines ``fan_in`` matrices.

    If ``check`` is set, the ids are decoded in the same pass, and ``round_trip`` indicates whether
    the result exactly matches the input text.
    """
    if chunk_chars < model.lattice.longest or fan_in < 2:
        raise ValueError("a chunk must hold the longest piece, and a node two matrices")
    # The placeholder keeps the struct valid when the text is the only column.
    other_cols = (
        F.struct("*").withField("token_ids", F.lit(0)).dropFields(f"`{text_col}`")
    )
    wrapped_df = docs.select(other_cols.alias("row"), F.col(text_col).alias("text"))
    is_large = F.coalesce(F.octet_length("text"), F.lit(0)) > chunk_chars

    def build_result(ids: pa.Array, digests: Iterable[bytes]) -> pa.Array:
        round_trip = [None] * len(ids)
        if check:
            hashes = (
                sha256(text).digest()
                for text in iter_utf8_values(_decode_token_ids(ids, model.lattice))
            )
            round_trip = list(map(bytes.startswith, hashes, digests))
        return pa.StructArray.from_arrays(
            [ids, pa.array(round_trip, pa.bool_())], ENCODED_SCHEMA.names
        )

    def encode_small(texts: pa.Array) -> pa.Array:
        lattice = model.lattice
        ids = lattice.backtrace(
            [lattice.normalize(text) for text in iter_utf8_values(texts)]
        )
        ids = pa.ListArray.from_arrays(ids.offsets, ids.values, mask=texts.is_null())
        return build_result(
            ids, (sha256(text).digest() for text in iter_utf8_values(texts))
        )

    def unpack_ids(batch: pa.StructArray) -> pa.Array:
        digests, parts = batch.flatten()
        joined = iter_utf8_values(pc.binary_join(parts, b""))
        ids = [
            np.frombuffer(packed, model.lattice.id_type).astype(np.int32)
            for packed in joined
        ]
        return build_result(pa.array(ids, pa.list_(pa.int32())), digests.to_pylist())

    batch_size = max(1, BATCH_CHARS // chunk_chars)
    small_encoded_df = with_struct_fields(
        wrapped_df.filter(~is_large),
        ENCODED_SCHEMA,
        encode_small,
        F.col("text"),
        4 * batch_size,
    )
    large_df = wrapped_df.filter(is_large).withColumn(
        "digest", text_digest(F.col("text"))
    )
    states_df = _boundary_states(
        _split_into_chunks(large_df, model, chunk_chars, edges_only=True), model, fan_in
    )
    chunks_df = _split_into_chunks(large_df, model, chunk_chars).join(
        states_df, ["digest", "node"]
    )
    packed_ids_df = _backtrace_chunks(chunks_df, model, batch_size)
    numbered_df = large_df.select(
        "row", "digest", F.monotonically_increasing_id().alias("number")
    )
    joined_df = lookup(
        materialize(numbered_df, "giants"), packed_ids_df, ["digest"], "number"
    )
    large_encoded_df = with_struct_fields(
        joined_df, ENCODED_SCHEMA, unpack_ids, F.struct("digest", "parts"), 16
    )
    output_cols = {name: F.col(name) for name in ENCODED_SCHEMA.names[: 1 + check]}
    return unwrap_rows(small_encoded_df, **output_cols).union(
        unwrap_rows(large_encoded_df, **output_cols)
    )


def decode(
    docs: DataFrame,
    model: SentencePieceModel,
    token_ids_col: str = "token_ids",
    text_col: str = "text",
) -> DataFrame:
    """Add a text column decoded from each row's token ids.

    The result is the original text after the model's normalisation, with U+2581 decoded as a space.
    Null yields null, and an empty array yields an empty string. Control, null and out-of-vocabulary
    ids are skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    return with_batch_column(
        docs,
        text_col,
        "string",
        lambda ids: _decode_token_ids(ids, model.lattice),
        token_ids_col,
        256,
    )


def _decode_token_ids(id_lists: pa.Array, lattice: Lattice) -> pa.Array:
    ids = id_lists.flatten()
    sentinel_id = len(lattice.surfaces) - 1
    in_vocab = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, sentinel_id)).fill_null(
        False
    )
    pieces = lattice.surfaces.take(
        pc.if_else(in_vocab, ids, pa.scalar(sentinel_id, ids.type))
    )
    offsets = np.cumulative_sum(
        id_lists.value_lengths().fill_null(0), include_initial=True
    )
    joined = iter_utf8_values(
        pc.binary_join(pa.ListArray.from_arrays(offsets, pieces), b"")
    )
    dummy_prefix = b" " * lattice.adds_space
    texts = [raw.removeprefix(dummy_prefix).decode(errors="replace") for raw in joined]
    return pa.array(texts, pa.string(), mask=id_lists.is_null())


def _split_into_chunks(
    large_df: DataFrame,
    model: SentencePieceModel,
    chunk_chars: int,
    edges_only: bool = False,
) -> DataFrame:
    """Return distinct chunks as ``digest, node, before, body, after``, shuffled across tasks."""

    def split_batches(batches: Batches) -> Batches:
        lattice = model.lattice
        trim = lattice.edges if edges_only else str
        for batch in batches:
            for digest, content in zip(
                batch["digest"], iter_utf8_values(batch["text"])
            ):
                text, context_chars = lattice.normalize(content), lattice.longest
                starts = range(0, max(len(text), 1), chunk_chars)
                ends = [start + chunk_chars for start in starts]
                yield pa.record_batch(
                    {
                        "digest": pa.repeat(digest, len(starts)),
                        "node": np.arange(len(starts)),
                        "before": [
                            text[max(0, start - context_chars) : start]
                            for start in starts
                        ],
                        "body": [
                            trim(text[start:end]) for start, end in zip(starts, ends)
                        ],
                        "after": [text[end : end + context_chars] for end in ends],
                    }
                )

    schema = "digest binary, node bigint, before string, body string, after string"
    chunks_df = map_batches(large_df.select("digest", "text"), split_batches, schema)
    return chunks_df.dropDuplicates(["digest", "node"])


def _backtrace_chunks(
    chunks_df: DataFrame, model: SentencePieceModel, batch_size: int
) -> DataFrame:
    """Return ``digest, parts`` per text, where each part is one chunk's ids packed into bytes."""

    def backtrace(batch: pa.Array) -> pa.Array:
        segments = (
            (Chunk(**row["chunk"]), row["entry"], row["exit"])
            for row in batch.to_pylist()
        )
        id_lists = model.lattice.backtrace(
            list(starmap(model.lattice.between, segments))
        )
        packed = (
            ids.values.to_numpy().astype(model.lattice.id_type).tobytes()
            for ids in id_lists
        )
        return pa.array(packed, pa.binary())

    chunk_with_states = F.struct(
        F.struct(*Chunk._fields).alias("chunk"), "entry", "exit"
    )
    chunk_ids_df = with_batch_column(
        chunks_df, "ids", "binary", backtrace, chunk_with_states, batch_size
    )
    ordered_ids = F.sort_array(F.collect_list(F.struct("node", "ids")))["ids"]
    return chunk_ids_df.groupBy("digest").agg(ordered_ids.alias("parts"))


def _boundary_states(
    chunks_df: DataFrame, model: SentencePieceModel, fan_in: int
) -> DataFrame:
    """Return ``digest, node, entry, exit``: the best path's boundary states for each chunk."""

    def compute_transfers(batch: pa.Array) -> pa.Array:
        return _matrices_to_arrow(
            model.lattice.transfers([Chunk(**chunk) for chunk in batch.to_pylist()])
        )

    leaves_df = with_batch_column(
        chunks_df,
        "matrix",
        MATRIX_TYPE,
        compute_transfers,
        F.struct(*Chunk._fields),
        64,
    )
    leaves_df = materialize(leaves_df.select("digest", "node", "matrix"), "matrices")
    return _scan(leaves_df, (leaves_df.agg(F.max("node")).first()[0] or 0) + 1, fan_in)


def _scan(nodes_df: DataFrame, width: int, fan_in: int) -> DataFrame:
    """Compute boundary states for one tree level, which has up to ``width`` matrices per text."""
    ordered_matrices = F.sort_array(F.collect_list(F.struct(F.col("child"), "matrix")))[
        "matrix"
    ]
    parents_df = (
        nodes_df.withColumnRenamed("node", "child")
        .groupBy("digest", F.floor(F.col("child") / fan_in).alias("node"))
        .agg(ordered_matrices.alias("children"))
    )
    if width <= fan_in:
        parents_df = parents_df.withColumns({"entry": F.lit(0), "exit": F.lit(0)})
    else:
        parents_df = materialize(
            with_batch_column(
                parents_df, "matrix", MATRIX_TYPE, _max_plus_products, "children", 16
            ),
            "matrices",
        )
        parent_states_df = _scan(parents_df, math.ceil(width / fan_in), fan_in)
        parents_df = parents_df.join(parent_states_df, ["digest", "node"])
    parent_struct = F.struct("children", "entry", "exit")
    paths_df = with_batch_column(
        parents_df, "states", "array<int>", _best_state_paths, parent_struct, 16
    )
    child_index = F.explode(F.sequence(F.lit(0), F.size("states") - 2)).alias("child")
    return paths_df.select("digest", "node", "states", child_index).select(
        "digest",
        (F.col("node") * fan_in + F.col("child")).alias("node"),
        F.get("states", "child").alias("entry"),
        F.get("states", F.col("child") + 1).alias("exit"),
    )


def max_plus(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Multiply two matrices in the max-plus semiring (max replaces sum, sum replaces product)."""
    return (left[:, :, None] + right).max(axis=1)


def _max_plus_products(families: pa.Array) -> pa.Array:
    return _matrices_to_arrow(
        [reduce(max_plus, map(np.array, siblings.as_py())) for siblings in families]
    )


def _best_state_paths(parents: pa.Array) -> pa.Array:
    """Return each parent's best state path: the states before, between and after its children."""
    paths = []
    for parent in (parent.as_py() for parent in parents):
        first, *rest = map(np.array, parent["children"])
        forward_scores = list(
            accumulate(rest, max_plus, initial=first[[parent["entry"]]])
        )
        states = [parent["exit"]]
        for scores, matrix in reversed(list(zip(forward_scores, rest))):
            states.append(int((scores[0] + matrix[:, states[-1]]).argmax()))
        paths.append([parent["entry"], *reversed(states)])
    return pa.array(paths, pa.list_(pa.int32()))


def _matrices_to_arrow(matrices: list[np.ndarray]) -> pa.Array:
    return pa.array(
        [matrix.tolist() for matrix in matrices], pa.list_(pa.list_(pa.float64()))
    )
