"""Token counting and truncation, text embedding, and dimensionality reduction of embeddings."""

import json
import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass, is_dataclass

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitevec.functions.vectors import DIMS, is_finite, l2_normalize, truncate_dims
from sitevec.models.hashing import GramHashModel
from sitevec.models.tokenizers import BpeTokenizer, Tokenizer
from sitevec.operators.batches import normalise_rows, with_batch_fields
from sitevec.operators.retry import RetryPolicy, format_error

# Input token limit of the embedding model.
MAX_TOKENS = 8000

# A picklable callable that returns one vector per text, or None for a text it rejects.
Model = Callable[[Sequence[str]], Sequence[ArrayLike | None]]


def truncate_tokens(
    df: DataFrame,
    tokenizer: Tokenizer = BpeTokenizer(),
    max_tokens: int = MAX_TOKENS,
    text_col: str = "scraped_text",
) -> DataFrame:
    """Add the full text's ``n_tokens``, a ``truncated`` flag, and ``cut_text`` within the limit."""

    def truncate_chunk(texts: pa.Array) -> list[pa.Array]:
        counts, prefixes = _truncate_texts(texts.to_pylist(), tokenizer, max_tokens)
        # Return null for texts within the limit, since the JVM already has them.
        truncated_texts = [
            prefix if n and n > max_tokens else None
            for n, prefix in zip(counts, prefixes)
        ]
        return [pa.array(counts, pa.int32()), pa.array(truncated_texts, pa.string())]

    truncated_df = with_batch_fields(
        df, {"n_tokens": "int", "cut_text": "string"}, truncate_chunk, text_col
    )
    return truncated_df.withColumns(
        {
            "truncated": F.col("cut_text").isNotNull(),
            "cut_text": F.coalesce("cut_text", text_col),
        }
    )


def count_tokens(
    df: DataFrame, tokenizer: Tokenizer = BpeTokenizer(), text_col: str = "scraped_text"
) -> DataFrame:
    """Add ``n_tokens``, which is null for a null text."""
    return truncate_tokens(df, tokenizer, sys.maxsize, text_col).drop(
        "truncated", "cut_text"
    )


@dataclass(frozen=True)
class Embedder:
    """Embedding pipeline: truncate the text, embed it, keep ``dims`` values and L2-normalise.

    Without a tokenizer, texts are not truncated. The model receives up to ``batch_size`` texts per
    call.
    """

    model: Model = GramHashModel()
    tokenizer: Tokenizer | None = BpeTokenizer()
    max_tokens: int = MAX_TOKENS
    dims: int = DIMS
    batch_size: int = 256
    retries: RetryPolicy = RetryPolicy()

    @property
    def signature(self) -> str:
        """The settings that determine an embedding, as JSON. Uses the model's ``name`` if defined."""
        names = {"tokenizer": _name(self.tokenizer), "model": _name(self.model)}
        return json.dumps(names | {"max_tokens": self.max_tokens, "dims": self.dims})

    def embed_chunk(self, texts: pa.Array) -> list[pa.Array]:
        """Return token counts, embeddings and errors for a chunk. Duplicates are embedded once."""
        encoded = texts.dictionary_encode()
        counts, prefixes = _truncate_texts(
            encoded.dictionary.to_pylist(), self.tokenizer, self.max_tokens
        )
        results = self.retries.call_each(self.model, prefixes)
        errors = [
            format_error(result) if isinstance(result, Exception) else None
            for result in results
        ]
        columns = [
            pa.array(counts, pa.int32()),
            pa.array(
                [self._reduce(result) for result in results], pa.list_(pa.float64())
            ),
            pa.array(errors, pa.string()),
        ]
        return [column.take(encoded.indices) for column in columns]

    def _reduce(self, result: ArrayLike | Exception | None) -> np.ndarray | None:
        try:
            vector = np.asarray(result[: self.dims], np.float64)
        except (TypeError, ValueError, LookupError):
            return None
        return (
            normalise_rows(vector)
            if vector.ndim == 1 and vector.size and np.isfinite(vector).all()
            else None
        )


def embed_text(
    df: DataFrame,
    embedder: Embedder = Embedder(),
    text_col: Column | str = "scraped_text",
) -> DataFrame:
    """Add ``n_tokens``, ``embeddings`` and ``embed_error`` with a single Python UDF.

    ``embeddings`` is null if the model fails or the text is null; null texts are never sent to the
    model. Materialise the result before reusing it, or the model will be called again.
    """
    fields = {"n_tokens": "int", "embeddings": "array<double>", "embed_error": "string"}
    return with_batch_fields(
        df, fields, embedder.embed_chunk, text_col, embedder.batch_size
    )


def has_embedding(vector_col: Column | str, dims: int = DIMS) -> Column:
    """Return whether an embedding is valid: non-empty, with its first ``dims`` values finite."""
    return is_finite(truncate_dims(vector_col, dims))


def filter_successful_embeddings(
    df: DataFrame, vector_col: str = "embeddings", dims: int = DIMS
) -> DataFrame:
    """Keep rows with a valid embedding and drop ``scraped_text``. A zero vector is valid."""
    return df.filter(has_embedding(vector_col, dims)).drop("scraped_text")


def reduce_embeddings(df: DataFrame, vector_col: str, dims: int = DIMS) -> DataFrame:
    """Keep valid rows and set ``embeddings`` to the vector's first ``dims`` values, L2-normalised."""
    reduced = l2_normalize(truncate_dims(vector_col, dims))
    return filter_successful_embeddings(df, vector_col, dims).withColumn(
        "embeddings", reduced
    )


def _name(component: Model | Tokenizer | None) -> str:
    if hasattr(component, "name"):
        return component.name
    if component is None or is_dataclass(component):
        return repr(component)
    return getattr(component, "__qualname__", type(component).__qualname__)


def _truncate_texts(
    texts: list, tokenizer: Tokenizer | None, max_tokens: int
) -> tuple[list, list]:
    results = [
        (
            (None, text)
            if text is None or tokenizer is None
            else tokenizer.cut(text, max_tokens)
        )
        for text in texts
    ]
    return [count for count, _ in results], [prefix for _, prefix in results]
