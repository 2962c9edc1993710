"""An embedding model trained on the scraped pages using latent semantic analysis (LSA).

A text is embedded by projecting its TF-IDF weights onto the top singular vectors of the corpus
(Deerwester et al., 1990). These are computed by randomised subspace iteration (Halko et al., 2011)
in a fixed number of distributed passes. Co-occurring words get similar vectors, so two companies in
the same industry get similar embeddings even if they share few words.

Terms are hashed into a fixed number of buckets (``slots``), so no word is dropped however large the
vocabulary is. Scripts without spaces also contribute character bigrams.
"""

import re
import zlib
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from hashlib import sha256
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

from sitevec.functions.vectors import DIMS
from sitevec.operators.batches import aggregate_matrix, to_matrix, to_packed
from sitevec.schemas import LONG, make_struct

# This bucket count caps the model size at 64 MB.
N_HASH_BUCKETS = 32_768
POWER_ITERATIONS = 3

BUCKET_SCHEMA = make_struct(
    slot=LONG, n_slots=LONG, idf=DoubleType(), vector=BinaryType()
)

_WORD = re.compile(r"\w+")

# Thai, Lao, Tibetan, Burmese, Khmer, kana and Han.
_UNSPACED_SCRIPT_CHAR = (
    r"[\u0e00-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003ffff]"
)
_UNSPACED_BIGRAM = re.compile(f"(?=({_UNSPACED_SCRIPT_CHAR}{{2}}))")


@dataclass(frozen=True, eq=False)
class TopicModel:
    """LSA model for an ``Embedder``: the non-empty hash buckets with their IDF and vectors."""

    n_slots: int
    slots: np.ndarray
    idf: np.ndarray
    vectors: np.ndarray

    @cached_property
    def name(self) -> str:
        """A unique name for this fitted model, derived from a hash of its vectors."""
        return f"topics-{sha256(self.vectors.tobytes()).hexdigest()[:16]}"

    def __call__(self, texts: Sequence[str]) -> list[np.ndarray | None]:
        return [self._embed(text) if text.strip() else None for text in texts]

    def weigh(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of a text's known buckets and their L2-normalised TF-IDF weights."""
        counts = Counter(map(self._numbers.get, _hash_terms(text, self.n_slots)))
        counts.pop(None, None)
        indices = np.fromiter(counts, np.int64, len(counts))
        weights = (
            1 + np.log(np.fromiter(counts.values(), float, len(counts)))
        ) * self.idf[indices]
        return indices, weights / (np.sqrt(np.square(weights).sum()) or 1.0)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the model as a DataFrame with one row per non-empty hash bucket."""
        n_slots_values = np.full(len(self.slots), self.n_slots)
        columns = [self.slots, n_slots_values, self.idf, to_packed(self.vectors)]
        return spark.createDataFrame(
            pa.table(columns, BUCKET_SCHEMA.names), BUCKET_SCHEMA
        )

    @classmethod
    def from_frame(cls, model_df: DataFrame) -> "TopicModel":
        """Load a model from the output of ``to_frame``."""
        table = model_df.toArrow().sort_by("slot")
        buckets = table["slot"].to_numpy()
        idf = table["idf"].to_numpy()
        if not table.num_rows:
            return cls(N_HASH_BUCKETS, buckets, idf, np.zeros((0, DIMS)))
        return cls(
            table["n_slots"][0].as_py(), buckets, idf, to_matrix(table["vector"])
        )

    @cached_property
    def _numbers(self) -> dict[int, int]:
        return {bucket: index for index, bucket in enumerate(self.slots.tolist())}

    def _embed(self, text: str) -> np.ndarray:
        indices, weights = self.weigh(text)
        return np.einsum("i,ij->j", weights, self.vectors[indices])


def fit_topic_model(
    df: DataFrame,
    text_col: str,
    dims: int = DIMS,
    seed: int = 0,
    n_slots: int = N_HASH_BUCKETS,
) -> TopicModel:
    """Fit the model to a column of untruncated, non-null texts. The input is read several times."""
    texts = df.select(F.col(text_col).alias("text"))
    buckets, idf = _compute_bucket_idf(texts, n_slots)
    vectors = np.zeros((len(buckets), dims))
    if len(buckets):
        subspace = np.random.default_rng(seed).standard_normal(
            (len(buckets), min(dims, len(buckets)))
        )
        for _ in range(POWER_ITERATIONS):
            basis = _orthonormal_basis(subspace)
            subspace = _multiply_by_gram_matrix(
                texts, TopicModel(n_slots, buckets, idf, basis)
            )
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ subspace)
        # Scale each component by its singular value so that topics outweigh incidental words.
        components = basis @ (eigenvectors * np.sqrt(np.maximum(eigenvalues, 0)))
        vectors[:, : len(eigenvalues)] = components[:, ::-1]
    return TopicModel(n_slots, buckets, idf, vectors)


def _hash_terms(text: str, n_slots: int) -> list[int]:
    """Return the hash bucket of each term. Symbol-only text is split on whitespace instead."""
    terms = (_WORD.findall(text.lower()) or text.split()) + _UNSPACED_BIGRAM.findall(
        text
    )
    return [zlib.crc32(term.encode()) % n_slots for term in terms]


def _compute_bucket_idf(
    texts: DataFrame, n_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-empty hash buckets and their inverse document frequencies.

    A bucket that occurs in only one document links it to no other, so it gets the minimum IDF.
    """

    def add_doc_freqs(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        for text in batch["text"].to_pylist():
            acc[list({*_hash_terms(text, n_slots)})] += 1

    doc_freqs = aggregate_matrix(texts, add_doc_freqs, (n_slots, 1))[:, 0]
    n_docs = texts.count()
    buckets = np.flatnonzero(doc_freqs)
    return buckets, np.log(
        (n_docs + 1) / np.where(doc_freqs > 1, doc_freqs, n_docs)[buckets]
    )


def _multiply_by_gram_matrix(texts: DataFrame, model: TopicModel) -> np.ndarray:
    """Compute ``A.T @ A @ model.vectors``, where ``A`` is the TF-IDF matrix of all texts."""
    broadcast_model = texts.sparkSession.sparkContext.broadcast(model)

    def add_batch(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        for sparse_rows in batched(
            map(broadcast_model.value.weigh, batch["text"].to_pylist()), 32
        ):
            active_indices = np.unique(
                np.concatenate([indices for indices, _ in sparse_rows])
            )
            block = np.zeros((len(sparse_rows), len(active_indices)))
            for row, (indices, weights) in zip(block, sparse_rows):
                row[np.searchsorted(active_indices, indices)] = weights
            acc[active_indices] += block.T @ (
                block @ broadcast_model.value.vectors[active_indices]
            )

    product = aggregate_matrix(texts, add_batch, model.vectors.shape)
    broadcast_model.unpersist()
    return product


def _orthonormal_basis(matrix: np.ndarray) -> np.ndarray:
    """Return an orthonormal basis of the column space, dropping numerically negligible directions."""
    eigenvalues, eigenvectors = np.linalg.eigh(matrix.T @ matrix)
    is_significant = eigenvalues > eigenvalues[-1] * 1e-12
    return matrix @ (
        eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    )
