"""Embedding models that need no training or external service.

Both use signed feature hashing (Weinberger et al., ICML 2009). They measure lexical overlap rather
than semantic similarity, and both return None for empty or whitespace-only text.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from hashlib import md5

import numpy as np

from sitevec.functions.vectors import DIMS

# Fibonacci hashing multiplier: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class WordHashModel:
    """Bag-of-words model keyed on the first 32 bits of each word's MD5. Ignores order and spacing."""

    dims: int = DIMS

    def __call__(self, texts: Sequence[str]) -> list[np.ndarray | None]:
        hashes_per_text = (
            np.fromiter(map(_word_hash, text.split()), np.int64) for text in texts
        )
        return [
            _signed_counts(hashes, self.dims) if len(hashes) else None
            for hashes in hashes_per_text
        ]


@dataclass(frozen=True)
class GramHashModel:
    """Counts byte n-grams of length ``width``, so it also supports scripts without spaces."""

    dims: int = DIMS
    width: int = 6

    def __call__(self, texts: Sequence[str]) -> list[np.ndarray | None]:
        return [self._embed(text) if text.strip() else None for text in texts]

    def _embed(self, text: str) -> np.ndarray:
        padding = b"\xff" * (self.width - 1)
        data = np.frombuffer(padding + text.encode() + padding, np.uint8)
        hashes = np.zeros(len(data) - len(padding), np.uint64)
        for offset in range(self.width):
            hashes = (hashes ^ data[offset : offset + len(hashes)]) * _HASH_MULTIPLIER
        return _signed_counts((hashes >> 32).astype(np.int64), self.dims)


@lru_cache(maxsize=1 << 18)
def _word_hash(word: str) -> int:
    return int.from_bytes(md5(word.encode(), usedforsecurity=False).digest()[:4])


def _signed_counts(hashes: np.ndarray, dims: int) -> np.ndarray:
    """Count 32-bit hashes in buckets of ``hash % dims``, using the top bit as the sign."""
    return np.bincount(hashes % dims, np.where(hashes < 1 << 31, 1.0, -1.0), dims)
