"""Tokenizers that count tokens and truncate text to a model's token limit."""

import base64
import os
import re
from dataclasses import dataclass
from functools import cache
from itertools import pairwise
from pathlib import Path
from typing import Protocol

import tiktoken

# Standard byte-level BPE pre-tokenization pattern. Trailing whitespace is matched in one step.
BYTE_BPE_PATTERN = (
    r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
)

_LONG_WHITESPACE_CHARS = 100_000
_WHITESPACE_RUN = re.compile(r"[^\S\x1c-\x1f]{2,}")


class Tokenizer(Protocol):
    """Tokenizer interface used by the jobs. Implementations must be picklable."""

    def cut(self, text: str, max_tokens: int) -> tuple[int, str]:
        """Return the token count of the full text, and the text truncated to ``max_tokens``."""


@dataclass(frozen=True)
class BpeTokenizer:
    """Byte-level BPE tokenizer, loaded once per worker. Special tokens are treated as plain text.

    ``vocabulary`` is the name of a ``tiktoken`` encoding, the path of a ``.tiktoken`` rank file
    available on every executor, or the name of such a file in the executors' ``$TOKENIZER_DIR``.
    """

    vocabulary: str = "byte_bpe_50k"

    @property
    def name(self) -> str:
        """The vocabulary name, without its directory or file extension."""
        return Path(self.vocabulary).name.removesuffix(".tiktoken")

    def cut(self, text: str, max_tokens: int) -> tuple[int, str]:
        encoding = _load_encoding(self.vocabulary)
        tokens = []
        for chunk in _split_at_long_whitespace(text):
            tokens += encoding.encode_ordinary(chunk)
        within_limit = len(tokens) <= max_tokens
        return len(tokens), (
            text if within_limit else encoding.decode(tokens[:max_tokens])
        )


@dataclass(frozen=True)
class WordTokenizer:
    """Whitespace tokenizer, for models whose vocabulary is not available."""

    def cut(self, text: str, max_tokens: int) -> tuple[int, str]:
        words = text.split()
        return len(words), (
            text if len(words) <= max_tokens else " ".join(words[:max_tokens])
        )


def _split_at_long_whitespace(text: str) -> list[str]:
    """Split before the last character of each very long whitespace run, which is a token boundary.

    In the middle of a text, such a run would overflow the stack in the regex lookahead.
    """
    if len(text) < _LONG_WHITESPACE_CHARS:
        return [text]
    spans = (match.span() for match in _WHITESPACE_RUN.finditer(text))
    splits = [
        end - 1
        for start, end in spans
        if end - start >= _LONG_WHITESPACE_CHARS and end < len(text)
    ]
    return [text[start:end] for start, end in pairwise([0, *splits, len(text)])]


@cache
def _load_encoding(vocabulary: str) -> tiktoken.Encoding:
    if vocabulary in tiktoken.list_encoding_names():
        return tiktoken.get_encoding(vocabulary)
    path = vocabulary
    if not path.endswith(".tiktoken"):
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"set TOKENIZER_DIR on the executors to find {vocabulary}.tiktoken"
            )
        path = f"{os.environ['TOKENIZER_DIR']}/{vocabulary}.tiktoken"
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        vocabulary, pat_str=BYTE_BPE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
