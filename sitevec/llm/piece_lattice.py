"""A SentencePiece model as a max-plus lattice, with Viterbi search vectorised over many chunks.

A unigram model's encoding is the path of pieces with the highest total score. A BPE model's
encoding is the unique path on which every adjacent pair of pieces, re-encoded in isolation, yields
the same pair (Berglund and van der Merwe, NCMA 2023). Weighting all other transitions as negative
infinity makes that the best path too, so one search handles both model types.

The state at a chunk boundary is the piece that covers the preceding character. Adjacent chunks
enumerate these states identically from their small shared context.

All paths converge between two characters that are never adjacent within a piece. A *word* is the
text between two such positions, so scripts without spaces also split into short words.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import chain, pairwise, starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

# The symbol SentencePiece uses to represent a space.
SPACE_MARKER = "▁"

# Total text per Viterbi sweep. Long texts need a larger batch to amortise the per-step overhead.
MAX_SWEEP_WORD_BYTES = 1 << 19
MAX_SWEEP_CHUNK_CHARS = 1 << 22

# Batch size for word splitting, which uses many times the input size in memory.
SPLIT_CHARS = 1 << 20

_PIECE = ModelProto.SentencePiece

# Outside the Unicode range, so no piece can span two texts in a sweep.
_SEPARATOR_CODE = 0x110000
_CODE_POINT_BITS = 21

# Fibonacci hashing: the 64-bit golden ratio is an odd multiplier that mixes bits well.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Chunk(NamedTuple):
    """A slice of normalised text, with context of up to the maximum piece length on each side."""

    before: str
    body: str
    after: str


class LatticeState(NamedTuple):
    """A piece and its offsets within a chunk's text, including context."""

    piece: int
    start: int
    end: int


class ViterbiSweep(NamedTuple):
    """Concatenated texts, with the score and last piece of the best path to each position."""

    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    score: np.ndarray
    last: np.ndarray


class Lattice:
    """A model's vocabulary and the best-path search over its pieces.

    Piece prefixes are assigned ids following the model's own. The unknown piece id represents
    both a byte-fallback character and the start or end of a text.
    """

    def __init__(self, model_bytes: bytes) -> None:
        model = ModelProto.FromString(model_bytes)
        if not _is_supported_model(model):
            raise ValueError(
                "need a unigram or BPE model of learned pieces, with byte fallback"
            )
        self._processor = SentencePieceProcessor(model_proto=model_bytes)
        self.adds_space = model.normalizer_spec.add_dummy_prefix
        self.id_type = np.min_scalar_type(len(model.pieces))
        surfaces = list(map(_surface_bytes, model.pieces))
        # Decoded bytes for each id, plus a trailing empty entry for out-of-range ids.
        self.surfaces = pa.array([*surfaces, b""])
        normal_mask = [piece.type == _PIECE.NORMAL for piece in model.pieces]
        pieces = [
            surface.decode() if is_normal else ""
            for surface, is_normal in zip(surfaces, normal_mask)
        ]
        prefixes = {piece[:end] for piece in pieces for end in range(1, len(piece))}
        self._texts = pieces + sorted(prefixes - set(pieces))
        self._numbers = {
            text: text_id for text_id, text in enumerate(self._texts) if text
        }
        self._scores = {
            text: piece.score for text, piece in zip(pieces, model.pieces) if text
        }
        self._weights = np.array(
            [self._scores.get(text, -np.inf) for text in self._texts]
        )
        self._lengths = np.array([len(text) or 1 for text in self._texts])
        self._unknown = self._processor.unk_id()
        self._weights[self._unknown] = min(self._scores.values()) - 10
        self._byte_ids = np.array(
            [self._processor[f"<0x{byte:02X}>"] for byte in range(256)]
        )
        self._merging = model.trainer_spec.model_type == TrainerSpec.BPE
        self._extended, self._apart = _MemoizedFunction(
            self._extend, 20
        ), _MemoizedFunction(self._stay_apart, 21)
        self.longest = int(self._lengths.max())
        # Byte pairs that can be adjacent within a piece or a multi-byte UTF-8 character.
        self._joins = np.tile(np.arange(256) >> 6 == 0b10, (256, 1))
        for pair in {pair for piece in pieces for pair in pairwise(piece.encode())}:
            self._joins[pair] = True

    def normalize(self, content: bytes) -> str:
        """Apply the model's normalisation to UTF-8 text, keeping plain spaces."""
        return self._processor.normalize(content.decode(errors="replace")).replace(
            SPACE_MARKER, " "
        )

    def edges(self, body: str) -> str:
        """Trim a chunk body to its first and last words, plus one adjacent character each.

        The inner words only add a constant to the transfer matrix, so the best path is unaffected.
        """
        words, _ = self._split_words([body])
        if len(words) < 4:
            return body
        return body[: len(words[0].as_py()) + 1] + body[-len(words[-1].as_py()) - 1 :]

    def transfers(self, chunks: Sequence[Chunk]) -> list[np.ndarray]:
        """Return each chunk's transfer matrix of best scores from entry states to exit states."""
        boundaries = {chunk: self._survey(chunk) for chunk in set(chunks)}
        searches = [
            (text, entry, exits)
            for text, entries, exits in boundaries.values()
            for entry in entries
        ]
        batches = _batch_slices(
            [len(text) for text, _, _ in searches], MAX_SWEEP_CHUNK_CHARS
        )
        rows = chain.from_iterable(
            self._exit_scores(searches[batch]) for batch in batches
        )
        matrices = {
            chunk: [next(rows) for _ in entries]
            for chunk, (_, entries, _) in boundaries.items()
        }
        return [np.array(matrices[chunk]) for chunk in chunks]

    def between(self, chunk: Chunk, entry_state: int, exit_state: int) -> str:
        """Return the text from the end of a chunk's entry piece to the end of its exit piece."""
        text, entries, exits = self._survey(chunk)
        return text[entries[entry_state].end : exits[exit_state].end]

    def backtrace(self, texts: Sequence[str]) -> pa.ListArray:
        """Return the token ids on the best path through each normalised text."""
        batches = _batch_slices(list(map(len, texts)), SPLIT_CHARS)
        return pa.concat_arrays([self._trace_words(texts[batch]) for batch in batches])

    def _trace_words(self, texts: Sequence[str]) -> pa.ListArray:
        """Backtrace one batch of texts, encoding each distinct word only once."""
        words, word_offsets = self._split_words(texts)
        encoded = words.dictionary_encode()
        batches = _batch_slices(
            pc.binary_length(encoded.dictionary), MAX_SWEEP_WORD_BYTES
        )
        word_batches = (
            encoded.dictionary[batch].to_numpy(False).tolist() for batch in batches
        )
        ids = pa.concat_arrays(map(self._trace, word_batches)).take(encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(word_offsets), ids.values)

    def _split_words(self, texts: Sequence[str]) -> tuple[pa.Array, np.ndarray]:
        """Return all words, and the index of each text's first word followed by the word count."""
        utf8_texts = [text.encode() for text in texts]
        text_offsets = np.cumsum([0, *map(len, utf8_texts)])
        data = np.frombuffer(b"".join(utf8_texts), np.uint8)
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1:-1] = ~self._joins[data[:-1], data[1:]]
        is_word_start[text_offsets] = True
        offsets = np.flatnonzero(is_word_start)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)
        return words, np.searchsorted(offsets, text_offsets)

    def _exit_scores(
        self, searches: list[tuple[str, LatticeState, list[LatticeState]]]
    ) -> Iterator[np.ndarray]:
        sweep = self._sweep(
            *zip(*((text[entry.end :], entry.piece) for text, entry, _ in searches))
        )
        for (_, entry, exits), start in zip(searches, sweep.starts):
            pieces, exit_starts, _ = np.array(exits).T
            scores = self._step(
                sweep, start + np.maximum(exit_starts - entry.end, 0), pieces
            )
            yield np.where(exit_starts < entry.end, -np.inf, scores)

    def _trace(self, texts: list[str]) -> pa.ListArray:
        sweep = self._sweep(texts, self._unknown)
        is_piece_end, positions, starts = (
            np.zeros(len(sweep.codes), bool),
            sweep.ends,
            sweep.starts,
        )
        while (unfinished := positions > starts).any():
            positions, starts = positions[unfinished], starts[unfinished]
            is_piece_end[positions] = True
            positions = positions - self._lengths[sweep.last[positions]]
        positions = np.flatnonzero(is_piece_end)
        pieces = sweep.last[positions]
        counts = np.ones(len(positions), int)
        fallback_bytes = [
            chr(code).encode()
            for code in sweep.codes[positions[pieces == self._unknown] - 1]
        ]
        counts[pieces == self._unknown] = list(map(len, fallback_bytes))
        ids = np.repeat(pieces, counts)
        ids[ids == self._unknown] = self._byte_ids[list(b"".join(fallback_bytes))]
        piece_offsets = np.searchsorted(
            positions, np.append(sweep.starts, len(sweep.codes))
        )
        return pa.ListArray.from_arrays(
            np.append(0, counts.cumsum())[piece_offsets], ids
        )

    def _sweep(
        self, texts: Sequence[str], entry_pieces: Sequence[int] | int
    ) -> ViterbiSweep:
        """Run the Viterbi forward pass on all texts at once, trying every piece at each position."""
        lengths = np.fromiter(map(len, texts), int, len(texts))
        ends = np.cumsum(lengths + 1) - 1
        codes = np.frombuffer(
            " ".join([*texts, ""]).encode("utf-32-le"), np.int32
        ).copy()
        initial_scores = np.full(len(codes), -np.inf)
        sweep = ViterbiSweep(
            codes, ends - lengths, ends, initial_scores, np.zeros_like(codes)
        )
        codes[ends], sweep.score[sweep.starts], sweep.last[sweep.starts] = (
            _SEPARATOR_CODE,
            0,
            entry_pieces,
        )
        frontier = sweep.starts
        while len(frontier := frontier[codes[frontier] != _SEPARATOR_CODE]):
            positions = frontier
            prefixes = np.full(len(frontier), self._unknown)
            length = 0
            while len(positions):
                prefixes = self._extended(prefixes, codes[positions + length])
                length = length + 1
                is_known = prefixes != self._unknown
                is_piece = (is_known | (length == 1)) & (
                    self._weights[prefixes] > -np.inf
                )
                origins = positions[is_piece]
                pieces = prefixes[is_piece]
                scores = self._step(sweep, origins, pieces)
                improved = np.flatnonzero(scores > sweep.score[origins + length])
                targets = origins[improved] + length
                sweep.score[targets], sweep.last[targets] = (
                    scores[improved],
                    pieces[improved],
                )
                positions = positions[is_known]
                prefixes = prefixes[is_known]
            frontier = frontier + 1
        return sweep

    def _step(
        self, sweep: ViterbiSweep, positions: np.ndarray, pieces: np.ndarray
    ) -> np.ndarray:
        """Score the best path to each position after extending it with the corresponding piece."""
        scores = sweep.score[positions] + self._weights[pieces]
        if self._merging:
            return np.where(self._apart(sweep.last[positions], pieces), scores, -np.inf)
        return scores

    def _survey(
        self, chunk: Chunk
    ) -> tuple[str, list[LatticeState], list[LatticeState]]:
        """Return a chunk's text including context, its entry states and its exit states."""
        text = "".join(chunk)
        body_end = len(chunk.before) + len(chunk.body)
        return text, self._states(text, len(chunk.before)), self._states(text, body_end)

    def _states(self, text: str, boundary: int) -> list[LatticeState]:
        if boundary in (0, len(text)):
            return [LatticeState(self._unknown, boundary, boundary)]
        return [
            LatticeState(self._numbers[text[start:end]], start, end)
            for start in range(max(0, boundary - self.longest), boundary)
            for end in range(boundary, min(start + self.longest, len(text)) + 1)
            if text[start:end] in self._scores
        ] or [LatticeState(self._unknown, boundary - 1, boundary)]

    def _extend(self, prefix_id: int, code_point: int) -> int:
        """Return the id of a prefix extended by one character, or the unknown id if it has none."""
        extended = (
            self._texts[prefix_id] + chr(code_point)
            if code_point != _SEPARATOR_CODE
            else ""
        )
        return self._numbers.get(extended, self._unknown)

    def _stay_apart(self, left_id: int, right_id: int) -> bool:
        """Return whether BPE-merging the characters of two pieces reproduces the same two pieces."""
        expected = list(filter(None, (self._texts[left_id], self._texts[right_id])))
        symbols = list("".join(expected))
        while len(symbols) > 1:
            scores = [
                self._scores.get(left + right, -np.inf)
                for left, right in pairwise(symbols)
            ]
            if (best_score := max(scores)) == -np.inf:
                break
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return symbols == expected


class _MemoizedFunction:
    """A function of two small integers, vectorised and memoised in a fixed-size hash table."""

    def __init__(self, func: Callable[[int, int], int], table_bits: int) -> None:
        self._function = func
        self._shift = 64 - table_bits
        self._filled = 0
        self._keys = np.full(1 << table_bits, -1)
        self._values = np.zeros(1 << table_bits, np.int32)

    def __call__(self, firsts: np.ndarray, seconds: np.ndarray) -> np.ndarray:
        if self._filled + len(firsts) > 0.7 * len(self._keys):
            self._keys[:], self._filled = -1, 0
        keys = firsts.astype(np.int64) << _CODE_POINT_BITS | seconds
        slots = (keys.view(np.uint64) * _HASH_MULTIPLIER >> self._shift).view(np.int64)
        pending = np.flatnonzero(self._keys[slots] != keys)
        while len(pending):
            to_insert = pending[self._keys[slots[pending]] < 0]
            for slot, key in dict(
                zip(slots[to_insert].tolist(), keys[to_insert].tolist())
            ).items():
                self._values[slot] = self._function(*divmod(key, 1 << _CODE_POINT_BITS))
                self._keys[slot], self._filled = key, self._filled + 1
            pending = pending[self._keys[slots[pending]] != keys[pending]]
            slots[pending] = (slots[pending] + 1) % len(self._keys)
        return self._values[slots]


def _batch_slices(sizes: Sequence[int], batch_size: int) -> Iterator[slice]:
    """Return slices of consecutive texts whose sizes each sum to roughly ``batch_size``."""
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes) // batch_size)) + 1
    return starmap(slice, pairwise([0, *boundaries, len(sizes)]))


def _is_supported_model(model: ModelProto) -> bool:
    normal_pieces = {
        piece.piece for piece in model.pieces if piece.type == _PIECE.NORMAL
    }
    return (
        model.trainer_spec.model_type in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
        and model.trainer_spec.byte_fallback
        and not any(
            piece.type in (_PIECE.USER_DEFINED, _PIECE.UNUSED) for piece in model.pieces
        )
        and not model.trainer_spec.treat_whitespace_as_suffix
        and normal_pieces.issuperset("".join(normal_pieces))
    )


def _surface_bytes(piece: ModelProto.SentencePiece) -> bytes:
    if piece.type == _PIECE.BYTE:
        return bytes.fromhex(piece.piece[3:5])
    surface = {_PIECE.CONTROL: "", _PIECE.UNKNOWN: " ⁇ "}.get(piece.type, piece.piece)
    return surface.replace(SPACE_MARKER, " ").encode()


@lru_cache(maxsize=2)
def load_lattice(model_bytes: bytes) -> Lattice:
    """Build the lattice for a serialised model, cached per process."""
    return Lattice(model_bytes)
