"""Detect licence notices, including reflowed, commented-out or partly reworded ones.

Each text is streamed once through a suffix automaton of all templates, which gives the longest
template substring ending at each word. Long matches that appear in the same order in the text and
in a template are chained into a span. The scan needs no shuffle, and its cost per word is
independent of the number of templates.
"""

import pickle
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DoubleType

from sitevec.llm.frames import MAX_BROADCAST_BYTES, with_struct_fields
from sitevec.llm.license_templates import TEMPLATES
from sitevec.llm.suffix_automaton import SuffixAutomaton
from sitevec.llm.texts import iter_text_chunks, iter_utf8_values
from sitevec.schemas import INT, LONG, STRING, make_struct

# Word offsets are zero-based and end offsets are exclusive.
SPAN_SCHEMA = make_struct(
    start=LONG,
    end=LONG,
    template=INT,
    template_start=INT,
    template_end=INT,
    matched=INT,
    label=STRING,
    coverage=DoubleType(),
)
SCAN_RESULT_SCHEMA = make_struct(n_words=LONG, spans=ArrayType(SPAN_SCHEMA))

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALISATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()


class Span(NamedTuple):
    start: int
    end: int
    template: int
    template_start: int
    template_end: int
    matched: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    text_col: str = "text",
    min_match: int = 6,
    max_gap: int = 16,
    min_coverage: float = 0.6,
) -> DataFrame:
    """Add ``n_words, spans, labels, score`` by matching ``(label, text)`` templates.

    Words are runs of ASCII alphanumerics and non-ASCII characters, with A-Z lowercased. A template
    shorter than ``min_match`` words produces a span wherever it matches in full. For longer
    templates, matches of at least ``min_match`` words are chained across gaps of up to ``max_gap``
    words, and overlaps are resolved in favour of the chain with the most matched words. A span's
    ``coverage`` is the fraction of its template matched. ``labels`` holds the sorted, distinct
    labels of spans that reach ``min_coverage``, and ``score`` is the maximum coverage.

    Rows are scanned independently and never truncated, so duplicate rows get identical results.
    Null or empty text yields no words, spans or labels, and a score of 0.
    """
    template_words = [
        template_text.encode().translate(_NORMALISATION_TABLE).split()
        for _, template_text in templates
    ]
    labels, template_lengths = [label for label, _ in templates], list(
        map(len, template_words)
    )
    if (
        len(pickle.dumps(automaton := SuffixAutomaton(template_words)))
        > MAX_BROADCAST_BYTES
    ):
        raise ValueError(
            "too much template text to broadcast: scan for some templates at a time"
        )
    automaton_bc = docs.sparkSession.sparkContext.broadcast(automaton)

    def scan_text(content: bytes) -> tuple[int, list[tuple]]:
        n_words = 0

        def iter_words() -> Iterator[bytes]:
            nonlocal n_words
            for chunk in iter_text_chunks(content.translate(_NORMALISATION_TABLE)):
                n_words += len(chunk_words := chunk.split())
                yield from chunk_words

        marker_spans, matches = _find_matches(
            automaton_bc.value, iter_words(), template_lengths, min_match
        )
        spans = sorted(
            marker_spans
            + _suppress_overlapping_chains(_chain_matches(matches, max_gap))
        )
        return n_words, [
            (*s, labels[s.template], s.matched / template_lengths[s.template])
            for s in spans
        ]

    def scan_batch(texts: pa.Array) -> pa.StructArray:
        return pa.array(
            list(map(scan_text, iter_utf8_values(texts))),
            to_arrow_type(SCAN_RESULT_SCHEMA),
        )

    qualifying_spans = F.filter("spans", lambda span: span["coverage"] >= min_coverage)
    return with_struct_fields(
        docs, SCAN_RESULT_SCHEMA, scan_batch, F.col(text_col)
    ).withColumns(
        {
            "labels": F.sort_array(F.array_distinct(qualifying_spans["label"])),
            "score": F.coalesce(F.array_max("spans.coverage"), F.lit(0.0)),
        }
    )


def _find_matches(
    automaton: SuffixAutomaton,
    words: Iterator[bytes],
    template_lengths: list[int],
    min_match: int,
) -> tuple[list[Span], list[Span]]:
    """Return full matches of short templates, and maximal matches of ``min_match`` words or more."""
    marker_spans, longest_by_start = [], {}
    min_length = min([min_match, *template_lengths])
    for end, state, length in automaton.matching_statistics(words):
        if length >= min_length:
            marker_spans += [
                Span(end - size, end, template, 0, size, size)
                for template, size in automaton.wholes[state]
                if size <= length and size < min_match
            ]
            if length >= min_match:
                longest_by_start[end - length] = state, length
    matches = [
        Span(
            start, start + length, template, template_end - length, template_end, length
        )
        for start, (state, length) in longest_by_start.items()
        for template, template_end in automaton.ends[state]
    ]
    return marker_spans, matches


def _chain_matches(matches: list[Span], max_gap: int) -> Iterator[Span]:
    """For each match in text order, yield the chain ending there with the most matched words."""
    active_chains: dict[int, list[Span]] = defaultdict(list)
    for match in matches:
        chains = active_chains[match.template]
        chains[:] = [chain for chain in chains if match.start - chain.end <= max_gap]
        best = match
        for chain in chains:
            gain = min(
                match.matched,
                match.end - chain.end,
                match.template_end - chain.template_end,
            )
            can_extend = (
                gain > 0 and match.template_start - chain.template_end <= max_gap
            )
            if can_extend and chain.matched + gain > best.matched:
                best = chain._replace(
                    end=match.end,
                    template_end=match.template_end,
                    matched=chain.matched + gain,
                )
        chains.append(best)
        yield best


def _suppress_overlapping_chains(chains: Iterator[Span]) -> list[Span]:
    """Select chains by most matched words, dropping any over 25% covered by those already selected."""
    selected, covered_positions = [], set()
    for chain in sorted(chains, key=lambda chain: (-chain.matched, chain)):
        positions = range(chain.start, chain.end)
        if 4 * len(covered_positions.intersection(positions)) <= len(positions):
            selected.append(chain)
            covered_positions.update(positions)
    return selected
