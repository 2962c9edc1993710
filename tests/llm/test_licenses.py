"""Tests for license scanning against a naive reference search."""

import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from sitevec.llm import jobs
from sitevec.llm.license_templates import LICENSE_NOTICES
from sitevec.llm.licenses import scan_licenses
from sitevec.llm.suffix_automaton import SuffixAutomaton
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    kept_clashes,
    generate_text,
    read,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_rows_equal, rows

LICENSE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


def plain_search(doc):
    lowered = (doc["text"] or "").encode().lower().decode()
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    matches = [
        (start, label)
        for phrase, label in LICENSE_PHRASES.items()
        for start in range(len(words))
        if words[start : start + phrase.count(" ") + 1] == phrase.split()
    ]
    return {
        "doc_id": doc["doc_id"],
        "n_words": len(words),
        "n_base": len(matches),
        "first_word": min(matches, default=[None])[0],
        "last_word": max(matches, default=[None])[0],
        "base_labels": ",".join(sorted({label for _, label in matches})),
    }


def test_finds_license_names_at_any_position(spark, sample, tmp_path):
    edge_cases = [
        None,
        "",
        "mit MIT_license; mit\nLICENSE apache-license, general general public license",
        "émit license, MİT License, mit licenses, mit license, public license",
        "x " * 32_767 + "General Public License " * 30_000,
        *(notice for _, notice in LICENSE_NOTICES),
    ]
    sample_docs = [
        (doc["doc_id"], doc["text"]) for doc in read(sample.dir, "documents")
    ]
    records = [
        *sample_docs,
        *enumerate(edge_cases),
        (2, edge_cases[2]),
        (None, edge_cases[2]),
    ]
    data_dir = write_corpus(spark, tmp_path, documents=(DOCUMENTS_SCHEMA, records))
    expected = list(map(plain_search, read(data_dir, "documents")))
    actual = rows(jobs.scan_document_licenses(spark, data_dir).drop("spans"))
    assert_rows_equal(
        [{name: row[name] for name in expected[0]} for row in actual], expected
    )
    for row in actual:
        assert set(row["base_labels"].split(",")) - {""} <= set(
            row["labels"].split(",")
        )
        assert 0 <= row["score"] <= 1


def test_matches_are_chained_across_edits(spark):
    notice = dict(LICENSE_NOTICES)["mit"]
    # The notice is deliberately reworded, truncated and scrambled.
    reworded = (
        notice.replace("any person", "anybody at all").replace("merge,", "").upper()
    )
    texts = [
        f"{generate_text(50, 0)}\n# "
        + reworded.replace("\n", "\n# ")
        + f"\n{generate_text(50, 1)}",
        " ".join(notice.split()[:20]),
        " ".join(reversed(notice.split())),
        f"{notice} {notice}",
        dict(LICENSE_NOTICES)["gpl"],
    ]
    scanned_df = scan_licenses(
        with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, enumerate(texts)))
    )
    edited, truncated, scrambled, repeated, gpl = rows(scanned_df.orderBy("doc_id"))
    [span] = edited["spans"]
    assert (span["start"], span["end"]) == (50, edited["n_words"] - 50)
    assert span["matched"] == span["template_end"] - 3 and span["template_start"] == 0
    assert (
        edited["labels"] == ["mit"]
        and 0.9 < edited["score"] < 1
        and kept_clashes(edited)
    )
    assert truncated["labels"] == [] and 0.1 < truncated["score"] < 0.3
    assert (scrambled["spans"], scrambled["score"]) == ([], 0)
    assert [span["coverage"] for span in repeated["spans"]] == [1, 1]
    assert gpl["labels"] == ["gpl"]


@pytest.mark.parametrize(
    "label, last_of_opening, ending",
    [
        ("bsd", "with the distribution.", "POSSIBILITY OF SUCH DAMAGE."),
        ("gpl", "for more details.", "<https://www.gnu.org/licenses/>."),
        ("isc", "in all copies.", "PERFORMANCE OF THIS SOFTWARE."),
        ("lgpl", "for more details.", "02110-1301 USA"),
        ("mit", "portions of the Software.", "DEALINGS IN THE SOFTWARE."),
        ("unlicense", "by any means.", "<https://unlicense.org/>"),
    ],
)
def test_only_complete_notice_has_full_coverage(spark, label, last_of_opening, ending):
    notice = dict(LICENSE_NOTICES)[label]
    texts = [notice, "".join(notice.partition(last_of_opening)[:2])]
    complete, partial = rows(
        scan_licenses(table(spark, DOCUMENTS_SCHEMA, enumerate(texts))).orderBy(
            "doc_id"
        )
    )
    assert 0 < partial["spans"][0]["coverage"] < 0.8 and notice.endswith(ending)
    assert (
        complete["spans"][0]["coverage"] == 1
        and complete["spans"][0]["end"] == complete["n_words"]
    )


def test_distinguishes_bsd_variants_regardless_of_copyright_holder(spark):
    # The copyright holder's name is fictional.
    texts = [
        text.replace("the copyright holder", "Acme")
        for label, text in LICENSE_NOTICES
        if label == "bsd"
    ]
    clauses = [("to endorse" in text, "All advertising" in text) for text in texts]
    assert clauses == [(False, False), (True, False), (True, True)]
    actual = rows(scan_licenses(table(spark, DOCUMENTS_SCHEMA, enumerate(texts))))
    for row in actual:
        [span] = row["spans"]
        assert (span["start"], span["end"]) == (0, row["n_words"]) and span[
            "coverage"
        ] > 0.95
    assert len({row["spans"][0]["template"] for row in actual}) == 3


@pytest.mark.parametrize("templates", [[], [("blank", "..."), ("own", "House Rules")]])
def test_custom_templates_and_empty_input(spark, templates):
    [row] = rows(
        scan_licenses(
            table(spark, DOCUMENTS_SCHEMA, [(1, "See house rules.")]), templates
        )
    )
    assert row["labels"] == [label for label, _ in templates[1:]]
    assert scan_licenses(table(spark, DOCUMENTS_SCHEMA, []), templates).collect() == []


@given(st.lists(st.text("abc", max_size=12), max_size=4), st.text("abcd", max_size=30))
def test_matching_statistics_and_end_positions_match_brute_force(sequences, text):
    automaton = SuffixAutomaton(sequences)
    matches_by_end = {
        end: (state, length)
        for end, state, length in automaton.matching_statistics(text)
    }
    for end in range(1, len(text) + 1):
        matching_suffixes = [
            text[s:end]
            for s in range(end)
            if any(text[s:end] in sequence for sequence in sequences)
        ]
        assert (end in matches_by_end) == bool(matching_suffixes)
        if matching_suffixes:
            state, length = matches_by_end[end]
            assert length == len(matching_suffixes[0])
            assert sorted(automaton.ends[state]) == [
                (sequence_index, position)
                for sequence_index, sequence in enumerate(sequences)
                for position in range(len(sequence) + 1)
                if sequence[:position].endswith(matching_suffixes[0])
            ]
