"""Test license matching against the edit distance of every word span. All texts are synthetic."""

import re
from itertools import combinations

import duckdb
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from caretally.llm import licenses, queries
from caretally.llm.licenses import NOTICES, Notice, NoticeFinder
from tests.comparing import sort_rows, rows_of
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, documents

WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[j] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (right_char != left_char),
                )
            )
    return row[-1]


def find_words(text: str | None) -> list[re.Match]:
    return list(WORD_PATTERN.finditer((text or "").encode().lower().decode()))


def brute_force_matches(text: str, notice: Notice) -> list[tuple]:
    words, matches = find_words(text), []
    spans = [
        (
            distance(" ".join(word[0] for word in words[start:end]), notice.phrase),
            start,
            end,
        )
        for start, end in combinations(range(len(words) + 1), 2)
    ]
    for edits, start, end in sorted(spans):
        is_disjoint = all(
            end <= other_start or start >= other_end
            for _, other_start, other_end in matches
        )
        if edits == 0 or edits <= notice.max_edits and is_disjoint:
            matches.append((edits, start, end))
    return sorted(
        (n, words[n].start(), words[end - 1].end(), edits) for edits, n, end in matches
    )


def get_actual_matches(texts: list[str], notice: Notice) -> list[list[tuple]]:
    matches_by_text = NoticeFinder([notice]).scan(pa.array(texts))[1].to_pylist()
    return [
        [(m["word"], m["start"], m["end"], m["edits"]) for m in matches]
        for matches in matches_by_text
    ]


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.text("abé", min_size=1, max_size=4), min_size=1, max_size=3),
    st.integers(0, 4),
    st.lists(st.text("abAé -\n", max_size=30), min_size=1, max_size=4),
)
def test_seeded_search_matches_brute_force(words, max_edits, texts):
    phrase = " ".join(words)
    notice = Notice("x", phrase, min(max_edits, len(phrase) - 1))
    assert get_actual_matches(texts, notice) == [
        brute_force_matches(text, notice) for text in texts
    ]


@settings(deadline=None, max_examples=200)
@given(st.sampled_from(NOTICES), st.randoms(use_true_random=False))
def test_every_notice_matches_within_max_edits(notice, rng):
    chars = list(notice.phrase)
    for _ in range(notice.max_edits):
        position = rng.randrange(len(chars) + 1)
        chars[position : position + rng.randint(0, 1)] = rng.choice(["", "e", "s", "ø"])
    text = f"See: {''.join(chars)}."
    assert (
        get_actual_matches([text], notice)
        == [brute_force_matches(text, notice)]
        != [[]]
    )


def test_notices_do_not_match_unrelated_licenses():
    labels = NoticeFinder(NOTICES).scan(
        pa.array([notice.phrase for notice in NOTICES])
    )[2]
    for notice, matched in zip(NOTICES, labels.to_pylist()):
        assert notice.label in matched and all(
            notice.label.startswith(label) for label in matched
        )


def test_spans_index_original_text_and_long_text_is_not_truncated(spark):
    texts = [
        "\N{GRINNING FACE} under the GNU  General\nPublic Licence, v3 (CC-BY_NC)",
        f"{LONG_TEXT} Apache Lisence",
        "submit licenses, acc by, cc byé",
    ]
    rows = sorted(licenses.scan_licenses(documents(spark, texts)).collect())
    snippets = [
        [text[m.start : m.end] for m in row.matches] for row, text in zip(rows, texts)
    ]
    assert snippets[0] == ["GNU  General\nPublic Licence", "CC-BY", "CC-BY_NC"]
    assert snippets[1:] == [["Apache Lisence"], []]
    assert [row.labels for row in rows] == [
        ["cc-by", "cc-by-nc", "gpl"],
        ["apache"],
        [],
    ]
    assert [row.score for row in rows] == [1, 1 - 2 / len("apache license"), 0]


@pytest.mark.parametrize("notices", [[], [Notice("x", "...")], [Notice("x", "ab", 2)]])
def test_rejects_invalid_notices(notices):
    with pytest.raises(ValueError):
        NoticeFinder(notices)


def test_edge_case_rows_and_empty_input(odd_docs, no_docs):
    result_df = licenses.scan_licenses(
        odd_docs, [Notice("one", "ONE!")], keep=odd_docs.columns
    )
    expected = [
        (n, len(find_words(text)), float(text == "One"))
        for n, text, _, _ in EDGE_CASE_ROWS
    ]
    assert rows_of(result_df, "doc_id", "n_words", "score") == sort_rows(expected)
    assert licenses.scan_licenses(no_docs).collect() == []


def test_corpus_notices_match_duckdb_reference(spark, data_dir):
    result_df = queries.license_notices(spark, data_dir)
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(queries.EXACT_NOTICES_SQL)
        assert rows_of(result_df, *expected.columns) == sort_rows(expected.fetchall())
    labels_df = result_df.filter("n_base > 0").select(
        F.split("base_labels", ","), F.split("labels", ",")
    )
    assert labels_df.count() > 10 and all(
        set(base) <= set(labels) for base, labels in labels_df.collect()
    )
