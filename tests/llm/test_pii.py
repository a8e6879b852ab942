"""Tests for PII detection and redaction. All names, numbers and secrets are synthetic."""

import hashlib
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from caretally.llm import pii, queries
from caretally.llm.pii_examples import SCHEMA, generate_synthetic_examples
from caretally.llm.pii_rules import RULE_KINDS, find_rule_spans
from tests.comparing import rows_of
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, documents

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [*"a@.-+ ()0é٣\n", "a@b.c", ".1", "256", "0255", "1.2.3.4", "+49"]
TEXT_FRAGMENTS += ["4111 1111 ", "11111111"]

# Synthetic sentences that match no training template. PII is annotated with double brackets.
ANNOTATED_EXAMPLES = (
    "Please forward the invoice to [[accounts@millbrook.example]] before Friday.",
    "Her old address, [[t.okafor_77@post.example.net]], bounces now.",
    "The login came from [[203.0.113.45]], which we had never seen.",
    "Our router reports [[2001:db8:85a3:0000:0000:8a2e:0370:7334]] as its own.",
    "You can reach the night desk on [[+44 20 7946 0958]] until six.",
    "I left a message at [[(312) 555-0172]] but nobody rang back.",
    "Text [[415.555.0119]] when you land.",
    "They charged [[5555 5555 5555 4444]] twice for one ticket.",
    "The form listed [[3782-8224-6310-0059]] under payment details.",
    "His tax file shows [[000-45-6789]] next to the signature.",
    "Yesterday Mrs. [[Halvorsen]] signed the lease.",
    "The referral was written by Dr. [[Imre Vashti]] in March.",
    "In the old script, api_key = [[9fK2mQ7xLp0Zr4Tb8Wn1Vc6Yd3Hs5Ja0]] was left in plain sight.",
    "[[Marta Quillfeather]] lives at [[14 Alder Row]] and was born on [[3 May 1984]].",
    "The 2023-2024 season drew 41,250 visitors, up 12% on the year before.",
    "Train 4471 leaves platform 9 at 18:05 and arrives at 21:40.",
    "Upgrade from 2.7.18 to 3.11.4, then restart the service.",
    "The Northern Lights Festival opens in Old Town next week.",
    "See pages 112-118 and table 4.2 for the full results.",
    "Mix 250 g of flour with 125 ml of milk and bake at 180 degrees.",
)


def reference_rule_spans(text: str) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, match: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", match)][::-1]
        luhn = sum(
            int(part) for n, digit in enumerate(digits) for part in str(digit << n % 2)
        )
        if kind == "ip":
            return max(map(int, match.split("."))) <= 255
        if kind == "card":
            return 14 <= len(digits) <= 19 and luhn % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    matches = [
        (kind, m)
        for kind, pattern in PATTERNS.items()
        for m in re.finditer(pattern, text)
    ]
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return pii.train_tagger(generate_synthetic_examples(spark))


def found_in(tagger: pii.Tagger, text: str) -> list[tuple[str, str, bool]]:
    (spans,) = tagger.spans(pa.array([text]))
    return [(span.kind, text[span.start : span.end], span.by_rule) for span in spans]


@settings(max_examples=2_000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join))
def test_rules_match_reference_regexes(text):
    assert list(find_rule_spans(text)) == reference_rule_spans(text)


@pytest.mark.parametrize("unit", ["1", "a", "a@", "1.", "+1", "1 ", "@a.b"])
def test_rules_handle_pathological_input(unit):
    assert ("ip", len(unit) * 300_000 + 3, len(unit) * 300_000 + 10) in find_rule_spans(
        unit * 300_000 + " x 1.2.3.4"
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "\N{GRINNING FACE} Écris à jo@mail.example.",
            [("email", "jo@mail.example", True)],
        ),
        (
            "paid with 4111 1111 1111 1111 today",
            [("card", "4111 1111 1111 1111", True)],
        ),
        (
            "paid with 4111 1111 1111 1112 today",
            [("card", "4111 1111 1111 1112", False)],
        ),
        ("Grüße, call (202) 555-0143, or not", [("phone", "(202) 555-0143", False)]),
        ("the SSN 000-12-3456 was lost", [("ssn", "000-12-3456", False)]),
        ("we saw Dr. Ëlvira Quorn at noon", [("name", "Ëlvira Quorn", False)]),
        (f'set token = "{"0a1b" * 10}" first', [("secret", "0a1b" * 10, False)]),
        (f"see commit {'0a1b' * 10} first", []),
        (
            "In 2019, version 3.12.1 cost 1,250,000.00. It was. Then 12:30:00 on 2024-01-31.",
            [],
        ),
    ],
)
def test_crf_supplements_rule_matches(tagger, text, expected):
    assert found_in(tagger, text) == expected


def test_crf_is_accurate_on_held_out_sentences(spark, tagger):
    held_out = generate_synthetic_examples(spark, count=2_000, seed=1).toArrow()
    gold = {
        (n, *s.values())
        for n, row in enumerate(held_out["spans"].to_pylist())
        for s in row
    }
    predicted = {
        (n, *span[:3]) for n, span in tagger.tag(held_out["text"].combine_chunks())
    }
    assert len(gold & predicted) > 0.97 * max(len(gold), len(predicted))


def test_tagger_misses_only_untrained_kinds_in_annotated_examples(tagger):
    gold, predicted = set(), set()
    for example in ANNOTATED_EXAMPLES:
        gold |= set(re.findall(r"\[\[(.+?)]]", example))
        predicted |= {
            value for _, value, _ in found_in(tagger, re.sub(r"\[\[|]]", "", example))
        }
    assert predicted - gold == set()
    assert gold - predicted == {"Marta Quillfeather", "14 Alder Row", "3 May 1984"}


def test_texts_are_tagged_in_full_and_independently_of_batch(tagger):
    assert found_in(tagger, f"{LONG_TEXT} call 202-555-0143") == [
        ("phone", "202-555-0143", False)
    ]
    texts = [
        "ask Mr.",
        "Quorn",
        None,
        "card 1234 5678",
        "",
        "9012 3456",
        "202-555-0143",
    ]
    assert tagger.spans(pa.array(texts)) == [
        tagger.spans(pa.array([text], pa.string()))[0] for text in texts
    ]


def test_handles_edge_case_rows_and_empty_input(tagger, odd_docs, no_docs):
    detected = pii.detect_pii(odd_docs, tagger, keep=odd_docs.columns)
    assert rows_of(detected, "spans") == [([],)] * len(EDGE_CASE_ROWS)
    assert rows_of(pii.redact(odd_docs, tagger)) == rows_of(odd_docs)
    assert pii.detect_pii(no_docs, tagger).isEmpty()
    assert pii.redact(no_docs, tagger).isEmpty()


def test_redaction_merges_overlapping_spans(spark, tagger):
    docs = documents(
        spark, ["é root@192.0.2.1 and 192.0.2.7.", "call 202-555-0143 now"]
    )
    assert rows_of(pii.redact(docs, tagger), "doc_id", "text") == [
        (0, "é [EMAIL] and [IP]."),
        (1, "call [PHONE] now"),
    ]


def test_tagger_learns_custom_kinds_from_training_data(spark):
    rows = [(f"bed {n} has AB-{n:05} now", [("case", 11, 19)]) for n in range(10, 60)]
    rows += [
        (None, [("case", 0, 1)]),
        ("no labels", None),
        ("half", [(None, 0, 4), None]),
    ]
    custom_tagger = pii.train_tagger(spark.createDataFrame(rows, SCHEMA))
    assert found_in(custom_tagger, "room has XY-12345 too") == [
        ("case", "XY-12345", False)
    ]


def test_untrained_tagger_returns_only_rule_matches(spark):
    untrained = pii.train_tagger(spark.createDataFrame([], SCHEMA))
    assert found_in(untrained, "a@b.example 202-555-0143") == [
        ("email", "a@b.example", True)
    ]


def test_corpus_spans_cover_rule_matches_with_few_false_positives(
    spark, data_dir, corpus
):
    rows = queries.personal_data_spans(spark, data_dir).join(corpus, "doc_id").collect()
    assert len(rows) == corpus.count()
    for row in rows:
        rule_spans = sorted(reference_rule_spans(row.text), key=lambda span: span[1])
        serialized = [":".join(map(str, span)) for span in rule_spans]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        )
        assert set(serialized) <= set(row.spans.split(","))
        for kind in RULE_KINDS:
            assert row[f"n_{kind}"] == sum(span[0] == kind for span in rule_spans)
    clean_rows = [row for row in rows if not re.search("@|[0-9]{2}", row.text)]
    assert sum(bool(row.spans) for row in clean_rows) <= len(clean_rows) / 500
