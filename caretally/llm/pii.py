"""Detects and redacts PII with a conditional random field (CRF) over word shapes.

Regex rules match well-formed addresses and numbers. The CRF detects what they miss, such as local
phone numbers, mistyped card numbers, secrets and names with titles, using each word's shape, the
shapes of its neighbours and the preceding cue words. Tagging requires no shuffle.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretally.llm.arrays import lengths_to_offsets, concat_ranges, to_strings
from caretally.llm.batches import map_column, named, as_utf8_text
from caretally.llm.crf import decode, fit
from caretally.llm.pii_rules import RULE_KINDS, PREFILTER_PATTERN, find_rule_spans
from caretally.llm.words import Words, find_words

SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, by_rule: boolean>>"
_SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "by_rule": pa.bool_()}
)

# Context windows for shape and cue word features, as offsets from the current word.
_SHAPE_OFFSETS = (0, -1, 1)
_CUE_OFFSETS = (0, -1, -2)
_MIN_CUE_COUNT = 10

_CORE_PATTERN = re.compile(r"(?:[+(]9|[aA9])(?:.*[aA9])?")
_NON_DIGIT_RUN_PATTERN = re.compile(r"([^9])\1++")
_RUN_PATTERN = re.compile(r"(.)\1++")


class Span(NamedTuple):
    """A PII span, with code point offsets ``start`` (inclusive) and ``end`` (exclusive)."""

    kind: str
    start: int
    end: int
    by_rule: bool


def train_tagger(examples: DataFrame, max_examples: int = 20_000) -> "Tagger":
    """Train a tagger on at most ``max_examples`` labelled sentences, sampled by hash.

    ``examples`` has a ``text`` column and a ``spans`` array of ``(kind, start, end)`` structs.
    Null texts and incomplete spans are skipped. With no examples, only the rules produce matches.
    """
    valid_spans = F.filter(
        "spans",
        lambda s: s["kind"].isNotNull() & s["start"].isNotNull() & s["end"].isNotNull(),
    )
    valid_df = examples.where(F.col("text").isNotNull()).select(
        "text", valid_spans.alias("spans")
    )
    sample = valid_df.orderBy(F.xxhash64("text", "spans")).limit(max_examples).toArrow()
    return Tagger(sample["text"].combine_chunks(), sample["spans"].to_pylist())


def detect_pii(
    docs: DataFrame,
    tagger: "Tagger",
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``keep`` columns and the PII ``spans`` detected in its full text.

    Spans are sorted by start, then by kind with rule kinds first. All rule spans are kept, along
    with CRF spans not contained in a rule span. A null or empty text has no spans. Duplicate rows
    are tagged independently, empty input gives empty output, and a ``keep`` column named ``spans``
    is overwritten.
    """

    def detect_batch(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(tagger.spans(texts), pa.list_(_SPAN_TYPE))]

    return map_column(
        docs, as_utf8_text(text), detect_batch, f"spans {SPANS_SCHEMA}", keep
    )


def redact(docs: DataFrame, tagger: "Tagger", text: str = "text") -> DataFrame:
    """Replace the PII in a text column with placeholders such as ``[EMAIL]``.

    Overlapping spans merge into one placeholder with the first span's kind. Null and empty texts
    are unchanged, and long texts are redacted in full. Duplicate rows are redacted independently,
    empty input gives empty output, and all other columns pass through regardless of their names.
    """

    def redact_batch(texts: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                list(map(_mask_spans, texts.to_pylist(), tagger.spans(texts))),
                pa.string(),
            )
        ]

    redacted_df = map_column(
        docs, as_utf8_text(text), redact_batch, f"`{text}` string", docs.columns
    )
    return redacted_df.select(*map(named, docs.columns))


class _Tokens(NamedTuple):
    """The words in a batch of texts, stripped of outer punctuation, and their shape features."""

    words: Words
    text_starts: np.ndarray
    shape_of_word: np.ndarray
    shape_features: list[list[str]]


class Tagger:
    """A CRF tagger that assigns each word a BIO (begin, inside, outside) label by PII kind."""

    def __init__(self, texts: pa.Array, spans: Sequence[Sequence[dict] | None]):
        self._shape_of_character = _build_shape_table()
        tokens = self._tokens(texts)
        self._kinds, self._begins, labels = _encode_labels(tokens, spans)
        hashes, counts = np.unique(
            tokens.words.hashes()[labels == 0], return_counts=True
        )
        self._cues = pd.Index(hashes[counts >= _MIN_CUE_COUNT])
        names = sorted(
            {name for feature_names in tokens.shape_features for name in feature_names}
        )
        self._numbers = {name: feature_id for feature_id, name in enumerate(names, 1)}

        features = np.hstack([table[rows] for table, rows in self._features(tokens)])
        n_features = (
            len(_SHAPE_OFFSETS) * len(names) + len(_CUE_OFFSETS) * len(self._cues) + 1
        )
        shape = n_features, len(self._kinds)
        self._weights, self._transitions = fit(
            features, labels, tokens.words.offsets, shape
        )

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        """Return the combined rule and CRF spans for each text."""
        spans_by_row = [[] for _ in range(len(texts))]
        candidate_rows = pc.indices_nonzero(
            pc.match_substring_regex(texts, PREFILTER_PATTERN)
        )
        for row, text in zip(
            candidate_rows.to_pylist(), texts.take(candidate_rows).to_pylist()
        ):
            spans_by_row[row] = [
                Span(*span, by_rule=True) for span in find_rule_spans(text)
            ]
        for row, span in self.tag(texts):
            spans_by_row[row].append(span)
        return [
            _sort_and_deduplicate_spans(spans) if spans else spans
            for spans in spans_by_row
        ]

    def tag(self, texts: pa.Array) -> Iterator[tuple[int, Span]]:
        """Yield ``(text index, span)`` for each span the CRF predicts."""
        tokens = self._tokens(texts)
        words = tokens.words
        emissions = np.zeros((len(words.starts), len(self._kinds)), np.float32)
        for table, rows in self._features(tokens):
            emissions += self._weights[table].sum(axis=1).take(rows, axis=0)
        labels = decode(emissions, words.offsets, self._transitions)

        tagged = np.flatnonzero(labels)
        rows = np.searchsorted(words.offsets, tagged, side="right") - 1
        kinds = self._kinds[labels[tagged]]
        is_begin = self._begins[labels[tagged]]
        is_begin |= (np.diff(tagged + rows, prepend=-2) > 1) | (
            kinds != np.roll(kinds, 1)
        )
        for first, last in zip(
            np.flatnonzero(is_begin), np.flatnonzero(np.roll(is_begin, -1))
        ):
            offset = tokens.text_starts[rows[first]]
            start = words.starts[tagged[first]] - offset
            end = words.ends[tagged[last]] - offset
            yield rows[first], Span(kinds[first], int(start), int(end), by_rule=False)

    def _tokens(self, texts: pa.Array) -> _Tokens:
        strings = texts.fill_null("").to_pylist()
        code_points = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
        text_starts = lengths_to_offsets([len(string) for string in strings])
        shape_words = find_words(
            self._shape_of_character.take(code_points, mode="clip"), text_starts
        )
        # Shapes have low cardinality, so extract features once per distinct shape.
        shapes = to_strings(
            shape_words.data, np.append(shape_words.starts, len(code_points))
        ).dictionary_encode()
        shape_info = [
            _extract_shape_features(shape.rstrip(" "))
            for shape in shapes.dictionary.to_pylist()
        ]
        core_bounds = np.array([bounds for bounds, _ in shape_info], np.int64).reshape(
            -1, 2
        )
        shape_ids = shapes.indices.to_numpy().astype(np.intp)
        starts, ends = (
            shape_words.starts + bound[shape_ids] for bound in core_bounds.T
        )
        lowercase_bytes = code_points.astype(np.uint8) | np.uint8(0x20)
        words = Words(lowercase_bytes, starts, ends, shape_words.offsets)
        return _Tokens(
            words, text_starts, shape_ids, [features for _, features in shape_info]
        )

    def _features(self, tokens: _Tokens) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield feature ID lookup tables, each paired with every word's row index into it.

        Feature 0 represents unknown values and out-of-bounds positions. It fills a table's last row.
        """
        feature_ids = [
            [self._numbers.get(name, 0) for name in names]
            for names in tokens.shape_features
        ]
        shape_table = np.array(
            [*feature_ids, [0] * len(_extract_shape_features("a")[1])]
        )
        cue_table = np.append(np.arange(1, len(self._cues) + 1), 0)[:, None]
        cue_ids = self._cues.get_indexer(tokens.words.hashes())
        base_id = 0
        for table, rows, n_features, shifts in (
            (shape_table, tokens.shape_of_word, len(self._numbers), _SHAPE_OFFSETS),
            (cue_table, cue_ids, len(self._cues), _CUE_OFFSETS),
        ):
            for shift in shifts:
                yield table + base_id * (table > 0), _shift_within_text(
                    rows, tokens.words.offsets, shift
                )
                base_id += n_features


def _build_shape_table() -> np.ndarray:
    """Map code points to A (uppercase), a (other letters) or 9 (digits), keeping ASCII symbols."""

    def get_shape(character: str) -> str:
        if character.isalpha():
            return "A" if character.isupper() else "a"
        if character.isdigit() or character.isspace():
            return "9" if character.isdigit() else " "
        return character if character.isascii() else "~"

    return np.frombuffer(
        "".join(get_shape(chr(code)) for code in range(0x10000)).encode(), np.uint8
    )


def _extract_shape_features(shape: str) -> tuple[tuple[int, int], list[str]]:
    """Return a word shape's bounds, excluding outer punctuation, and its features."""
    start, end = (
        match.span() if (match := _CORE_PATTERN.search(shape)) else (0, len(shape))
    )
    core = shape[start:end]
    runs = _RUN_PATTERN.sub(r"\1", core)
    classes = "".join(sorted(set(core)))
    length_bucket = min(len(core), 32).bit_length()
    return (start, end), [
        f"pattern {_NON_DIGIT_RUN_PATTERN.sub(r'\1\1', core)[:24]}",
        f"runs {runs[:8]}",
        f"classes {classes}",
        f"classes {classes} length {length_bucket}",
        f"classes {classes} changes {min(len(runs), 16).bit_length()}",
        f"digits {min(core.count('9'), 20)} at {'@' in core}",
        f"ends {shape[end : end + 1]}",
    ]


def _shift_within_text(
    values: np.ndarray, offsets: np.ndarray, shift: int
) -> np.ndarray:
    """Return the value ``shift`` positions from each word, or -1 across a text boundary."""
    shifted = np.roll(values, -shift)
    pad_lengths = np.minimum(np.diff(offsets), abs(shift))
    shifted[
        concat_ranges(
            offsets[:-1] if shift < 0 else offsets[1:] - pad_lengths, pad_lengths
        )
    ] = -1
    return shifted


def _encode_labels(tokens: _Tokens, spans) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each BIO label's kind and begin flag, and the label ID of every word."""
    label_ids = {("", False): 0}
    labels = np.zeros(len(tokens.words.starts), np.intp)
    for text_start, text_end, text_spans in zip(
        tokens.text_starts, tokens.text_starts[1:], spans
    ):
        for span in text_spans or ():
            first = np.searchsorted(
                tokens.words.ends, text_start + max(span["start"], 0), side="right"
            )
            stop = np.searchsorted(
                tokens.words.starts, min(text_start + span["end"], text_end)
            )
            for word in range(first, stop):
                labels[word] = label_ids.setdefault(
                    (span["kind"], word == first), len(label_ids)
                )
    kinds, is_begin = zip(*label_ids)
    return np.array(kinds, object), np.array(is_begin), labels


def _sort_and_deduplicate_spans(spans: list[Span]) -> list[Span]:
    """Sort spans and drop CRF spans that are contained in a rule span."""
    deduplicated, max_rule_end = [], 0
    for span in sorted(spans, key=lambda span: (span.start, not span.by_rule)):
        if span.by_rule or span.end > max_rule_end:
            deduplicated.append(span)
        if span.by_rule:
            max_rule_end = max(max_rule_end, span.end)
    kind_order = {kind: n for n, kind in enumerate(RULE_KINDS)}
    return sorted(
        deduplicated,
        key=lambda span: (
            span.start,
            kind_order.get(span.kind, len(kind_order)),
            span.end,
        ),
    )


def _mask_spans(text: str | None, spans: list[Span]) -> str | None:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts.append(f"{text[cursor : span.start]}[{span.kind.upper()}]")
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]]) if spans else text
