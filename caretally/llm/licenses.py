"""Detect short license notices in text using fuzzy matching.

A phrase that allows k edits is split into k + 1 seeds. Each edit affects at most one seed, so every
occurrence contains an exact seed (Baeza-Yates and Perleberg, 1996). An Aho-Corasick automaton finds
all seeds in a single pass, and only the words around a seed are fuzzy-matched with ``regex``.

Words are runs of digits, ASCII letters and non-ASCII characters, with A-Z lowercased. They are
joined by single spaces before matching, so punctuation and line breaks do not count as edits.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from caretally.llm.arrays import from_strings, select, segment_sums, to_strings
from caretally.llm.batches import map_column, as_utf8_text


class Notice(NamedTuple):
    """A phrase that identifies a license, and the maximum edit distance allowed for a match."""

    label: str
    phrase: str
    max_edits: int = 0


# The four most frequently mentioned licenses.
COMMON_NOTICES = (
    Notice("gpl", "gnu general public license", 3),
    Notice("apache", "apache license", 2),
    Notice("cc-by", "cc by"),
    Notice("mit", "mit license", 1),
)

# Names and boilerplate of public licenses. Each phrase's edit limit is below its edit distance to
# any other license's phrase.
NOTICES = (
    *COMMON_NOTICES,
    Notice("agpl", "gnu affero general public license", 3),
    Notice("all-rights-reserved", "all rights reserved", 2),
    Notice("apache", "apache org licenses", 1),
    Notice("bsd", "bsd license", 1),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("cc-by", "creative commons attribution", 3),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-nd", "cc by nd"),
    Notice("cc-by-sa", "cc by sa"),
    Notice("cc0", "cc0 1 0"),
    Notice("epl", "eclipse public license", 2),
    Notice("gfdl", "gnu free documentation license", 3),
    Notice("gpl", "gnu gpl"),
    Notice("lgpl", "gnu lesser general public license", 3),
    Notice("mit", "permission is hereby granted free of charge", 4),
    Notice("mpl", "mozilla public license", 2),
    Notice("public-domain", "released into the public domain", 3),
)

_WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
_NORMALIZATION_TABLE = np.array(
    [byte if _WORD_PATTERN.match(chr(byte)) else 0x20 for byte in range(256)], np.uint8
)

_NUMERIC_FIELDS = dict.fromkeys(("word", "start", "end", "edits"), pa.int64())
_MATCHES_TYPE = pa.list_(
    pa.struct(_NUMERIC_FIELDS | {"label": pa.string(), "phrase": pa.string()})
)


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[Notice] = NOTICES,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns of every row, with the license notices found in its full text.

    Each entry in ``matches`` is a span of whole words that differs from a notice's ``phrase`` by
    ``edits`` character insertions, deletions or substitutions. It begins at index ``word`` of the
    text's ``n_words`` and covers code points ``[start, end)``. Indices are zero-based. All exact
    matches are returned. A fuzzy match is dropped if it overlaps a better match of the same notice,
    or an equally good earlier one. ``labels`` are distinct and sorted, and ``score`` is the maximum
    of ``1 - edits / len(phrase)`` over the matches.

    A null or empty text has no words, no matches and score 0. Duplicate rows are each scanned,
    empty input gives empty output, and ``keep`` columns with the same name as an output column are
    overwritten. No shuffle is needed, and runtime is linear in text length.
    """
    matches_ddl = from_arrow_type(_MATCHES_TYPE).simpleString()
    schema = f"n_words long, matches {matches_ddl}, labels array<string>, score double"
    return map_column(
        docs, as_utf8_text(text_col), NoticeFinder(notices).scan, schema, keep
    )


def filter_exact_matches(
    notices: Iterable[Notice], matches_col: str = "matches"
) -> Column:
    """Filter the matches array to exact matches of the given notices."""
    phrases = [_normalize_phrase(notice.phrase) for notice in notices]
    return F.filter(
        matches_col, lambda match: (match["edits"] == 0) & match["phrase"].isin(phrases)
    )


class NoticeFinder:
    """Match license notices using a seed automaton and fuzzy regex patterns."""

    def __init__(self, notices: Iterable[Notice]):
        self._notices = sorted(
            {
                notice._replace(phrase=_normalize_phrase(notice.phrase))
                for notice in notices
            }
        )
        if not self._notices:
            raise ValueError("There is no notice to look for.")
        self._seeds = ahocorasick.Automaton()
        self._patterns = []
        for notice_idx, (_, phrase, max_edits) in enumerate(self._notices):
            if not 0 <= max_edits < len(phrase):
                raise ValueError(
                    f"The phrase {phrase!r} cannot take {max_edits} edits."
                )
            seed_offsets = [
                len(phrase) * i // (max_edits + 1) for i in range(max_edits + 2)
            ]
            for start, end in pairwise(seed_offsets):
                seed = phrase[start:end]
                self._seeds.add_word(
                    seed, [*self._seeds.get(seed, []), (notice_idx, end)]
                )
            fuzzy_patterns = (
                f"(?:{regex.escape(phrase)}){{e<={n}}}" for n in range(max_edits + 1)
            )
            self._patterns.append(
                [regex.compile(pattern) for pattern in fuzzy_patterns]
            )
        self._seeds.make_automaton()

    def scan(self, texts: pa.Array) -> list:
        """Return the word count, matches, labels and score for each text."""
        normalized_texts, n_words = _normalize_texts(texts)
        matches = [
            self._matches(normalized, text)
            for normalized, text in zip(normalized_texts.to_pylist(), texts)
        ]
        labels = [
            sorted({label for *_, label, _ in doc_matches}) for doc_matches in matches
        ]
        scores = [
            [1 - edits / len(phrase) for *_, edits, _, phrase in doc_matches]
            for doc_matches in matches
        ]
        return [
            n_words,
            pa.array(matches, _MATCHES_TYPE),
            pa.array(labels, pa.list_(pa.string())),
            np.array([max(doc_scores, default=0.0) for doc_scores in scores]),
        ]

    def _matches(self, normalized: str, text: pa.Scalar) -> list[tuple]:
        anchors = defaultdict(set)
        for last_pos, seed_entries in self._seeds.iter(normalized):
            for notice_idx, seed_end in seed_entries:
                anchors[notice_idx].add(last_pos + 1 - seed_end)
        matches = [
            (*span, self._notices[notice_idx])
            for notice_idx, notice_anchors in anchors.items()
            for span in _select_best_matches(
                self._verified(normalized, notice_idx, notice_anchors)
            )
        ]
        return _map_to_original_offsets(matches, text.as_py()) if matches else []

    def _verified(
        self, normalized: str, notice_idx: int, anchors: set[int]
    ) -> Iterator[tuple]:
        """Yield ``(edits, start, end)`` for the word spans that match a notice near its anchors.

        An anchor is the phrase's start offset, assuming there are no edits before the seed.
        """
        _, phrase, max_edits = self._notices[notice_idx]

        def find_nearby_spaces(pos: int) -> list[int]:
            window = range(
                max(pos - max_edits, 0), min(pos + max_edits + 1, len(normalized))
            )
            return [i for i in window if normalized[i] == " "]

        candidate_spans = {
            (leading_space + 1, end)
            for anchor in anchors
            for leading_space in find_nearby_spaces(anchor - 1)
            for end in find_nearby_spaces(anchor + len(phrase))
            if end > leading_space
        }
        patterns = self._patterns[notice_idx]
        for start, end in candidate_spans:
            if patterns[-1].fullmatch(words := normalized[start:end]):
                yield next(
                    n for n, pattern in enumerate(patterns) if pattern.fullmatch(words)
                ), start, end


def _normalize_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return each text's words separated and padded by single spaces, and its word count."""
    data, offsets = from_strings(pc.ascii_lower(texts))
    data = np.insert(_NORMALIZATION_TABLE[data], np.repeat(offsets, 2)[1:-1], 0x20)
    offsets = offsets + 2 * np.arange(len(offsets))
    in_word = data != 0x20
    is_word_end = np.roll(in_word, 1) & ~in_word
    keep_mask = in_word | is_word_end
    keep_mask[offsets[:-1]] = True
    return to_strings(*select(data, offsets, keep_mask)), segment_sums(
        is_word_end, offsets
    )


def _normalize_phrase(phrase: str) -> str:
    return _normalize_texts(pa.array([phrase]))[0][0].as_py().strip(" ")


def _select_best_matches(candidates: Iterable[tuple]) -> Iterator[tuple]:
    covered = set()
    for edits, start, end in sorted(candidates):
        if edits == 0 or covered.isdisjoint(range(start, end)):
            covered.update(range(start, end))
            yield edits, start, end


def _map_to_original_offsets(normalized_matches: list[tuple], text: str) -> list[tuple]:
    """Map match offsets from the normalized text back to the original text."""
    spans = [word.span() for word in _WORD_PATTERN.finditer(text)]
    normalized_starts = accumulate((end - start + 1 for start, end in spans), initial=1)
    word_idx_by_offset = {
        offset: word_idx for word_idx, offset in enumerate(normalized_starts)
    }
    matches = []
    for edits, start, end, notice in normalized_matches:
        first = word_idx_by_offset[start]
        last = word_idx_by_offset[end + 1] - 1
        matches.append(
            (first, spans[first][0], spans[last][1], edits, notice.label, notice.phrase)
        )
    return sorted(matches)
