"""Language identification by cross-parsing entropy (Ziv and Merhav, 1993).

A text is split greedily into the longest phrases that occur in a language's sample text, which a
suffix automaton finds in one step per byte. Each phrase costs the bits needed to encode an offset
into that sample, and the language with the lowest total cost is predicted.
"""

import pickle
from collections.abc import Mapping, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretally.llm.arrays import (
    from_strings,
    lengths_to_offsets,
    concat_ranges,
    select,
    segment_sums,
)
from caretally.llm.batches import map_column, named, as_utf8_text
from caretally.llm.suffix_automaton import PhraseParser
from caretally.operators.scaling import materialize, top

UNDETERMINED = "und"

# Parsing is vectorized across thousands of lanes of this many bytes. This does not affect results.
LANE_BYTES = 256
# The automata are shipped to every task, and would exceed a gigabyte for a larger sample.
MAX_SAMPLE_BYTES = 40 << 20

_LETTER_PATTERN = r"\p{L}"
_LITERAL_BITS = 8
# Phrase counts are noisy, so a margin of this many bits only doubles a language's odds.
_BITS_PER_DOUBLING = 8
_NORMALIZATION_TABLE = np.array(
    [b if b > 0x7F or chr(b).isalpha() else 0x20 for b in range(256)], np.uint8
)


class LanguageModel:
    """Language classifier with one suffix automaton per language."""

    def __init__(self, parsers: Mapping[str, PhraseParser]):
        self.languages = sorted(parsers)
        self._parsers = [parsers[lang] for lang in self.languages]
        self._phrase_bits = (
            np.log2([parser.sample_bytes + 1 for parser in self._parsers])
            + _LITERAL_BITS
        )

    @classmethod
    def of(cls, samples: Mapping[str, bytes]) -> "LanguageModel":
        """Build a model from one sample per language, preprocessed with ``normalize_texts``."""
        return cls({lang: PhraseParser.of(sample) for lang, sample in samples.items()})

    def count_phrases(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's phrase count per language, and its normalized length in bytes."""
        data, offsets = normalize_texts(texts)
        lengths = np.diff(offsets)
        lane_offsets = lengths_to_offsets(-(-lengths // LANE_BYTES))
        lanes = np.zeros((lane_offsets[-1], LANE_BYTES), np.uint8)
        lanes.ravel()[concat_ranges(lane_offsets[:-1] * LANE_BYTES, lengths)] = data
        steps = np.ascontiguousarray(lanes.T)
        # Each padding byte is an unknown symbol, so it counts as a separate phrase.
        padding = np.diff(lane_offsets) * LANE_BYTES - lengths
        is_continuation = np.ones(len(lanes) + 1, bool)
        is_continuation[lane_offsets] = False
        counts = [
            segment_sums(_count_phrases(parser, steps, is_continuation), lane_offsets)
            for parser in self._parsers
        ]
        return np.column_stack(counts) - padding[:, None], lengths

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the predicted language and score for each text."""
        if not self.languages:
            return pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))
        phrase_counts, lengths = self.count_phrases(texts)
        bits = phrase_counts * self._phrase_bits
        best_idx = bits.argmin(axis=1)
        odds = np.exp2((bits.min(axis=1, keepdims=True) - bits) / _BITS_PER_DOUBLING)
        fit = 1 - phrase_counts[np.arange(len(best_idx)), best_idx] / np.maximum(
            lengths, 1
        )
        contains_letter = np.asarray(
            pc.match_substring_regex(texts, _LETTER_PATTERN).fill_null(False)
        )
        labels = pa.array([*self.languages, UNDETERMINED])
        predictions = labels.take(
            np.where(contains_letter, best_idx, len(self.languages))
        )
        return predictions, contains_letter * fit / odds.sum(axis=1)


def train_language_identifier(
    labelled_docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    sample_texts: int = 50,
    max_languages: int = 256,
) -> LanguageModel:
    """Train a model on up to ``sample_texts`` full texts per language, one task per language.

    Texts are sampled by hash alone, so the sample is independent of text length, duplicates and
    partitioning. Rows with no label or no letters are ignored; if no rows remain, the model has no
    languages. The model is broadcast, so a sample exceeding ``max_languages`` labels or
    ``MAX_SAMPLE_BYTES`` raises ``ValueError`` rather than being truncated.
    """
    texts = (
        labelled_docs.select(
            named(lang).cast("string").alias("lang"), as_utf8_text(text).alias("text")
        )
        .filter(F.col("lang").isNotNull())
        .withColumns({"lot": F.xxhash64("text"), "size": F.octet_length("text")})
    )
    candidate_keys = texts.filter(has_letter("text")).drop("text").distinct()
    sampled_keys = materialize(
        top(candidate_keys, sample_texts, ["lot"], within=["lang"])
    )
    n_languages, n_bytes = sampled_keys.agg(
        F.count_if(F.col("position") == 1), F.sum("size")
    ).first()
    if n_languages > max_languages:
        raise ValueError(
            f"The column {lang!r} holds more than {max_languages} languages."
        )
    if (n_bytes or 0) > MAX_SAMPLE_BYTES:
        raise ValueError(
            f"The sample has {n_bytes} bytes. Draw fewer texts per language."
        )
    sample = texts.join(F.broadcast(sampled_keys), ["lang", "lot"], "semi").distinct()
    parsers = sample.groupBy("lang").applyInArrow(
        _build_serialized_parser, "lang string, parser binary"
    )
    return LanguageModel(
        {
            label: PhraseParser(*pickle.loads(payload))
            for label, payload in parsers.collect()
        }
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns of every row, with ``lang_pred`` and ``score`` for its full text.

    The score, from 0 to 1, is the predicted language's normalized odds times the fraction of bytes
    that extend a phrase. It is low when a text fits several languages or none. Ties resolve to the
    first label in sort order. Null texts and texts without letters get ``und`` with score 0, as do
    all texts if the model has no languages. Duplicate rows are each scored, empty input gives empty
    output, and ``keep`` columns with the same name as an output column are overwritten.
    """
    return map_column(
        docs, as_utf8_text(text), model.predict, "lang_pred string, score double", keep
    )


def has_letter(text: str) -> Column:
    """Check whether a text column contains a letter in any script. Null input returns null."""
    return as_utf8_text(text).rlike(_LETTER_PATTERN)


def normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return flat lowercase bytes and offsets, collapsing ASCII non-letter runs to one space."""
    data, offsets = from_strings(pc.utf8_lower(texts))
    data = _NORMALIZATION_TABLE[data]
    is_letter = data != 0x20
    follows_letter = np.concatenate([[False], is_letter])
    follows_letter[offsets] = False
    return select(data, offsets, is_letter | follows_letter[:-1])


def _build_serialized_parser(sample: pa.Table) -> pa.Table:
    joined = " ".join(sample.sort_by("lot")["text"].to_pylist())
    parser = PhraseParser.of(normalize_texts(pa.array([joined]))[0].tobytes())
    return pa.table(
        {"lang": sample["lang"][:1], "parser": [pickle.dumps(tuple(parser))]}
    )


def _count_phrases(
    parser: PhraseParser, steps: np.ndarray, is_continuation: np.ndarray
) -> np.ndarray:
    """Count the phrases that start in each lane.

    Row ``i`` of ``steps`` holds the ``i``-th byte of each lane. ``is_continuation`` flags lanes
    that continue the previous lane's text, and ends with an extra ``False`` sentinel.
    """
    steps, states = parser.symbol_of[steps], np.zeros(
        (len(steps) + 1, steps.shape[1]), np.int32
    )
    for prev_states, symbols, next_states in zip(states, steps, states[1:]):
        next_states[:] = parser.step(prev_states, symbols)
    _reconcile_lane_states(parser, steps, states, is_continuation)
    return (states[1:] < parser.n_symbols).sum(axis=0)


def _reconcile_lane_states(
    parser: PhraseParser,
    steps: np.ndarray,
    states: np.ndarray,
    is_continuation: np.ndarray,
):
    """Update ``states`` in place so continuation lanes start from the previous lane's final state.

    A reparsed lane usually converges quickly with its original parse and is identical from there.
    If it does not, as in repetitive text, its final state changes and the following lanes are
    reparsed sequentially.
    """
    lanes = np.flatnonzero(is_continuation)
    states[0, lanes] = states[-1, lanes - 1]
    for prev_states, symbols, next_states in zip(states, steps, states[1:]):
        old = next_states[lanes]
        new = parser.step(prev_states[lanes], symbols[lanes])
        next_states[lanes] = new
        if not len(lanes := lanes[new != old]):
            return
    for lane in (lanes + 1).tolist():
        while is_continuation[lane] and states[0, lane] != (
            start := states.item(-1, lane - 1)
        ):
            symbols = steps[:, lane].tolist()
            states[:, lane] = list(accumulate(symbols, parser.step_one, initial=start))
            lane += 1
