"""Tests for vectorized word splitting and shingling against pure Python references."""

from itertools import pairwise

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from caretally.llm.arrays import distinct
from caretally.llm.batches import split_batches
from caretally.llm.words import hash_shingles, split_words
from tests.llm.corpora import shingles_of, words_of

TEXTS = st.lists(
    st.none() | st.text("aAbé\x00\x1c\xa0 \t\n\v\f\r", max_size=60), max_size=8
)


@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:], lower=True)
    tokens = [
        words.data[start:end].tobytes() for start, end in zip(words.starts, words.ends)
    ]
    tokens_by_text = [tokens[start:end] for start, end in pairwise(words.offsets)]
    assert tokens_by_text == list(map(words_of, texts))
    hashes = words.hashes().tolist()
    assert len(set(tokens)) == len(set(hashes)) == len(set(zip(tokens, hashes)))


def test_long_word_hash_depends_on_every_byte_and_its_position():
    variants = ["a" * n + "b" + "a" * (40 - n) for n in range(41)] + [
        "a" * n for n in range(1, 50)
    ]
    assert len(set(split_words(pa.array(variants)).hashes())) == len(variants)


@given(TEXTS, st.integers(1, 5))
def test_hashed_shingle_overlap_matches_reference(texts, width):
    hashes, offsets, _ = distinct(*hash_shingles(pa.array(texts, pa.string()), width))
    actual = [set(hashes[start:end]) for start, end in pairwise(offsets)]
    expected = [shingles_of(text, width) for text in texts]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_split_batches_preserves_rows_and_order():
    texts = ["abc", None, "x" * 50, "", "de", "fghij", "k"]
    parts = list(split_batches([pa.record_batch({"text": texts})], size=5))
    assert (
        len(parts) > 2
        and [text for part in parts for text in part["text"].to_pylist()] == texts
    )
