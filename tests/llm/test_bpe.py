"""Test byte-pair encoding and decoding against the tokenizers library."""

import hashlib
import json
import os
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from caretally.llm import bpe, queries
from tests.comparing import sort_rows, rows_of
from tests.llm.corpora import EDGE_CASE_ROWS

TEXT_FRAGMENTS = [
    *"aAeés'tİΣςß1²٣.-<|>中\u0301\u0323\u1100\u1161\u212a\u2000\u200b\u3000\x00\x1c\x85\xa0 \t\n\r",
    *("  ", "'ll", "'RE", "the", "aaaa", "</w>", "\N{GRINNING FACE}"),
    *("<|endoftext|>", "<|startoftext|>", "<|EndOfText|>"),
]


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json")


@pytest.fixture(scope="module", params=["word_bpe_49k", "byte_bpe_50k"])
def both(request):
    path = vocabulary(request.param)
    return bpe.Tokenizer(path), tokenizers.Tokenizer.from_file(path)


def round_trip(
    reference: tokenizers.Tokenizer, text: str | None
) -> tuple[list[int], str]:
    ids = reference.encode(text or "", add_special_tokens=False).ids
    return ids, reference.decode(ids, skip_special_tokens=False)


def assert_tokenizers_match(both, texts) -> None:
    tokenizer, reference = both
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    actual = zip(ids.to_pylist(), map(bytes.decode, tokenizer.decode(ids).to_pylist()))
    assert list(actual) == [round_trip(reference, text) for text in texts]


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), max_size=6
    )
)
def test_edge_case_texts_match_reference(both, texts):
    assert_tokenizers_match(both, texts)


def test_common_unicode_blocks_match_reference(both):
    blocks = (0, 0x530), (0x1E00, 0x2070), (0x3000, 0x3100), (0x1F300, 0x1F650)
    code_points = [code for block in blocks for code in range(*block)]
    assert_tokenizers_match(
        both, [f"a{chr(code)}b {chr(code)}\u0323 1{chr(code)}" for code in code_points]
    )


def test_very_long_words_match_reference(both):
    assert_tokenizers_match(
        both,
        ["a" * 100_001, "ab" * 5_000, "".join(Random(1).choices("etaoin", k=20_000))],
    )


def test_edge_case_rows_match_reference(both, odd_docs):
    tokenizer, reference = both
    encoded_df = bpe.encode(odd_docs, tokenizer, keep=odd_docs.columns)
    two_step_df = bpe.decode(encoded_df, tokenizer, keep=encoded_df.columns)
    expected = [(row[0], *round_trip(reference, row[1])) for row in EDGE_CASE_ROWS]
    for decoded_df in two_step_df, bpe.round_trip(
        odd_docs, tokenizer, keep=odd_docs.columns
    ):
        assert sorted(decoded_df.columns) == sorted(odd_docs.columns)
        assert rows_of(decoded_df, "doc_id", "ids", "decoded") == sort_rows(expected)


def test_empty_input_returns_no_rows(both, no_docs):
    assert bpe.decode(bpe.encode(no_docs, both[0]), both[0]).collect() == []
    assert bpe.round_trip(no_docs, both[0]).collect() == []


def test_decode_handles_invalid_ids_and_incomplete_utf8(spark, both):
    tokenizer, reference = both
    rows = [(1, None), (2, [None, -1, 10**6, 320]), (3, [158, 64, 172, 253])]
    decoded_df = bpe.decode(
        spark.createDataFrame(rows, "doc_id long, ids array<int>"), tokenizer
    )
    assert rows_of(decoded_df) == list(
        enumerate(reference.decode_batch([[], [320], rows[2][1]]), 1)
    )


def test_overlapping_pairs_merge_left_to_right():
    table = bpe.MergeTable(np.array([(0, 0, 1), (1, 0, 2), (1, 1, 3)]), n_ids=4)
    merged = table.apply(np.zeros(15, np.int32), np.array([1, 2, 3, 4, 5]))
    assert merged.to_pylist() == [[0], [1], [2], [3], [1, 2]]


def test_rejects_out_of_order_merges():
    with pytest.raises(ValueError, match="must come after"):
        bpe.MergeTable(np.array([(1, 0, 2), (0, 0, 1)]), n_ids=3)


@pytest.mark.parametrize("part", ["normalizer", "pre_tokenizer", "decoder"])
def test_rejects_unsupported_tokenizer_components(tmp_path, part):
    config = json.loads(Path(vocabulary("word_bpe_49k")).read_bytes()) | {
        part: {"type": "Other"}
    }
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="unsupported"):
        bpe.Tokenizer(tmp_path / "other.json")


def test_corpus_token_digests_match_reference(spark, data_dir, corpus):
    reference = tokenizers.Tokenizer.from_file(vocabulary("word_bpe_49k"))
    expected = []
    for doc_id, text in rows_of(corpus, "doc_id", "text"):
        ids, decoded = round_trip(reference, text)
        hash_inputs = " ".join(map(str, ids)), decoded
        digests = [hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs]
        expected.append((doc_id, len(ids), *digests))
    assert rows_of(queries.token_digests(spark, data_dir)) == expected
