"""Test MinHash fingerprints against exact Jaccard similarity."""

from itertools import count

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from caretally.llm.fingerprints import MinHasher, to_hex, compare_with_edits
from caretally.llm.successors import with_successors
from caretally.llm.words import hash_shingles
from tests.comparing import sort_rows, rows_of
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    shingles_of,
)


def estimates(spark, hasher: MinHasher, pairs) -> np.ndarray:
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    fingerprints_df = pairs_df.select(
        *(hasher.fingerprint(name).alias(name) for name in pairs_df.columns)
    )
    return np.ravel(fingerprints_df.select(hasher.likeness("one", "other")).collect())


@pytest.mark.parametrize(
    "hasher", [MinHasher(), MinHasher(512, 1), MinHasher(100, 16)], ids=str
)
@pytest.mark.parametrize("n_words", [10, 60, 3_000])
def test_estimates_are_unbiased_regardless_of_empty_bins(spark, hasher, n_words):
    def make_text(seed: int, start: int) -> str:
        return " ".join(f"{seed}-{n}" for n in range(start, start + n_words))

    pairs = [(make_text(seed, 0), make_text(seed, n_words // 4)) for seed in range(300)]
    left, right = map(shingles_of, pairs[0])
    actual = estimates(spark, hasher, pairs)
    assert actual.mean() == pytest.approx(
        len(left & right) / len(left | right), abs=0.012
    )
    assert actual.std() < 0.075


def test_unrelated_short_texts_have_low_similarity(spark):
    assert (
        estimates(spark, MinHasher(), [(f"a{n}", f"b{n}") for n in range(200)]).max()
        < 0.1
    )


def test_equal_shingle_sets_match_and_long_text_is_not_truncated(spark):
    extended_text = f"{LONG_TEXT} {generate_text(300_000, 1, 'bb')}"
    pairs = [
        ("A b\n c", "a B c "),
        (None, " "),
        (None, "word"),
        (LONG_TEXT, extended_text),
    ]
    actual = estimates(spark, MinHasher(), pairs)
    assert actual[:2].tolist() == [1, 1] and actual[2:] == pytest.approx(
        [0, 0.5], abs=0.1
    )


def test_edge_case_fingerprints_are_independent_of_partitioning(odd_docs, no_docs):
    hex_col = to_hex(MinHasher().fingerprint("text"))
    actual = rows_of(odd_docs.coalesce(1).select("doc_id", hex_col))
    assert actual == rows_of(odd_docs.repartition(12).select("doc_id", hex_col))
    hex_by_id = dict(actual)
    assert (
        hex_by_id[1] == hex_by_id[2] == hex_by_id[3] != hex_by_id[4]
        and hex_by_id[6] == hex_by_id[7]
    )
    assert {len(bytes.fromhex(fingerprint)) for fingerprint in hex_by_id.values()} == {
        128
    }
    assert no_docs.select(hex_col).collect() == []


def test_similarity_corrects_for_random_collisions(spark):
    # Four of the 16 bins differ: (12/16 - 1/16) / (1 - 1/16).
    rows = [([0x0000_0000_F008_0101],), ([-1],), (None,)]
    similarity = MinHasher(bins=16).likeness(F.array(F.lit(0).cast("long")), "other")
    result_df = spark.createDataFrame(rows, "other array<long>").select(similarity)
    assert rows_of(result_df) == [(None,), (0,), (pytest.approx(11 / 15),)]


def test_bins_must_fill_whole_64_bit_words():
    with pytest.raises(ValueError, match="whole 64-bit words"):
        MinHasher(bins=10)


def reference_fingerprint(text: str, hasher: MinHasher) -> str:
    def splitmix64(value: int, steps: int) -> int:
        """Return the SplitMix64 output after advancing state `value` by `steps` steps."""
        value = (value + steps * 0x9E3779B97F4A7C15) % 2**64
        value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % 2**64
        value = (value ^ value >> 27) * 0x94D049BB133111EB % 2**64
        return value ^ value >> 31

    def get_bin(value: int) -> int:
        return (value >> 32) * hasher.bins >> 32

    hashes = sorted(hash_shingles(pa.array([text]))[0].tolist(), reverse=True)
    min_hashes, packed = {get_bin(value): value for value in hashes or [0]}, 0
    for n in range(hasher.bins):
        probes = (get_bin(splitmix64(0, step)) for step in count(n + 1, hasher.bins))
        value = min_hashes[
            (
                n
                if n in min_hashes
                else next(probe for probe in probes if probe in min_hashes)
            )
        ]
        packed |= splitmix64(value, n + 1) % 2**hasher.bits << n * hasher.bits
    return "".join(
        f"{(packed >> n) % 2**64:016x}" for n in range(0, hasher.bins * hasher.bits, 64)
    )


@pytest.mark.parametrize("hasher", [MinHasher(), MinHasher(100, 16)], ids=str)
def test_binning_densification_and_packing_match_reference(spark, hasher):
    texts = [generate_text(n_words, n_words) for n_words in (0, 1, 6, 80, 3_000)]
    fingerprints_df = documents(spark, texts).select(
        "doc_id", to_hex(hasher.fingerprint("text"))
    )
    assert rows_of(fingerprints_df) == list(
        enumerate(reference_fingerprint(text, hasher) for text in texts)
    )


@pytest.mark.parametrize("n_rows", [0, 1, 2, 300])
def test_successor_is_next_row_with_wraparound(spark, n_rows):
    df = (
        spark.range(n_rows)
        .selectExpr("id * id * id - 50 AS doc_id", "id AS n")
        .repartition(3)
    )
    actual = rows_of(with_successors(df, ["n"]), "n", "next.n")
    assert actual == [(n, (n + 1) % n_rows) for n in range(n_rows)]


def test_compare_with_edits_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    def expected_similarity(left: str, right: str):
        left = shingles_of(left)
        right = shingles_of(right)
        return pytest.approx(
            len(left & right) / len(left | right) if left | right else 1, abs=0.1
        )

    last, *rows = sort_rows(
        (doc_id, text or "") for doc_id, text, _, _ in EDGE_CASE_ROWS
    )
    expected = [
        (
            doc_id,
            len(text + next_text),
            expected_similarity(text, text + next_text),
            expected_similarity(text, next_text),
        )
        for (doc_id, text), (_, next_text) in zip([last, *rows], [*rows, last])
    ]
    result_df = compare_with_edits(odd_docs, F.concat)
    actual = rows_of(
        result_df, "doc_id", F.length("edited"), "near_edited", "near_next"
    )
    assert actual == sort_rows(expected)
    assert compare_with_edits(no_docs, F.concat).collect() == []
