"""Test token alignment on synthetic texts against a reference that aligns each text in full."""

import hashlib
import os
from collections import Counter
from itertools import accumulate, pairwise, product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from caretally.llm import alignment, queries
from caretally.llm.arrays import to_lists
from caretally.llm.tokenizer_pair import AlignmentGroups, TokenizerPair
from tests.comparing import sort_rows, rows_of
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
TEXT_FRAGMENTS = [
    *" " * 6,
    "  ",
    "\n",
    "\t",
    "\r\n",
    "\x1c",
    "\x85",
    "\xa0",
    " ",
    "\u3000",
    "\ufeff",
    "\x00",
    "the",
    "Über",
    "été",
    "мир",
    "文字",
    "\N{GRINNING FACE}",
    "'s",
    "'",
    "12",
    "...",
    "€",
    "ﬁ",
    "<|endoftext|>",
    "<s>",
    "<unk>",
    "<0x41>",
    "\ufffd",
    "e\u0301",
    SPACE_MARK,
]


@pytest.fixture(scope="module")
def pair():
    return queries.load_tokenizer_pair()


@pytest.fixture(scope="module")
def groups_of():
    a = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    )
    pieces = [
        b.id_to_piece(n).replace(SPACE_MARK, " ") for n in range(b.get_piece_size())
    ]
    b_byte_lengths = [
        1 if b.is_byte(n) else len(piece.encode()) for n, piece in enumerate(pieces)
    ]

    def align_text(text: str | None) -> list[tuple[list, list]]:
        if not text or SPACE_MARK in text:
            return []
        b_ids = iter(b.encode(text))
        offset_diff = 0
        groups = []
        for a_id in a.encode(f" {text}", add_special_tokens=False).ids:
            if offset_diff == 0:
                groups.append(([], []))
            groups[-1][0].append(a_id)
            offset_diff += len(a.id_to_token(a_id))
            while offset_diff > 0:
                groups[-1][1].append(b_id := next(b_ids))
                offset_diff -= b_byte_lengths[b_id]
        return groups

    return align_text


def split_aligned_groups(a_ids, b_ids, a_sizes, b_sizes) -> list[tuple[list, list]]:
    def split_by_sizes(ids, sizes):
        return [ids[start:end] for start, end in pairwise(accumulate(sizes, initial=0))]

    return list(
        zip(split_by_sizes(a_ids, a_sizes), split_by_sizes(b_ids, b_sizes), strict=True)
    )


def reference_statistics(rows, groups_of) -> tuple[list[tuple], list[tuple]]:
    alignments = [groups_of(text) for _, text in rows]
    links = [
        Counter(link for group in groups for link in product(*group))
        for groups in alignments
    ]
    doc_freqs = Counter(link for doc_links in links for link in doc_links)
    max_freqs = Counter()
    for (a_id, _), n_docs in doc_freqs.items():
        max_freqs[a_id] = max(max_freqs[a_id], n_docs)
    is_best = {link: n_docs == max_freqs[link[0]] for link, n_docs in doc_freqs.items()}

    def compute_stats(groups: list, doc_links: Counter) -> tuple:
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        return (
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            doc_links.total(),
            sum(n for link, n in doc_links.items() if is_best[link]),
            sum(n * doc_freqs[link] for link, n in doc_links.items()),
            serialized and hashlib.sha256(serialized.encode()).hexdigest(),
        )

    doc_stats = [
        (row[0], *compute_stats(groups, doc_links))
        for row, groups, doc_links in zip(rows, alignments, links)
    ]
    return sort_rows(doc_stats), sorted(
        (*link, n, is_best[link]) for link, n in doc_freqs.items()
    )


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_per_word_alignment_matches_full_text_alignment(pair, groups_of, texts):
    (batch,) = pair.align(pa.array(texts, pa.string()))
    actual = zip(*(to_lists(*column).to_pylist() for column in batch))
    assert [split_aligned_groups(*row) for row in actual] == [
        groups_of(text) for text in texts
    ]


def test_common_character_encoding_matches_reference(pair, groups_of):
    texts = [
        f"a{char}'s {char}1 .{char}{char} \n{char} x" for char in map(chr, range(0x600))
    ]
    (batch,) = pair.align(pa.array(texts))
    actual = zip(*(to_lists(*column).to_pylist() for column in batch))
    assert [split_aligned_groups(*row) for row in actual] == [
        groups_of(text) for text in texts
    ]


def test_group_without_shared_token_boundaries_yields_few_pairs(pair):
    (((pairs, _), (counts, _)),) = pair.align(
        pa.array(["ab" + "sk" * 100_000]), AlignmentGroups.links
    )
    assert len(pairs) < 20 and counts.sum() > 100_000**2


def test_align_tokens_matches_reference(spark, pair, groups_of):
    texts = [
        None,
        "",
        " ",
        "".join(TEXT_FRAGMENTS[:-1]),
        "".join(TEXT_FRAGMENTS),
        generate_text(3_000, 1, "cc"),
    ]
    actual = rows_of(alignment.align_tokens(documents(spark, texts), pair))
    assert [split_aligned_groups(*row[1:]) for row in actual] == [
        groups_of(text) for text in texts
    ]


@pytest.mark.parametrize("broadcast_pairs", [30, 10**6])
def test_link_counts_are_independent_of_broadcast_limit(
    spark, pair, groups_of, broadcast_pairs
):
    texts = [
        generate_text(n, n, lang) for n in range(12) for lang in ("aa", "bb", "cc")
    ]
    docs = documents(spark, texts := [*texts, SPACE_MARK, "ab" + "sk" * 50])
    actual = alignment.compute_link_statistics(
        docs, pair, broadcast_pairs=broadcast_pairs
    )
    assert tuple(map(rows_of, actual)) == reference_statistics(
        list(enumerate(texts)), groups_of
    )


def test_link_statistics_handle_edge_cases_and_empty_input(
    odd_docs, no_docs, pair, groups_of
):
    stats_df = alignment.compute_link_statistics(
        odd_docs, pair, keep=odd_docs.columns
    ).documents
    assert stats_df.columns[: len(odd_docs.columns)] == odd_docs.columns
    expected, _ = reference_statistics([row[:2] for row in EDGE_CASE_ROWS], groups_of)
    assert (
        rows_of(stats_df, "doc_id", *stats_df.columns[len(odd_docs.columns) :])
        == expected
    )
    assert [rows_of(df) for df in alignment.compute_link_statistics(no_docs, pair)] == [
        [],
        [],
    ]


def test_first_tokenizer_must_be_byte_level():
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    with pytest.raises(ValueError, match="byte-level"):
        TokenizerPair(
            f"{tokenizer_dir}/word_bpe_49k.json", f"{tokenizer_dir}/piece_bpe_32k.model"
        )


def test_corpus_token_links_match_reference(spark, small_dir, groups_of):
    rows = rows_of(
        queries.read_corpus_table(spark, small_dir, "documents"), "doc_id", "text"
    )
    assert (
        rows_of(queries.token_links(spark, small_dir))
        == reference_statistics(rows, groups_of)[0]
    )
