"""Aligns the output of two tokenizers by splitting texts at their shared token boundaries.

Both tokenizers cover the same bytes. For each one, a dictionary maps a token's end offset to the
cumulative token count. The sorted common offsets split both id lists into alignment groups. Within
a group, every token from one tokenizer is linked to every token from the other.
"""

import json
import os
import re
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from itertools import count, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from caretally.llm import bpe
from caretally.llm.arrays import (
    from_bytes,
    from_lists,
    from_strings,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    select,
    segment_sums,
    to_bytes,
    to_strings,
)
from caretally.llm.batches import CHUNK_SIZE

# A ragged array: flat values and the start offset of each text.
Sequences = tuple[np.ndarray, np.ndarray]

# Bytes that a byte-level vocabulary maps to themselves. The rest map to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# SentencePiece's symbol for a space.
_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
# Possible leading bytes of a whitespace character in UTF-8.
_MAY_BE_WHITESPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
# A short word in the blocks up to Cyrillic, which all recent Unicode versions classify identically.
_SIMPLE_WORD_PATTERN = r"\A[\x00-\x{52f}]{1,64}\z"

_WORDS_AT_ONCE = 20_000


class AlignmentGroups(NamedTuple):
    """Each text's token ids from tokenizers A and B, and the token counts per alignment group."""

    a_ids: Sequences
    b_ids: Sequences
    a_sizes: Sequences
    b_sizes: Sequences

    def links(self) -> tuple[Sequences, Sequences]:
        """Return the distinct (A, B) id pairs in each group and the link count of each pair.

        A pair is packed as ``a_id << 32 | b_id``. In text like 'xfxfxf...' the tokenizers may never
        share a boundary, so each group's ids are deduplicated and counted before pairing.
        """
        a_ids, a_counts, a_sizes = _count_ids_per_group(self.a_ids[0], self.a_sizes[0])
        b_ids, b_counts, b_sizes = _count_ids_per_group(self.b_ids[0], self.b_sizes[0])
        fanout = np.repeat(b_sizes, a_sizes)
        a_idx = np.repeat(np.arange(len(a_ids)), fanout)
        b_idx = concat_ranges(
            np.repeat(lengths_to_offsets(b_sizes)[:-1], a_sizes), fanout
        )
        offsets = lengths_to_offsets(a_sizes * b_sizes)[self.a_sizes[1]]
        return (a_ids[a_idx] << 32 | b_ids[b_idx], offsets), (
            a_counts[a_idx] * b_counts[b_idx],
            offsets,
        )

    def spelled(self) -> Sequences:
        """Serialize the groups as ASCII, e.g. ``1,2|7;3|8,9;``, with the A ids before the pipe."""
        sizes = np.column_stack([self.a_sizes[0], self.b_sizes[0]]).ravel()
        is_b = np.repeat(np.arange(len(sizes)) % 2 == 1, sizes)
        ends = lengths_to_offsets(sizes)
        ids = np.empty(len(is_b), np.int32)
        ids[~is_b], ids[is_b] = self.a_ids[0], self.b_ids[0]
        delimiters = np.full(len(ids), ord(","), np.uint8)
        delimiters[ends[1::2] - 1], delimiters[ends[2::2] - 1] = ord("|"), ord(";")
        digits, digit_offsets = from_strings(pa.array(ids).cast(pa.string()))
        id_offsets = self.a_ids[1] + self.b_ids[1]
        return (
            np.insert(digits, digit_offsets[1:], delimiters),
            digit_offsets[id_offsets] + id_offsets,
        )


class TokenizerPair:
    """Tokenizer A, a byte-level ``tokenizer.json``, and tokenizer B, a SentencePiece model.

    B prepends a space to each text, so A's input gets one too. Special token strings are treated as
    plain text. Texts that are null or empty, or do not round-trip through both tokenizers, yield no
    tokens. Both files are read at construction and serialized with the tasks.
    """

    def __init__(self, byte_level_file: str, sentencepiece_file: str):
        self._a_file = Path(byte_level_file).read_text("utf-8")
        self._b_file = Path(sentencepiece_file).read_bytes()
        config = json.loads(self._a_file)
        pre_tokenizer = config["pre_tokenizer"] or {}
        if pre_tokenizer.get("type") != "ByteLevel":
            raise ValueError(f"{byte_level_file} is no byte-level tokenizer.")
        self._a_keeps_to_words = (
            pre_tokenizer.get("use_regex", True) and not config["normalizer"]
        )
        self._a_batched = bpe.Tokenizer(byte_level_file)
        special_tokens = [
            re.escape(token["content"]) for token in config["added_tokens"]
        ]
        self._a_specials = "|".join(special_tokens) or r"\A\z"

    def __getstate__(self) -> dict:
        """Exclude cached properties from pickling, since each task rebuilds them."""
        return {
            name: value
            for name, value in vars(self).items()
            if not hasattr(type(self), name)
        }

    def align(
        self,
        texts: pa.Array,
        transform: Callable[[AlignmentGroups], Sequence[Sequences]] = tuple,
    ) -> Iterator[list[Sequences]]:
        """Yield ``AlignmentGroups``, or their ``transform`` output, in chunks of whole texts.

        Tokens never cross the space before a word, so each distinct word is aligned only once. The
        output of ``transform`` for a text must therefore equal its concatenated per-word outputs.
        """
        words, word_offsets, byte_offsets = self._words(texts)
        words = words.dictionary_encode()
        packed, lossless_masks = [], []
        for start in range(0, len(words.dictionary) + 1, _WORDS_AT_ONCE):
            groups, is_lossless = self._group(
                words.dictionary.slice(start, _WORDS_AT_ONCE)
            )
            transformed = transform(groups)
            packed.append([to_bytes(*column) for column in transformed])
            lossless_masks.append(is_lossless)
        by_word = [pa.concat_arrays(column) for column in zip(*packed)]

        word_ids = words.indices.to_numpy()
        is_valid = (
            segment_sums(~np.concatenate(lossless_masks)[word_ids], word_offsets) == 0
        )
        word_ids, offsets = select(
            word_ids, word_offsets, np.repeat(is_valid, np.diff(word_offsets))
        )
        chunk_starts = np.flatnonzero(
            np.diff(byte_offsets[:-1] // CHUNK_SIZE, prepend=-1)
        )
        for start, end in pairwise([*chunk_starts, len(texts)]):
            chunk_word_ids, bounds = (
                word_ids[offsets[start] : offsets[end]],
                offsets[start : end + 1],
            )
            gathered = (
                from_bytes(c.take(chunk_word_ids), v.dtype)
                for c, (v, _) in zip(by_word, transformed)
            )
            yield [
                (values, value_offsets[bounds - bounds[0]])
                for values, value_offsets in gathered
            ]

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Split texts into space-prefixed words. Also return each text's word and byte offsets."""
        data, offsets = from_strings(texts)
        is_nonempty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][is_nonempty], 0x20)
        offsets = offsets + lengths_to_offsets(is_nonempty)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._keeps_to_words:
            is_boundary[1:-2] = (
                (data[:-2] != 0x20)
                & (data[1:-1] == 0x20)
                & ~_MAY_BE_WHITESPACE[data[2:]]
            )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return (
            to_strings(data, boundaries),
            np.searchsorted(boundaries, offsets),
            offsets,
        )

    def _group(self, texts: pa.Array) -> tuple[AlignmentGroups, np.ndarray]:
        """Align space-prefixed texts, and flag those that both tokenizers encode losslessly."""
        b_ids = self._b.encode([text[1:] for text in texts.to_pylist()], num_threads=1)
        a_tokens = _Tokens.of(self._encode_a(texts), self._a_bytes)
        b_tokens = _Tokens.of(pa.array(b_ids, pa.list_(pa.int32())), self._b_bytes)
        is_lossless = a_tokens.spell(texts) & b_tokens.spell(texts)
        (a_ids, a_ends), (b_ids, b_ends) = a_tokens.only(is_lossless), b_tokens.only(
            is_lossless
        )

        # The texts are concatenated. Each ends on a shared boundary, so no group spans two texts.
        a_counts, b_counts = (
            dict(zip(ends.tolist(), count())) for ends in (a_ends, b_ends)
        )
        shared_ends = sorted(a_counts.keys() & b_counts.keys())
        a_splits, b_splits = (
            np.array([counts[end] for end in shared_ends])
            for counts in (a_counts, b_counts)
        )
        offsets = np.searchsorted(a_splits, a_ids[1])
        sizes = (
            (np.diff(splits).astype(np.int32), offsets)
            for splits in (a_splits, b_splits)
        )
        return AlignmentGroups(a_ids, b_ids, *sizes), is_lossless

    def _encode_a(self, texts: pa.Array) -> pa.Array:
        """Encode with tokenizer A. Batching simple words gives the same ids several times faster."""
        needs_fallback = ~np.asarray(
            pc.match_substring_regex(texts, _SIMPLE_WORD_PATTERN)
        )
        needs_fallback |= np.asarray(pc.match_substring_regex(texts, self._a_specials))
        simple_ids = self._a_batched.encode(texts.filter(~needs_fallback))
        fallback = self._a.encode_batch_fast(
            texts.filter(needs_fallback).to_pylist(), add_special_tokens=False
        )
        all_ids = pa.concat_arrays(
            [
                simple_ids,
                pa.array([encoding.ids for encoding in fallback], simple_ids.type),
            ]
        )
        return all_ids.take(needs_fallback.argsort(kind="stable").argsort())

    @cached_property
    def _a(self) -> Tokenizer:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._a_file)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _b(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._b_file)

    @cached_property
    def _a_bytes(self) -> pa.Array:
        non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        byte_decoder = dict(enumerate(non_printable, start=0x100))
        tokens = map(self._a.id_to_token, range(max(self._a.get_vocab().values()) + 1))
        return pa.array(
            [
                (t or "").translate(byte_decoder).encode("latin-1", "ignore")
                for t in tokens
            ]
        )

    @cached_property
    def _b_bytes(self) -> pa.Array:
        def decode_piece(token_id: int) -> bytes:
            piece = self._b.id_to_piece(token_id)
            if self._b.is_byte(token_id):
                return bytes([int(piece.strip("<>"), 16)])
            return piece.replace(_SPACE_MARKER, " ").encode()

        return pa.array(
            [decode_piece(token_id) for token_id in range(self._b.get_piece_size())]
        )

    @cached_property
    def _keeps_to_words(self) -> bool:
        pieces = self._b_bytes.to_pylist()
        return self._a_keeps_to_words and not any(
            b" " in piece.lstrip(b" ") for piece in pieces
        )


class _Tokens(NamedTuple):
    """Token ids for a batch of texts, and the decoded bytes of each token."""

    ids: Sequences
    data: Sequences

    @classmethod
    def of(cls, id_lists: pa.Array, id_to_bytes: pa.Array) -> "_Tokens":
        ids, offsets = from_lists(id_lists)
        return cls((ids, offsets), from_bytes(id_to_bytes.take(ids), np.uint8))

    def spell(self, texts: pa.Array) -> np.ndarray:
        """Return a mask of the texts whose tokens decode back to the original bytes."""
        data, byte_offsets = self.data
        return np.asarray(pc.equal(to_bytes(data, byte_offsets[self.ids[1]]), texts))

    def only(self, text_mask: np.ndarray) -> tuple[Sequences, np.ndarray]:
        """Return the selected texts' token ids and cumulative token byte offsets, starting at 0."""
        ids, offsets = self.ids
        token_mask = np.repeat(text_mask, np.diff(offsets))
        return select(ids, offsets, token_mask), lengths_to_offsets(
            np.diff(self.data[1])[token_mask]
        )


def _count_ids_per_group(
    ids: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each group's distinct ids, their frequencies, and the distinct count per group."""
    keys, counts = np.unique(
        offsets_to_segment_ids(lengths_to_offsets(sizes)) << 32 | ids,
        return_counts=True,
    )
    return keys % 2**32, counts, np.bincount(keys >> 32, minlength=len(sizes))
