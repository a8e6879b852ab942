"""Vectorized byte-pair encoding (BPE) and decoding.

Each task deduplicates the words in a chunk of texts and stores their symbols in one flat array.
Each merge round looks up pairs by binary search over the sorted pair keys and merges the
lowest-ranked pair of every word. There is no shuffle, and only the vocabulary is broadcast.
"""

import json
import unicodedata
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretally.llm.arrays import (
    from_lists,
    from_strings,
    lengths_to_offsets,
    select,
    segment_sums,
    to_lists,
    to_strings,
)
from caretally.llm.batches import map_column, named, as_utf8_text

# Larger chunks have a lower fraction of distinct words, so they deduplicate better.
_CHUNK_BYTES = 4 << 20

# The two common pre-tokenizer patterns: one keeps a word's leading space, the other drops whitespace.
_SPACE_PREFIXED_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_BARE_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}

# A single word of A-Z and lowercase Latin, Greek or Cyrillic letters, which NFC leaves unchanged.
_LOWERCASE_LETTERS = "".join(
    c for c in map(chr, range(0x530)) if unicodedata.category(c) == "Ll"
)
_SIMPLE_WORD_PATTERN = f"^ ?[A-Z{_LOWERCASE_LETTERS}]+$"
# The most common word delimiters other than a space.
_PUNCTUATION = ".,\n"


def encode(
    docs: DataFrame,
    tokenizer: "Tokenizer",
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize each row's full text and return the ``keep`` columns plus the token ``ids``.

    Null or empty text yields no tokens. Duplicate rows are preserved, empty input gives empty
    output, and a ``keep`` column named ``ids`` is replaced.
    """
    return map_column(
        docs,
        as_utf8_text(text),
        lambda texts: [tokenizer.encode(texts)],
        "ids array<int>",
        keep,
        _CHUNK_BYTES,
    )


def decode(
    df: DataFrame,
    tokenizer: "Tokenizer",
    ids: str = "ids",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Decode each row's token ids and return the ``keep`` columns plus the ``decoded`` text.

    Special tokens are included. Null and unknown ids are skipped, a null list gives ``''``, and
    invalid UTF-8 bytes become U+FFFD. A ``keep`` column named ``decoded`` is replaced.
    """
    token_ids = named(ids).cast("array<int>")
    decoded_df = map_column(
        df, token_ids, lambda ids: [tokenizer.decode(ids)], "decoded binary", keep
    )
    return _cast_decoded_to_string(decoded_df)


def round_trip(
    docs: DataFrame,
    tokenizer: "Tokenizer",
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Encode and decode each row's text, returning the ``keep`` columns, ``ids`` and ``decoded``.

    Equivalent to ``encode`` followed by ``decode``, including edge cases, but each task needs one
    Python worker instead of two, and the ids are transferred once instead of three times.
    """

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids = tokenizer.encode(texts)
        return [ids, tokenizer.decode(ids)]

    schema = "ids array<int>, decoded binary"
    return _cast_decoded_to_string(
        map_column(
            docs, as_utf8_text(text), encode_and_decode, schema, keep, _CHUNK_BYTES
        )
    )


class MergeTable:
    """The ranked BPE merge rules of a vocabulary, as ``(left, right, merged)`` token ids."""

    def __init__(self, merges: np.ndarray, n_ids: int):
        left, right, self._merged = merges.astype(np.int32).reshape(-1, 3).T
        self._n_ids, self._no_rank = n_ids, len(left)
        rank_by_token = np.full(n_ids, -1)
        rank_by_token[self._merged] = np.arange(len(left))
        if (
            np.maximum(rank_by_token[left], rank_by_token[right])
            >= np.arange(len(left))
        ).any():
            raise ValueError(
                "Every merge must come after those that make its two parts."
            )
        keys = left.astype(np.int64) * n_ids + right
        order = np.argsort(keys)
        self._keys = np.append(keys[order], n_ids**2)
        self._ranks = np.append(order, self._no_rank).astype(np.int32)

    def apply(self, symbols: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
        """Merge the symbols of non-empty words until no rule applies, returning one list per word."""
        word_ids = np.arange(len(lengths))
        ranks = self._rank(symbols, np.roll(symbols, -1))
        finished = [(word_ids[:0], lengths[:0], symbols[:0])]
        while len(word_ids):
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = self._no_rank
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            can_merge = min_ranks < self._no_rank
            keep_mask = np.repeat(can_merge, lengths)
            finished.append(
                (word_ids[~can_merge], lengths[~can_merge], symbols[~keep_mask])
            )

            pair_starts = _drop_overlapping_pairs(
                np.flatnonzero((ranks == np.repeat(min_ranks, lengths)) & keep_mask)
            )
            symbols[pair_starts] = self._merged[ranks[pair_starts]]
            ranks[pair_starts] = -1
            keep_mask[pair_starts + 1] = False
            lengths = (lengths - np.diff(np.searchsorted(pair_starts, offsets)))[
                can_merge
            ]
            word_ids = word_ids[can_merge]
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]

            # Only the pairs adjacent to a merged symbol need their ranks recomputed.
            merged_idx = np.flatnonzero(ranks < 0)
            ranks[merged_idx] = self._rank(
                symbols[merged_idx], symbols.take(merged_idx + 1, mode="wrap")
            )
            ranks[merged_idx - 1] = self._rank(
                symbols[merged_idx - 1], symbols[merged_idx]
            )
        word_ids, lengths, symbols = map(np.concatenate, zip(*finished))
        return to_lists(symbols, lengths_to_offsets(lengths)).take(
            np.argsort(word_ids, kind="stable")
        )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) * self._n_ids + right
        indices = np.searchsorted(self._keys, keys)
        return np.where(
            self._keys[indices] == keys, self._ranks[indices], self._no_rank
        )


class Tokenizer:
    """A byte-level BPE tokenizer loaded from a ``tokenizer.json`` file.

    Supports words with a leading space or an end-of-word suffix, and rejects other configurations.
    Truncation, padding and post-processing settings are ignored.

    Character classes and normalization use the running Python's Unicode tables, so other
    implementations may differ on characters added in recent Unicode versions.
    """

    def __init__(self, path: str | Path):
        settings = json.loads(Path(path).read_text("utf-8"))
        model = settings["model"]
        added_tokens = settings["added_tokens"]
        _validate_settings(settings)
        self._pattern = regex.compile(_get_pretokenizer_pattern(settings))
        self._steps = [
            step["type"] for step in _steps(settings["normalizer"], "normalizers")
        ]

        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        alphabet = _byte_alphabet()
        self._inner_ids = np.array([vocab[char] for char in alphabet], np.int32)
        self._final_ids = np.array(
            [vocab[char + suffix] for char in alphabet], np.int32
        )
        self._special_ids = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = (
            f"({'|'.join(map(regex.escape, longest_first))})"
            if added_tokens
            else r"([^\s\S])"
        )
        self._stops = [
            ord(char) for char in _PUNCTUATION if char not in "".join(self._special_ids)
        ]

        id_to_token = {
            token_id: token for token, token_id in (vocab | self._special_ids).items()
        }
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        merges = np.array(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        )
        self._merges = MergeTable(merges, max(id_to_token) + 1)

        # Without a decoder, tokens are emitted verbatim and joined with spaces.
        id_to_bytes = {
            token_id: token.encode() for token_id, token in id_to_token.items()
        }
        if settings["decoder"]:
            char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
            regular_tokens = (
                token for token in vocab if token not in self._special_ids
            )
            id_to_bytes |= {
                vocab[token]: bytes(map(char_to_byte.get, token))
                for token in regular_tokens
            }
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_token) + 1)), pa.binary()
        )
        self._separator = b"" if settings["decoder"] else b" "

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        data, offsets = from_strings(texts)
        # A space after a visible ASCII character, or a delimiter after a letter, is always a word
        # boundary. Split there and deduplicate, so each distinct segment is encoded only once.
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == 0x20) & (data[:-1] > 0x20) & (data[:-1] < 0x7F)
        is_letter = (data[:-1] >= ord("a")) & (data[:-1] <= ord("z"))
        for delimiter in self._stops:
            is_boundary[1:-1] |= is_letter & (data[1:] == delimiter)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = to_strings(data, boundaries).dictionary_encode()
        encoded = self._encode_distinct(segments.dictionary)
        return _concat_lists(
            encoded.take(segments.indices), np.searchsorted(boundaries, offsets)
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to UTF-8 bytes."""
        ids, offsets = from_lists(id_lists)
        ids, offsets = select(ids, offsets, (ids >= 0) & (ids < len(self._spellings)))
        token_bytes = self._spellings.take(ids.astype(np.int32))
        offsets = lengths_to_offsets(
            segment_sums(token_bytes.is_valid().to_numpy(zero_copy_only=False), offsets)
        )
        return pc.binary_join(
            to_lists(token_bytes.drop_null(), offsets), self._separator
        )

    def _encode_distinct(self, texts: pa.Array) -> pa.ListArray:
        if not pc.any(pc.match_substring_regex(texts, self._special)).as_py():
            return self._encode_plain(texts)
        split_on_special = regex.compile(self._special).split
        parts_by_text = [split_on_special(text) for text in texts.to_pylist()]
        flat_parts = [part for parts in parts_by_text for part in parts]
        special_indices = {
            token: len(flat_parts) + i for i, token in enumerate(self._special_ids)
        }
        encoded_special = pa.array(
            [[token_id] for token_id in self._special_ids.values()],
            pa.list_(pa.int32()),
        )
        encoded = pa.concat_arrays(
            [self._encode_plain(pa.array(flat_parts, texts.type)), encoded_special]
        )
        encoded_parts = encoded.take(
            [special_indices.get(part, i) for i, part in enumerate(flat_parts)]
        )
        return _concat_lists(
            encoded_parts, lengths_to_offsets([len(parts) for parts in parts_by_text])
        )

    def _encode_plain(self, texts: pa.Array) -> pa.ListArray:
        word_lists = self._words(texts)
        words = word_lists.flatten().dictionary_encode()
        data, offsets = from_strings(words.dictionary)
        symbols = self._inner_ids[data]
        symbols[offsets[1:] - 1] = self._final_ids[data[offsets[1:] - 1]]
        merged = self._merges.apply(symbols, np.diff(offsets))
        return _concat_lists(merged.take(words.indices), word_lists.offsets.to_numpy())

    def _words(self, texts: pa.Array) -> pa.ListArray:
        """Normalize and pre-tokenize texts. Most are one simple word and take an Arrow fast path."""
        is_simple = np.asarray(pc.match_substring_regex(texts, _SIMPLE_WORD_PATTERN))
        simple_words, other_texts = (
            texts.filter(is_simple),
            texts.filter(~is_simple).to_pylist(),
        )
        for step in self._steps:
            if step == "NFC":
                other_texts = [
                    unicodedata.normalize("NFC", text) for text in other_texts
                ]
            elif step == "Lowercase":
                # Lowercasing is per character, so avoid the special word-final form of sigma.
                other_texts = [text.replace("Σ", "σ").lower() for text in other_texts]
                simple_words = pc.ascii_lower(simple_words)
        if self._pattern.pattern == _BARE_WORD_PATTERN:
            simple_words = pc.ascii_ltrim(simple_words, " ")
        split_texts = pa.array(
            map(self._pattern.findall, other_texts),
            pa.list_(texts.type),
            size=len(other_texts),
        )
        word_lists = pa.concat_arrays(
            [split_texts, to_lists(simple_words, np.arange(len(simple_words) + 1))]
        )
        return word_lists.take(
            np.argsort(np.argsort(is_simple, kind="stable"), kind="stable")
        )


def _cast_decoded_to_string(df: DataFrame) -> DataFrame:
    return df.withColumn("decoded", F.make_valid_utf8(F.col("decoded").cast("string")))


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    return to_lists(lists.values, lists.offsets.to_numpy()[offsets])


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of overlapping pairs, as in ``aaaa``, starting from the left."""
    is_run_start = np.diff(positions, prepend=-2) > 1
    run_start = np.maximum.accumulate(np.where(is_run_start, positions, 0))
    return positions[(positions - run_start) & 1 == 0]


def _byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, otherwise the next code point from U+0100."""
    remapped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return [
        chr(0x100 + remapped_bytes.index(byte) if byte in remapped_bytes else byte)
        for byte in range(256)
    ]


def _steps(section: dict | None, steps_key: str) -> list[dict]:
    return section.get(steps_key, [section]) if section else []


def _get_pretokenizer_pattern(settings: dict) -> str:
    match _steps(settings["pre_tokenizer"], "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _SPACE_PREFIXED_WORD_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if pattern in (_SPACE_PREFIXED_WORD_PATTERN, _BARE_WORD_PATTERN):
            return pattern
    raise ValueError("The tokenizer file has an unsupported pre-tokenizer.")


def _validate_settings(settings: dict) -> None:
    model = settings["model"]
    supported_normalizers = [{"type": "NFC"}, {"type": "Lowercase"}]
    if _get_pretokenizer_pattern(settings) == _BARE_WORD_PATTERN:
        supported_normalizers.append(_WHITESPACE_NORMALIZER)
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    checks = {
        "model": model["type"] == "BPE"
        and not any(map(model.get, unsupported_options)),
        "normalizer": all(
            step in supported_normalizers
            for step in _steps(settings["normalizer"], "normalizers")
        ),
        "decoder": not settings["decoder"]
        or settings["decoder"]["type"] == "ByteLevel",
        "added token": not any(
            " " in token["content"]
            or any(map(token.get, ("single_word", "lstrip", "rstrip")))
            or (token["normalized"] and settings["normalizer"])
            for token in settings["added_tokens"]
        ),
    }
    for component, is_supported in checks.items():
        if not is_supported:
            raise ValueError(f"The tokenizer file has an unsupported {component}.")
