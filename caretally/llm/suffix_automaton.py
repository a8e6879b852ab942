"""A suffix automaton that splits texts into the longest phrases found in a sample of any length."""

from array import array
from typing import NamedTuple

import numpy as np

from caretally.llm.arrays import lengths_to_offsets, concat_ranges

_BYTES = [bytes([value]) for value in range(256)]


class PhraseParser(NamedTuple):
    """The automaton's transition table, where a mismatched symbol starts the next phrase.

    A state ``s`` below ``n_symbols`` means a phrase has just started with symbol ``s``. Symbol 0
    represents every byte missing from the sample. Nearly all states have a single transition, so
    the table is a bitmap over (state, symbol) pairs, and a set bit's rank indexes ``targets``.
    """

    sample_bytes: int
    n_symbols: int
    symbol_of: np.ndarray
    marks: np.ndarray
    ranks: np.ndarray
    targets: np.ndarray

    @classmethod
    def of(cls, sample: bytes) -> "PhraseParser":
        """Build the parser in linear time. It uses about 25 bytes of memory per sample byte."""
        alphabet = sorted(set(sample))
        symbol_of = np.zeros(256, np.uint8)
        n_symbols = len(alphabet) + 1
        symbol_of[alphabet] = np.arange(1, n_symbols)
        symbols, offsets, targets = _build_automaton(
            sample.translate(symbol_of.tobytes())
        )

        root_targets = [
            targets[offsets[0] + symbols[0].index(symbol)]
            for symbol in range(1, n_symbols)
        ]
        rows = [b"", *(symbols[state] for state in root_targets), *symbols]
        n_transitions = np.fromiter(map(len, rows), np.int64)
        bit_indices = np.repeat(np.arange(len(rows)) * n_symbols, n_transitions)
        bit_indices += np.frombuffer(b"".join(rows), np.uint8)
        starts = np.concatenate([[0], np.asarray(offsets)[root_targets], offsets])
        next_states = (
            n_symbols
            + np.asarray(targets)[
                concat_ranges(starts, n_transitions)[np.argsort(bit_indices)]
            ]
        )
        bitmap = np.zeros(len(rows) * n_symbols // 64 + 1, np.uint64)
        np.add.at(
            bitmap,
            bit_indices >> 6,
            np.uint64(1) << (bit_indices & 63).astype(np.uint64),
        )
        ranks = lengths_to_offsets(np.bitwise_count(bitmap))[1:].astype(np.int32)
        return cls(
            len(sample),
            n_symbols,
            symbol_of,
            bitmap,
            ranks,
            np.pad(next_states, (0, 1)),
        )

    def step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Advance an array of states by one symbol each."""
        bit_indices = states.astype(np.int64) * self.n_symbols + symbols
        word_indices = bit_indices >> 6
        high_bits = self.marks.take(word_indices) >> (bit_indices & 63).view(np.uint64)
        targets = self.targets.take(
            self.ranks.take(word_indices) - np.bitwise_count(high_bits)
        )
        return np.where(high_bits & np.uint64(1), targets, symbols)

    def step_one(self, state: int, symbol: int) -> int:
        """Advance a single state by one symbol."""
        word_index, bit_offset = divmod(state * self.n_symbols + symbol, 64)
        if (high_bits := self.marks.item(word_index) >> bit_offset) & 1:
            return self.targets.item(
                self.ranks.item(word_index) - high_bits.bit_count()
            )
        return symbol


def _build_automaton(sample: bytes) -> tuple[list[bytes], array, array]:
    """Return each state's outgoing symbols, its offset into the flat target array, and that array.

    Starting at state 0, the automaton accepts exactly the sample's substrings
    (Blumer et al., 1985).
    """
    symbols = []
    offsets = array("q")
    targets = array("i")
    suffix_links, depths = array("i"), array("i")

    def add_state(out_symbols: bytes, suffix_link: int, depth: int) -> int:
        symbols.append(out_symbols)
        offsets.append(len(targets))
        suffix_links.append(suffix_link)
        depths.append(depth)
        return len(symbols) - 1

    last = add_state(b"", -1, 0)
    for symbol in sample:
        state = last
        last = add_state(b"", 0, depths[last] + 1)
        while state >= 0 and symbol not in (out_symbols := symbols[state]):
            start, offsets[state] = offsets[state], len(targets)
            targets.extend(targets[start : start + len(out_symbols)])
            targets.append(last)
            symbols[state], state = out_symbols + _BYTES[symbol], suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = target = targets[
            offsets[state] + out_symbols.index(symbol)
        ]
        if depths[target] > depths[state] + 1:
            clone = add_state(symbols[target], suffix_links[target], depths[state] + 1)
            targets.extend(
                targets[offsets[target] : offsets[target] + len(symbols[target])]
            )
            suffix_links[last] = suffix_links[target] = clone
            while state >= 0:
                transition = offsets[state] + symbols[state].index(symbol)
                if targets[transition] != target:
                    break
                targets[transition], state = clone, suffix_links[state]
    return symbols, offsets, targets
