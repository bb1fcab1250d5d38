"""An FM-index over one shard's word IDs (Ferragina and Manzini, FOCS 2000), with batched phrase queries."""

from __future__ import annotations

import numpy as np

from sparkbars.llm.batches import lengths_to_offsets

SAMPLE_RATE = 16


class RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - int(self._ones_before[-1])

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(np.bool_)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_indices = positions >> 6
        low_bits_mask = (
            np.uint64(1) << (positions & 63).astype(np.uint64)
        ) - np.uint64(1)
        return self._ones_before[word_indices] + np.bitwise_count(
            self._words[word_indices] & low_bits_mask
        )


class WaveletTree:
    """A wavelet tree with one bit vector per level, in the pointerless layout of Claude and Navarro (SPIRE 2012).

    Symbols are partitioned by their least significant bit first, so the leaves are in stable sorted order. Descending
    from position i along a symbol therefore ends at (number of smaller symbols) + (rank of the symbol before i), which
    is exactly one step of a backward search.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = (symbols & (1 << level)) != 0
            self._levels.append(RankBitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def descend(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the leaf positions reached by following `symbols`, which default to the symbols at `positions`."""
        for level, bits in enumerate(self._levels):
            ones = bits.rank(positions)
            goes_right = bits[positions] if symbols is None else symbols >> level & 1
            positions = np.where(goes_right, bits.zeros + ones, positions - ones)
        return positions


class FmIndex:
    """A phrase index over positive symbols that stores only the Burrows-Wheeler transform and a sampled suffix array."""

    def __init__(self, symbols: np.ndarray, sample_rate: int = SAMPLE_RATE) -> None:
        text = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(text)
        is_sampled = suffixes % sample_rate == 0
        self._rows = len(text)
        self._largest = text.max()
        self._transform = WaveletTree(text[suffixes - 1])
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the range of suffix array rows matching each non-empty phrase `symbols[start : start + length]`."""
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), self._rows)
        remaining = lengths.copy()
        active = np.arange(len(starts))
        while len(active):
            remaining[active] -= 1
            query_symbols = symbols[starts[active] + remaining[active]]
            rows = self._transform.descend(
                np.stack([low[active], high[active]]), query_symbols
            )
            low[active], high[active] = rows * (
                (query_symbols > 0) & (query_symbols <= self._largest)
            )
            active = active[(low[active] < high[active]) & (remaining[active] > 0)]
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row's suffix, applying the LF mapping until it reaches a sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        active, steps = np.arange(len(rows)), 0
        while len(active):
            is_sampled = self._sampled[rows]
            positions[active[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            active = active[~is_sampled]
            rows = self._transform.descend(rows[~is_sampled])
            steps = steps + 1
        return positions


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only tied suffixes. `text` must end in a unique zero."""
    size = len(text)
    symbol_bits = max(1, int(text.max()).bit_length())
    prefix_length = min(63 // symbol_bits, size)
    keys = np.zeros(size, np.int64)
    for shift in range(prefix_length):
        keys <<= symbol_bits
        keys[: size - shift] |= text[shift:]

    suffixes = np.arange(size)
    ranks = np.empty(size, np.int64)
    tied_rows = np.arange(size)
    while len(tied_rows):
        order = np.argsort(keys)
        keys = keys[order]
        tied_suffixes = suffixes[tied_rows][order]
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        suffixes[tied_rows] = tied_suffixes
        ranks[tied_suffixes] = np.maximum.accumulate(tied_rows * is_group_start[:-1])
        still_tied = ~(is_group_start[:-1] & is_group_start[1:])
        tied_rows = tied_rows[still_tied]
        tied_suffixes = tied_suffixes[still_tied]
        keys = ranks[tied_suffixes] * size + ranks[tied_suffixes + prefix_length]
        prefix_length *= 2
    return suffixes
