"""Recompression (Jez, JACM 2016): parse word sequences so that identical passages get identical interior symbols.

Each round replaces every run of a repeated symbol with a new symbol (block compression), then does the same for every
pair of a left and a right symbol (pair compression). A new symbol's name is a hash of the symbols it replaces, and that
hash determines whether it is a left or a right symbol. Names are therefore consistent across tasks without a shared
dictionary.

The parse at the boundaries of a passage depends on the surrounding text. Each symbol therefore tracks its context: a
range of words that produces the same symbol wherever it occurs. A symbol is interior to a passage if the passage
contains its entire context.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

# Hash mixing constants: an odd multiplier and the two multipliers of the SplitMix64 finalizer.
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

# Each round merges a quarter of all adjacent pairs, so the average symbol length grows by this factor.
_GROWTH_FACTOR = 4 / 3

# Target anchor length as a fraction of the window size.
_ANCHOR_FRACTION = 1 / 6


class Symbols(NamedTuple):
    """Parallel arrays of symbol names, word ranges and context ranges. End offsets are exclusive."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    context_start: np.ndarray
    context_end: np.ndarray

    def take(self, indices: np.ndarray) -> Symbols:
        return Symbols(*(column.take(indices) for column in self))


def hash_words(words: pa.Array) -> np.ndarray:
    """Hash each word to produce the initial symbol names."""
    encoded = words.dictionary_encode()
    distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    ).take(encoded.indices)


def window_anchors(words: np.ndarray, window_size: int) -> tuple[Symbols, np.ndarray]:
    """Return the symbols from all rounds and the index of the anchor for each sliding window of `window_size` words.

    An anchor is an interior symbol chosen from the window's words alone, so identical windows have identical anchors at
    the same offsets. A single word is its own context, so every window has an anchor. Entries for windows that extend
    past the end of `words` are undefined.
    """
    positions = np.arange(len(words), dtype=np.int32)
    symbols = Symbols(words, positions, positions + 1, positions, positions + 1)
    symbols_by_round = [symbols]
    for round_index in range(
        math.ceil(math.log(window_size, _GROWTH_FACTOR)) if len(words) else 0
    ):
        symbols, is_new = recompress(symbols, words, round_index)
        symbols_by_round.append(
            symbols.take(
                np.flatnonzero(
                    is_new
                    & (symbols.context_end - symbols.context_start <= window_size)
                )
            )
        )
    symbols = Symbols(*map(np.concatenate, zip(*symbols_by_round)))

    # Prefer longer symbols, up to a length at which chance matches are rare. Break ties by the shortest context, which
    # is interior to the most windows, then by the latest round, then by the rightmost position.
    capped_length = np.minimum(
        symbols.end - symbols.start, math.ceil(window_size * _ANCHOR_FRACTION)
    ).astype(np.int64)
    slack = window_size - (symbols.context_end - symbols.context_start)
    priority = (capped_length * window_size + slack) * len(capped_length) + np.arange(
        len(capped_length)
    )
    merged = slice(len(words), None)
    first_window = np.maximum(symbols.context_end[merged] - window_size, 0)
    last_window = symbols.context_start[merged]
    max_priority = np.maximum(
        priority[: len(words)],
        _range_maxima(len(words), first_window, last_window + 1, priority[merged]),
    )
    return symbols, max_priority % max(len(capped_length), 1)


def recompress(
    symbols: Symbols, words: np.ndarray, round_index: int
) -> tuple[Symbols, np.ndarray]:
    """Apply one recompression round to a parse of `words`. Return the coarser parse and a mask of its new symbols."""
    # Block compression. A run inherits its symbol's side, so each boundary depends only on the two adjacent symbols.
    run_bounds = np.flatnonzero(
        np.concatenate([[True], symbols.name[1:] != symbols.name[:-1], [True]])
    )
    names = symbols.name.take(run_bounds[:-1])
    run_lengths = np.diff(run_bounds)
    is_left = (names >> np.uint64(round_index % 64) & np.uint64(1)).astype(np.bool_)
    runs = np.flatnonzero(run_lengths > 1)
    names[runs] = _combine_hashes(names[runs], run_lengths[runs].astype(np.uint64))

    # Pair compression.
    pair_bounds = np.flatnonzero(
        np.concatenate([[True], ~is_left[:-1] | is_left[1:], [True]])
    )
    heads = pair_bounds[:-1]
    tails = pair_bounds[1:] - 1
    pairs = np.flatnonzero(heads != tails)
    new_names = names.take(heads)
    new_names[pairs] = _combine_hashes(new_names[pairs], names.take(tails[pairs]))

    first_child = run_bounds.take(heads)
    last_child = run_bounds.take(tails + 1) - 1
    start = symbols.start.take(first_child)
    end = symbols.end.take(last_child)

    # A left symbol can merge with its left neighbor only as part of a run, which one differing word rules out.
    # Otherwise the context must include that neighbor. The same applies to a right symbol and its right neighbor.
    left_closed = is_left.take(heads) & (
        words.take(start - 1) != words.take(symbols.end.take(first_child) - 1)
    )
    right_closed = ~is_left.take(tails) & (
        words.take(end, mode="clip") != words.take(symbols.start.take(last_child))
    )
    context_first = first_child - ~left_closed
    context_last = last_child + ~right_closed

    def merge_context_bounds(
        combine: np.ufunc, bounds: np.ndarray, own_bounds: np.ndarray
    ) -> np.ndarray:
        neighbor_bounds = combine(
            bounds.take(context_first, mode="clip"),
            bounds.take(context_last, mode="clip"),
        )
        return combine(
            combine(combine.reduceat(bounds, first_child), neighbor_bounds), own_bounds
        )

    context = merge_context_bounds(
        np.minimum, symbols.context_start, start - 1
    ), merge_context_bounds(np.maximum, symbols.context_end, end + 1)
    return Symbols(new_names, start, end, *context), first_child != last_child


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * np.uint64(_GOLDEN_RATIO_64) + right
    for multiplier in _MIX_MULTIPLIERS:
        mixed = (mixed ^ mixed >> np.uint64(31)) * np.uint64(multiplier)
    return mixed ^ mixed >> np.uint64(31)


def _range_maxima(
    size: int, starts: np.ndarray, ends: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """For each of `size` positions, return the maximum value among the ranges that cover it, or 0 if none does.

    As in a sparse table, each range is covered by two intervals of power-of-two length.
    """
    lengths = ends - starts
    maxima = np.zeros(size, np.int64)
    for level in reversed(range(int(lengths.max(initial=0)).bit_length())):
        span = 1 << level
        maxima[span:] = np.maximum(maxima[span:], maxima[: size - span])
        level_ranges = np.flatnonzero(lengths >> level == 1)
        np.maximum.at(maxima, starts.take(level_ranges), values.take(level_ranges))
        np.maximum.at(maxima, ends.take(level_ranges) - span, values.take(level_ranges))
    return maxima
