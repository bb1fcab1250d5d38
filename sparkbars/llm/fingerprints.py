"""Document fingerprints as arrays of prefix polynomial hashes (Karp and Rabin, 1987).

The hash of any span is computed from two array entries. Spans can therefore be compared in constant time, and the
longest common extension from any two positions is found by binary search. The arrays are larger than the text, so they
are built inside the task that queries them, and only query results and whole-text fingerprints are returned.

Three 32-bit primes make accidental collisions negligible. The bases are fixed so that fingerprints can be persisted,
which means they offer no protection against adversarial collisions.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkbars.llm.batches import (
    code_points,
    list_array,
    lengths_to_offsets,
    struct_array,
    make_text_udf,
)

# The three largest primes below 2**32, and an arbitrary base for each.
MODULI = (4294967291, 4294967279, 4294967231)
BASES = (2718281828, 3141592653, 1618033988)

_MODULI = np.array(MODULI, np.uint64)[:, None]
_STRIDE_BITS = 14


def fingerprint(text: Column | str) -> Column:
    """Return 32 hex digits encoding the text's length in code points and its hash. Null is treated as empty."""
    return make_text_udf(lambda texts: PrefixHashes(texts).fingerprints(), "string")(
        text
    )


def compare_texts(text: Column | str, *others: Column | str) -> Column:
    """Return a struct of `fingerprints` for all texts and `likeness`, the similarity of `text` to each of `others`.

    Similarity is the combined length of the common prefix and suffix, as a fraction of the longer text. It is 1 for
    equal texts, including two empty ones, and less than 1 otherwise.
    """

    def kernel(*columns: pa.Array) -> pa.Array:
        text_hashes, *other_hashes = all_hashes = [
            PrefixHashes(texts) for texts in columns
        ]
        row_offsets = np.arange(len(text_hashes.lengths) + 1)
        fingerprints = np.stack(
            [
                hashes.fingerprints().to_numpy(zero_copy_only=False)
                for hashes in all_hashes
            ],
            axis=1,
        )
        similarities = np.array(
            [text_hashes.likeness(other) for other in other_hashes], np.float64
        ).T
        return struct_array(
            fingerprints=list_array(
                pa.array(fingerprints.ravel(), pa.string()),
                row_offsets * len(all_hashes),
            ),
            likeness=list_array(similarities.ravel(), row_offsets * len(other_hashes)),
        )

    return make_text_udf(kernel, "fingerprints array<string>, likeness array<double>")(
        text, *others
    )


def common_extension(
    text: Column | str, start: Column, other: Column | str, other_start: Column
) -> Column:
    """Count the consecutive matching code points from two 0-based positions; null if either is out of bounds."""

    def kernel(
        texts: pa.Array, others: pa.Array, starts: pa.Array, other_starts: pa.Array
    ) -> pa.Array:
        left = PrefixHashes(texts)
        right = PrefixHashes(others)
        left_starts = starts.fill_null(-1).to_numpy()
        right_starts = other_starts.fill_null(-1).to_numpy()
        valid = (
            (left_starts >= 0)
            & (left_starts <= left.lengths)
            & (right_starts >= 0)
            & (right_starts <= right.lengths)
        )
        return pa.array(
            left.common_extension(left_starts * valid, right, right_starts * valid),
            mask=~valid,
        )

    return make_text_udf(kernel, "long")(
        text, other, start.cast("long"), other_start.cast("long")
    )


def spans_equal(
    text: Column | str,
    start: Column,
    other: Column | str,
    other_start: Column,
    length: Column,
) -> Column:
    """Check whether two spans of `length` code points are equal; null if either is out of bounds."""

    def kernel(texts: pa.Array, others: pa.Array, *span_args: pa.Array) -> pa.Array:
        left = PrefixHashes(texts)
        right = PrefixHashes(others)
        left_starts, right_starts, sizes = (
            column.fill_null(-1).to_numpy() for column in span_args
        )
        valid = (
            np.min(
                [
                    left_starts,
                    right_starts,
                    sizes,
                    left.lengths - left_starts - sizes,
                    right.lengths - right_starts - sizes,
                ],
                axis=0,
            )
            >= 0
        )
        equal = left.span_hashes(
            left_starts * valid, sizes * valid
        ) == right.span_hashes(right_starts * valid, sizes * valid)
        return pa.array(equal.all(axis=0), mask=~valid)

    span_args = (F.lit(arg).cast("long") for arg in (start, other_start, length))
    return make_text_udf(kernel, "boolean")(text, other, *span_args)


class PrefixHashes:
    """Modular prefix hash arrays for a batch of texts. Method arguments and results have one entry per text."""

    def __init__(self, texts: pa.Array) -> None:
        texts = texts.fill_null("")
        points = code_points("".join(texts.to_pylist()))
        self.lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
        self._origins = lengths_to_offsets(self.lengths)[:-1]

        # Entry i is the sum of (point + 1) * base ** position over the first i code points of the concatenated texts.
        num_strides = (len(points) >> _STRIDE_BITS) + 1
        fine_powers, coarse_powers = _power_tables(1, num_strides)
        self._inverse_powers = _power_tables(-1, num_strides)
        self._prefixes = np.zeros((len(MODULI), len(points) + 1), np.uint32)
        for stride in range(num_strides):
            start = stride << _STRIDE_BITS
            terms = points[start : start + fine_powers.shape[1]] + np.uint64(1)
            sums = _mod_in_place(
                np.cumsum(_mod_in_place(terms * fine_powers[:, : len(terms)]), axis=1)
            )
            sums = (
                sums * coarse_powers[:, stride, None] + self._prefixes[:, start, None]
            )
            self._prefixes[:, start + 1 : start + 1 + len(terms)] = _mod_in_place(sums)

    def span_hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the position-independent hash of one span per text, under each modulus."""
        starts = self._origins + starts
        fine_powers, coarse_powers = self._inverse_powers
        shifted = _mod_in_place(
            self._prefixes[:, starts + lengths] + _MODULI - self._prefixes[:, starts]
        )
        return _mod_in_place(
            _mod_in_place(shifted * coarse_powers[:, starts >> _STRIDE_BITS])
            * fine_powers[:, starts % fine_powers.shape[1]]
        )

    def fingerprints(self) -> pa.Array:
        parts = np.vstack(
            [
                self.lengths.astype(np.uint64),
                self.span_hashes(np.zeros_like(self.lengths), self.lengths),
            ]
        )
        return pa.array(
            [row.tobytes().hex() for row in parts.T.astype(">u4")], pa.string()
        )

    def common_extension(
        self, starts: np.ndarray, other: PrefixHashes, other_starts: np.ndarray
    ) -> np.ndarray:
        return _longest_match_lengths(
            np.minimum(self.lengths - starts, other.lengths - other_starts),
            lambda size: self.span_hashes(starts, size)
            == other.span_hashes(other_starts, size),
        )

    def likeness(self, other: PrefixHashes) -> np.ndarray:
        prefix_lengths = self.common_extension(
            np.zeros_like(self.lengths), other, np.zeros_like(self.lengths)
        )
        suffix_lengths = _longest_match_lengths(
            np.minimum(self.lengths, other.lengths) - prefix_lengths,
            lambda size: self.span_hashes(self.lengths - size, size)
            == other.span_hashes(other.lengths - size, size),
        )
        max_lengths = np.maximum(self.lengths, other.lengths)
        return np.divide(
            prefix_lengths + suffix_lengths,
            max_lengths,
            out=np.ones(len(max_lengths)),
            where=max_lengths > 0,
        )


def _longest_match_lengths(
    max_lengths: np.ndarray, hashes_match: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Binary search for the largest lengths, up to `max_lengths`, at which the hashes match under all moduli."""
    low = np.zeros_like(max_lengths)
    high = max_lengths
    while (low < high).any():
        middle = (low + high + 1) // 2
        equal = hashes_match(middle).all(axis=0)
        low = np.where(equal, middle, low)
        high = np.where(equal, high, middle - 1)
    return low


def _power_tables(sign: int, num_strides: int) -> tuple[np.ndarray, np.ndarray]:
    """Return power tables of the bases, or their inverses, for exponents within a stride and for stride multiples."""

    def build_table(exponent: int, count: int) -> np.ndarray:
        table = np.ones((len(MODULI), 1), np.uint64)
        while (size := table.shape[1]) < count:
            multiplier = np.array(
                [
                    [pow(base, exponent * size, prime)]
                    for base, prime in zip(BASES, MODULI)
                ],
                np.uint64,
            )
            table = np.hstack([table, _mod_in_place(table * multiplier)])
        return table

    return build_table(sign, 1 << _STRIDE_BITS), build_table(
        sign << _STRIDE_BITS, num_strides
    )


def _mod_in_place(values: np.ndarray) -> np.ndarray:
    """Reduce each row by its modulus, in place. NumPy's division by a scalar is much faster than its modulo."""
    for row, prime in zip(values, _MODULI[:, 0]):
        row -= row // prime * prime
    return values
