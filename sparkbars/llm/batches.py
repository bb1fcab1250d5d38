"""Helpers for processing Arrow text batches within a task, in size-limited chunks to bound memory usage."""

from __future__ import annotations

from collections.abc import Callable
from typing import Iterator, NamedTuple, Tuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 20

# Byte lookup tables for two ways of splitting UTF-8 text into words: 1 marks a word byte and 0 a separator.
NON_BLANK = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))


def split_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive row ranges whose `sizes` sum to at most `limit`. An oversized row gets its own range."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def chunk_ranges(*texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive row ranges with about `chunk_bytes` of text each."""
    return split_ranges_by_size(
        sum(pc.binary_length(column).fill_null(0).to_numpy() for column in texts),
        chunk_bytes,
    )


def iter_chunks(
    batches: Iterator[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split `batches` into chunks based on the byte size of one text column."""
    for batch in batches:
        for row_range in chunk_ranges(batch[column]):
            yield batch[row_range]


def make_text_udf(
    kernel: Callable[..., pa.Array], schema: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `kernel` in chunks. Its first argument is text, with nulls treated as empty."""

    def apply(batches: Iterator[Tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            texts, *other_columns = batch if isinstance(batch, tuple) else (batch,)
            text_columns = [
                column
                for column in (texts, *other_columns)
                if column.type == texts.type
            ]
            for row_range in chunk_ranges(*text_columns, chunk_bytes=chunk_bytes):
                yield kernel(
                    texts[row_range].fill_null(""),
                    *(column[row_range] for column in other_columns),
                )

    return F.arrow_udf(apply, schema)


class TokenizedTexts(NamedTuple):
    """The words of several texts in one flat array. The words of text `i` are `values[bounds[i] : bounds[i + 1]]`."""

    values: pa.Array
    bounds: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, word_bytes: bytes, fold_case: bool = False
    ) -> TokenizedTexts:
        """Split `texts` into maximal runs of `word_bytes`. `fold_case` lowercases ASCII letters only."""
        padded = pc.binary_join_element_wise(
            texts.fill_null("").cast(pa.binary()), b"", b" "
        )
        data = b"".join(padded.to_numpy(zero_copy_only=False))
        is_word_byte = np.frombuffer(data.translate(word_bytes), np.bool_)
        word_boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        starts = word_boundaries[::2]
        ends = word_boundaries[1::2]
        word_data = np.frombuffer(data.lower() if fold_case else data, np.uint8)[
            is_word_byte
        ]
        bounds = np.searchsorted(
            starts, lengths_to_offsets(pc.binary_length(padded).to_numpy())
        )
        return cls(binary_array(word_data, lengths_to_offsets(ends - starts)), bounds)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def binary_array(data: np.ndarray | pa.Buffer, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a data buffer and byte offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_parent_indices(lists: pa.ListArray) -> np.ndarray:
    """Return the parent list index of each element in the flattened `lists`. Null lists contribute no elements."""
    return np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)
