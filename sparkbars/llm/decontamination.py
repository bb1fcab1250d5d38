"""Detect benchmark passages in training documents.

Each task splits its documents into shards and builds a word-level FM-index per shard. Every benchmark window whose
words are all in the shard's vocabulary is looked up by backward search, and its occurrences are located and merged into
removal spans where they overlap. A very common passage, even one in a third of the documents, causes no skew: each task
processes only its local occurrences.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import partial, reduce
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkbars.llm.batches import (
    ALPHANUMERIC,
    TokenizedTexts,
    list_array,
    list_parent_indices,
    expand_ranges,
    struct_array,
    make_text_udf,
)
from sparkbars.llm.corpus import null_as_empty
from sparkbars.llm.fm_index import FmIndex
from sparkbars.operators.joins import salted_join
from sparkbars.sources.scratch import write_scratch_table

WINDOW_WORDS = 13
WORDS_PER_HIT = 20
BENCHMARK_BLOCK_BYTES = 8 << 20
BLOCKS_PER_PASS = 8
SHARD_BYTES = 2 << 20

_OVERLAP_SCHEMA = "n_words long, n_hit long, item_ids array<string>, spans array<struct<start: long, end: long>>"
_WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")

# Reserved symbols: one for benchmark words missing from the shard's vocabulary, and one to terminate each document.
_ABSENT, _DOCUMENT_END, _FIRST_WORD = 0, 1, 2


def with_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add `overlap`, a struct of (n_words, n_hit, item_ids, spans), to a DataFrame with a `text` column.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A window is an n-gram of
    `window_words` words from a benchmark row (item_id, text), or the whole item if it is shorter; an item without words
    has no windows. `spans` are the half-open ranges of word positions covered by matching windows, and `n_hit` is their
    total length. `item_ids` are the distinct ids of the matching items, sorted as strings; an item with a null id
    contributes to the spans but is not listed.

    Tasks receive the benchmark in blocks of about `block_bytes`, and search up to `BLOCKS_PER_PASS` blocks against one
    index per shard, without a shuffle. A larger benchmark needs additional passes, which store only their hits, and one
    join to attach those hits to their documents.
    """
    overlap_df = _find_benchmark_overlap(
        docs, benchmark, window_words, block_bytes, shard_bytes
    )
    return overlap_df.select(
        F.col("row").withField("overlap", F.col("overlap")).alias("row")
    ).select("row.*")


def is_contaminated(overlap: Column, words_per_hit: int = WORDS_PER_HIT) -> Column:
    """Return whether at least one word in `words_per_hit` is part of a benchmark passage."""
    return (overlap["n_hit"] > 0) & (
        overlap["n_hit"] * words_per_hit >= overlap["n_words"]
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    words_per_hit: int = WORDS_PER_HIT,
) -> DataFrame:
    """Filter out contaminated rows and return the rest unchanged. Texts without words are kept."""
    overlap_df = _find_benchmark_overlap(
        docs, benchmark, window_words, BENCHMARK_BLOCK_BYTES, SHARD_BYTES
    )
    return overlap_df.where(~is_contaminated(F.col("overlap"), words_per_hit)).select(
        "row.*"
    )


def remove_spans(text: Column | str, spans: Column) -> Column:
    """The text with each of `overlap.spans` cut out, from the start of its first word to the end of its last."""

    def remove_from_text(text: str, spans: list[dict[str, int]]) -> str:
        word_offsets = (
            [word.span() for word in _WORD_PATTERN.finditer(text)] if spans else []
        )
        span_offsets = [
            offset
            for span in spans or []
            for offset in (
                word_offsets[span["start"]][0],
                word_offsets[span["end"] - 1][1],
            )
        ]
        boundaries = [0, *span_offsets, len(text)]
        return "".join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )

    def kernel(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(remove_from_text, texts.to_pylist(), spans.to_pylist()), pa.string()
        )

    return make_text_udf(kernel, "string")(text, spans)


def _find_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    block_bytes: int,
    shard_bytes: int,
) -> DataFrame:
    """Return each input row as the struct `row`, along with its `overlap` across all benchmark blocks."""
    items = write_scratch_table(
        benchmark.select(F.col("item_id").cast("string"), "text").distinct(),
        "benchmark",
    )
    total_bytes = items.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()[0]
    num_blocks = (total_bytes or 0) // block_bytes + 1
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))

    def compute_overlap(blocks: Iterable[int], earlier: Column) -> Column:
        window_indexes = [
            _WindowIndex(items.where(block_id == block).toArrow(), window_words)
            for block in blocks
        ]
        return make_text_udf(
            partial(_compute_shard_overlap, window_indexes),
            _OVERLAP_SCHEMA,
            shard_bytes,
        )("row.text", earlier).alias("overlap")

    rows, null_overlap = docs.select(F.struct("*").alias("row")), F.lit(None).cast(
        f"struct<{_OVERLAP_SCHEMA}>"
    )
    *earlier_passes, last_pass = batched(range(num_blocks), BLOCKS_PER_PASS)
    if not earlier_passes:
        return rows.select("row", compute_overlap(last_pass, null_overlap))

    rows = rows.withColumn("digest", F.sha2(null_as_empty("row.text"), 256))
    pass_dfs = (
        rows.select("digest", compute_overlap(blocks, null_overlap))
        for blocks in earlier_passes
    )
    hits = reduce(
        DataFrame.union,
        (
            write_scratch_table(df.where("overlap.n_hit > 0").distinct(), "hits")
            for df in pass_dfs
        ),
    )
    merged_arrays = (
        F.flatten(F.collect_list(f"overlap.{name}")) for name in ("item_ids", "spans")
    )
    earlier_df = hits.groupBy("digest").agg(
        F.struct(F.lit(0), F.lit(0), *merged_arrays)
        .cast(f"struct<{_OVERLAP_SCHEMA}>")
        .alias("known")
    )
    joined_df = salted_join(rows, earlier_df, ["digest"], ["row"], how="left")
    return joined_df.select("row", compute_overlap(last_pass, F.col("known")))


class _WindowIndex:
    """The word n-gram windows of one block of benchmark items."""

    def __init__(self, items: pa.Table, window_words: int) -> None:
        words = TokenizedTexts.split(
            items["text"].combine_chunks(), ALPHANUMERIC, fold_case=True
        )
        self._words = words.values.dictionary_encode()
        self._bounds = words.bounds
        self._window_words = window_words
        self._item_ids = items["item_id"].combine_chunks().cast(pa.string())

    def search(
        self, index: FmIndex, vocabulary: pa.Array, row_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, pa.Table]:
        """Return the match starts, match ends and (row, item) pairs in a shard whose rows begin at `row_offsets`."""
        word_ids = pc.add(
            pc.index_in(self._words.dictionary, vocabulary), _FIRST_WORD
        ).fill_null(_ABSENT)
        symbols = word_ids.take(self._words.indices).to_numpy()
        window_starts, lengths, items = self._possible_windows(
            np.flatnonzero(symbols == _ABSENT)
        )
        low, high = index.search(symbols, window_starts, lengths)

        # Deduplicate windows so that each distinct phrase is located only once.
        has_match = low < high
        ranges = np.stack([low, high - low, lengths])[:, has_match]
        (low, counts, lengths), window_phrase_ids = np.unique(
            ranges, axis=1, return_inverse=True
        )
        starts = index.locate(expand_ranges(low, counts))
        phrase_ids = np.repeat(np.arange(len(counts)), counts)

        phrase_rows = _distinct_non_null_rows(
            phrase=phrase_ids, row=np.searchsorted(row_offsets, starts, "right") - 1
        )
        phrase_items = _distinct_non_null_rows(
            phrase=window_phrase_ids.ravel(), item=self._item_ids.take(items[has_match])
        )
        hits = phrase_rows.join(
            phrase_items, "phrase", join_type="inner", use_threads=False
        )
        return starts, starts + lengths[phrase_ids], hits.select(["row", "item"])

    def _possible_windows(
        self, absent_positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, length and item index of each window that covers none of `absent_positions`."""
        starts = np.sort(np.concatenate([self._bounds[:-1], absent_positions + 1]))
        sizes = np.sort(np.concatenate([self._bounds[1:], absent_positions])) - starts
        starts = starts[sizes > 0]
        sizes = sizes[sizes > 0]
        items = np.searchsorted(self._bounds, starts, "right") - 1
        lengths = np.minimum(np.diff(self._bounds)[items], self._window_words)
        counts = np.maximum(sizes - lengths + 1, 0)
        return (
            expand_ranges(starts, counts),
            lengths.repeat(counts),
            items.repeat(counts),
        )


def _compute_shard_overlap(
    blocks: list[_WindowIndex], texts: pa.Array, earlier: pa.StructArray
) -> pa.StructArray:
    """Compute the overlap of one shard's texts with all `blocks`, merged with the results of `earlier` passes."""
    words = TokenizedTexts.split(texts, ALPHANUMERIC, fold_case=True)
    encoded = words.values.dictionary_encode()
    index = FmIndex(
        np.insert(
            encoded.indices.to_numpy() + _FIRST_WORD, words.bounds[1:], _DOCUMENT_END
        )
    )
    rows = np.arange(len(texts) + 1)
    row_offsets = words.bounds + rows

    earlier_fields = dict(zip(earlier.type.names, earlier.flatten()))
    shift = row_offsets[list_parent_indices(earlier_fields["spans"])]
    spans = earlier_fields["spans"].flatten()
    earlier_hits = pa.table(
        {
            "row": list_parent_indices(earlier_fields["item_ids"]),
            "item": earlier_fields["item_ids"].flatten().cast(pa.string()),
        }
    )
    earlier_results = [
        (
            shift + spans.field("start").to_numpy(),
            shift + spans.field("end").to_numpy(),
            earlier_hits,
        )
    ]
    starts, ends, hits = zip(
        *earlier_results,
        *(block.search(index, encoded.dictionary, row_offsets) for block in blocks),
    )

    span_starts, span_ends = _merge_spans(np.concatenate(starts), np.concatenate(ends))
    span_rows = np.searchsorted(row_offsets, span_starts, "right") - 1
    spans = struct_array(
        start=span_starts - row_offsets[span_rows],
        end=span_ends - row_offsets[span_rows],
    )
    hits = pa.concat_tables(hits)
    hits = _distinct_non_null_rows(row=hits["row"], item=hits["item"]).sort_by(
        [("row", "ascending"), ("item", "ascending")]
    )
    return struct_array(
        n_words=words.counts,
        n_hit=np.bincount(span_rows, span_ends - span_starts, len(texts)).astype(
            np.int64
        ),
        item_ids=list_array(
            hits["item"].combine_chunks(), np.searchsorted(hits["row"].to_numpy(), rows)
        ),
        spans=list_array(spans, np.searchsorted(span_rows, rows)),
    )


def _distinct_non_null_rows(
    **columns: np.ndarray | pa.Array | pa.ChunkedArray,
) -> pa.Table:
    """Build a table from `columns`, dropping duplicate rows and rows that contain a null."""
    return (
        pa.table(columns)
        .drop_null()
        .group_by(list(columns), use_threads=False)
        .aggregate([])
    )


def _merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping and adjacent ranges."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return np.concatenate([starts[:1], starts[gaps + 1]]), np.concatenate(
        [ends[gaps], ends[-1:]]
    )
