"""Exact substring deduplication: remove every repeated passage from a corpus without shuffling a row per word.

Recompression assigns each window of words an anchor (a high-level interior symbol), and equal windows have equal
anchors. Consecutive windows usually share an anchor and form a span. Duplicates are counted in three stages:

1. A span that occurs more than once is entirely duplicated. One representative is passed to the next stage.
2. A span that occurs once, and whose anchor no other span has, is entirely unique.
3. Individual windows are counted only where different spans share an anchor, mostly at the boundaries of duplicates.

Every count uses map-side partial aggregation, and only unique ranges are joined back to their documents. A passage
shared by a third of all documents therefore costs one row per task. Shared symbols only identify candidate duplicates.
A match is confirmed by 128 bits of a cryptographic hash of the words, so adversarial text cannot force a false match.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkbars.llm.batches import (
    NON_BLANK,
    TokenizedTexts,
    iter_chunks,
    list_array,
    list_parent_indices,
    lengths_to_offsets,
    expand_ranges,
    struct_array,
    make_text_udf,
)
from sparkbars.llm.recompression import window_anchors, hash_words
from sparkbars.operators.joins import salted_join
from sparkbars.sources.scratch import write_scratch_table

WINDOW_WORDS = 35

# Key documents by id and text hash, so that rows with a null or duplicate id stay distinct.
_DOCUMENT_KEY_COLUMNS = ["id_key", "text_key"]
_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_PASSAGE_SCHEMA = "digest_high long, digest_low long, id_key long, text_key long, first int, windows int"


def remove_repeated_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return (doc_id, n_words, n_removed, spans, kept_text) for every input row of (doc_id, text).

    Words are split on ASCII whitespace and compared without normalization. A word is removed if it lies in a window of
    `window_words` words that also occurs elsewhere, in the same row or another. All occurrences are removed, including
    those in duplicate rows. `spans` holds the removed word index ranges (end-exclusive), and `kept_text` is the
    remaining words joined by single spaces. A text shorter than a window keeps all its words; null text has no words.
    """
    id_key = F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id_key")
    keyed_docs = docs.select(
        "doc_id", "text", id_key, F.xxhash64("text").alias("text_key")
    )
    texts = keyed_docs.drop("doc_id")

    spans = texts.mapInArrow(
        lambda batches: _extract_anchored_spans(batches, window_words),
        f"{_PASSAGE_SCHEMA}, anchor long",
    )
    spans = write_scratch_table(_deduplicate_passages(spans, "anchor"), "stretches")
    shared_anchors = (
        spans.groupBy("anchor")
        .agg((F.count("*") > 1).alias("is_shared"))
        .where("is_shared")
    )
    flagged_spans = salted_join(
        spans, shared_anchors, ["anchor"], ["text_key", "first"], how="left"
    )
    spans_by_doc = (
        flagged_spans.where("is_shared OR is_single")
        .groupBy(*_DOCUMENT_KEY_COLUMNS)
        .agg(
            F.collect_list(
                F.when(F.isnull("is_shared"), F.struct("first", "windows"))
            ).alias("unique"),
            F.collect_list(
                F.when(F.col("is_shared"), F.struct("first", "windows", "is_single"))
            ).alias("open"),
        )
    )
    spans_by_doc = write_scratch_table(spans_by_doc, "verdicts")

    unresolved_docs = texts.join(
        spans_by_doc.where(F.size("open") > 0).drop("unique"), _DOCUMENT_KEY_COLUMNS
    )
    windows = _deduplicate_passages(
        unresolved_docs.mapInArrow(
            lambda batches: _hash_windows(batches, window_words), _PASSAGE_SCHEMA
        )
    )
    unique_windows = (
        windows.where("is_single")
        .groupBy(*_DOCUMENT_KEY_COLUMNS)
        .agg(F.collect_list(F.struct("first", "windows")))
    )
    unique_ranges = (
        spans_by_doc.drop("open").union(unique_windows).groupBy(*_DOCUMENT_KEY_COLUMNS)
    )
    unique_ranges = write_scratch_table(
        unique_ranges.agg(F.flatten(F.collect_list("unique")).alias("unique")), "unique"
    )

    deduplicate_udf = make_text_udf(
        lambda texts, ranges: _remove_duplicate_windows(texts, ranges, window_words),
        "n_words long, n_removed long, spans array<struct<start: long, end: long>>, kept_text string",
    )
    result = keyed_docs.join(unique_ranges, _DOCUMENT_KEY_COLUMNS, "left").select(
        "doc_id", deduplicate_udf("text", "unique").alias("cut")
    )
    return result.select("doc_id", "cut.*")


def _deduplicate_passages(passages: DataFrame, *keys: str) -> DataFrame:
    """Return one occurrence of each distinct passage, with `is_single` set if it occurs exactly once."""
    location_aggs = [
        F.first(name).alias(name)
        for name in (*_DOCUMENT_KEY_COLUMNS, "first", "windows")
    ]
    return (
        passages.groupBy(*keys, *_DIGEST_COLUMNS)
        .agg(*location_aggs, (F.count("*") == 1).alias("is_single"))
        .drop(*_DIGEST_COLUMNS)
    )


def _extract_anchored_spans(
    batches: Iterator[pa.RecordBatch], window_words: int
) -> Iterator[pa.RecordBatch]:
    for docs in iter_chunks(batches):
        words = TokenizedTexts.split(docs["text"], NON_BLANK)
        symbols, anchors = window_anchors(hash_words(words.values), window_words)
        starts = _window_starts(words, window_words)
        span_bounds = np.flatnonzero(np.diff(anchors[starts], prepend=-1, append=-1))
        span_starts = starts[span_bounds[:-1]]
        spans = _build_passage_batch(
            docs, words, span_starts, np.diff(span_bounds), window_words
        )
        yield spans.append_column(
            "anchor", pa.array(symbols.name[anchors[span_starts]].view(np.int64))
        )


def _hash_windows(
    batches: Iterator[pa.RecordBatch], window_words: int
) -> Iterator[pa.RecordBatch]:
    """Hash each window of the unresolved (`open`) spans, emitting it twice if its span has duplicates."""
    for docs in iter_chunks(batches):
        words = TokenizedTexts.split(docs["text"], NON_BLANK)
        spans = docs["open"].flatten()
        window_counts = spans.field("windows").to_numpy()
        is_single = np.asarray(spans.field("is_single"))
        repeat_counts = np.repeat(np.where(is_single, 1, 2), window_counts)
        starts = _explode_window_starts(words, docs["open"]).repeat(repeat_counts)
        yield _build_passage_batch(
            docs, words, starts, np.ones_like(starts), window_words
        )


def _build_passage_batch(
    docs: pa.RecordBatch,
    words: TokenizedTexts,
    starts: np.ndarray,
    window_counts: np.ndarray,
    window_words: int,
) -> pa.RecordBatch:
    doc_indices = np.searchsorted(words.bounds, starts, "right") - 1
    return pa.record_batch(
        {
            **dict(
                zip(
                    _DIGEST_COLUMNS,
                    _hash_word_ranges(
                        words, starts, starts + window_counts + window_words - 1
                    ),
                )
            ),
            **{key: docs[key].take(doc_indices) for key in _DOCUMENT_KEY_COLUMNS},
            "first": (starts - words.bounds[doc_indices]).astype(np.int32),
            "windows": window_counts.astype(np.int32),
        }
    )


def _hash_word_ranges(
    words: TokenizedTexts, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the first 128 bits of each word range's SHA-256 as a (2, n) int64 array. Words are space-terminated."""
    delimited_words = pc.binary_join_element_wise(words.values, b"", b" ")
    data = delimited_words.buffers()[2].to_pybytes()
    offsets = lengths_to_offsets(pc.binary_length(delimited_words).to_numpy())
    byte_ranges = zip(offsets[starts].tolist(), offsets[ends].tolist())
    digests = b"".join([sha256(data[start:end]).digest() for start, end in byte_ranges])
    return np.frombuffer(digests, "<i8").reshape(-1, 4).T[: len(_DIGEST_COLUMNS)].copy()


def _remove_duplicate_windows(
    texts: pa.Array, unique_ranges: pa.ListArray, window_words: int
) -> pa.StructArray:
    """Remove the words of every window that is not listed in `unique_ranges`."""
    words = TokenizedTexts.split(texts, NON_BLANK)
    is_duplicate = np.zeros(len(words.values), np.bool_)
    is_duplicate[_window_starts(words, window_words)] = True
    is_duplicate[_explode_window_starts(words, unique_ranges)] = False

    starts = np.flatnonzero(is_duplicate)
    doc_indices = np.searchsorted(words.bounds, starts, "right") - 1
    breaks = np.flatnonzero(
        (np.diff(starts) > window_words) | (np.diff(doc_indices) > 0)
    )
    span_starts = np.concatenate([starts[:1], starts[breaks + 1]])
    span_ends = np.concatenate([starts[breaks], starts[-1:]]) + window_words
    doc_indices = np.concatenate([doc_indices[:1], doc_indices[breaks + 1]])
    spans = struct_array(
        start=span_starts - words.bounds[doc_indices],
        end=span_ends - words.bounds[doc_indices],
    )

    removed_counts = np.bincount(
        doc_indices, span_ends - span_starts, len(texts)
    ).astype(np.int64)
    keep_mask = np.ones(len(words.values), np.bool_)
    keep_mask[expand_ranges(span_starts, span_ends - span_starts)] = False
    kept_words = list_array(
        words.values.filter(keep_mask),
        lengths_to_offsets(words.counts - removed_counts),
    )
    return struct_array(
        n_words=words.counts,
        n_removed=removed_counts,
        spans=list_array(
            spans, np.searchsorted(doc_indices, np.arange(len(texts) + 1))
        ),
        kept_text=pc.binary_join(kept_words, b" ").cast(pa.string()),
    )


def _window_starts(words: TokenizedTexts, window_words: int) -> np.ndarray:
    return expand_ranges(
        words.bounds[:-1], np.maximum(words.counts - window_words + 1, 0)
    )


def _explode_window_starts(
    words: TokenizedTexts, ranges_by_doc: pa.ListArray
) -> np.ndarray:
    """Expand each document's (first, windows) ranges into window start indices in the flattened `words`."""
    ranges = ranges_by_doc.flatten()
    range_starts = (
        words.bounds[list_parent_indices(ranges_by_doc)]
        + ranges.field("first").to_numpy()
    )
    return expand_ranges(range_starts, ranges.field("windows").to_numpy())
