"""Byte-level BPE that deduplicates words with a global shuffle, so each distinct word is encoded once per corpus.

1. Texts are split into pre-tokens, here called words. Each block of documents is dictionary-encoded: it stores its
   distinct words and, for each position, the word's dictionary index (its slot). The distinct words are then exploded.
2. Words are deduplicated across all blocks and encoded.
3. The token ids are joined back to each block's slots. A word has at most one row per block, which limits join skew.
4. Each block reassembles its token ids in position order. Blocks are bucketed, so positions are never shuffled.

Decoding explodes the token ids and joins them to a lookup table of token bytes.
"""

from __future__ import annotations

import base64
import heapq
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbars.llm.batches import (
    code_points,
    list_array,
    lengths_to_offsets,
    split_ranges_by_size,
)
from sparkbars.llm.corpus import null_as_empty
from sparkbars.operators.joins import lookup_side
from sparkbars.session import changed_settings
from sparkbars.sources.scratch import write_bucketed_scratch_table, write_scratch_table

# The pre-tokenization pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Character classes that grow with each Unicode version, mapped to the equivalent Arrow predicates.
_VERSION_DEPENDENT_CLASSES = {r"\p{L}": pc.utf8_is_alpha, r"\p{N}": pc.utf8_is_numeric}
_SURROGATES = range(0xD800, 0xE000)

BLOCK_WORDS = 8_000_000
_BLOCK_BYTES = 96 << 20
_WORDS_PER_BATCH = 200_000

# Blocks are buffered in Python anyway, so large Arrow batches would only duplicate that data in JVM off-heap memory.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

# Join words to their ids in passes, one per hash shard of the lexicon, so only one shard's shuffle uses disk at a time.
_JOIN_PASSES = 2

# Sending a row to Python costs far more than a lookup, so each row of the decoding join holds several tokens.
_TOKENS_PER_ROW = 12


@dataclass(frozen=True)
class Vocabulary:
    """Token ranks and the pre-tokenization pattern. A token's rank is both its id and its merge priority.

    The pattern runs in the JVM. Letters and numbers missing from the JVM's Unicode tables are taken from Arrow's.
    """

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for every single byte"
            )

    @classmethod
    def from_rank_file(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> Vocabulary:
        """Read a local file with a base64 token and its rank on each line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def token_table(self, spark: SparkSession) -> DataFrame:
        """Return a (token, piece) lookup table that maps each token id to its bytes."""
        columns = {
            "token": pa.array(self.ranks.values(), pa.int32()),
            "piece": pa.array(list(self.ranks), pa.binary()),
        }
        return spark.createDataFrame(pa.table(columns))

    def encode_word(self, word: bytes) -> list[int]:
        """Encode `word` by repeatedly merging the lowest-ranked adjacent pair, leftmost first; O(n log n) in bytes."""
        get_rank, size = self.ranks.get, len(word)
        if (word_rank := get_rank(word)) is not None:
            return [word_rank]
        # Segments form a linked list indexed by start offset. `ends` is 0 at offsets that no longer start a segment.
        ends = list(range(1, size + 2))
        prev_starts = list(range(-1, size))
        merge_heap = [
            (rank, i, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(word[i : i + 2])) is not None
        ]
        heapq.heapify(merge_heap)
        while merge_heap:
            _, start, end = heapq.heappop(merge_heap)
            middle = ends[start]
            if not middle or ends[middle] != end:
                continue
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            if start and (rank := get_rank(word[prev_starts[start] : end])) is not None:
                heapq.heappush(merge_heap, (rank, prev_starts[start], end))
            if end < size and (rank := get_rank(word[start : ends[end]])) is not None:
                heapq.heappush(merge_heap, (rank, start, ends[end]))
        return [
            get_rank(word[start:end]) for start, end in zip(range(size), ends) if end
        ]


def encode(
    docs: DataFrame, vocabulary: Vocabulary, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Tokenize each (doc_id, text) row into (doc_id, ids), without special tokens. Null or empty text yields no ids."""
    pre_tokens = F.regexp_extract_all(
        null_as_empty("text"), F.lit(_to_java_pattern(vocabulary.pattern)), 0
    )
    blocks = docs.select(
        F.col("doc_id").cast("long"), pre_tokens.alias("words")
    ).mapInArrow(
        lambda batches: map(
            _dictionary_encode_block, _iter_blocks(batches, block_words)
        ),
        "doc_ids array<long>, word_counts array<int>, slots binary, words array<string>",
    )
    blocks = blocks.withColumn("block", F.monotonically_increasing_id())
    with changed_settings(docs.sparkSession, _SMALL_BATCH_CONF):
        blocks = write_bucketed_scratch_table(blocks, "pre-tokens", "block")
    words = blocks.select("block", F.posexplode("words").alias("slot", "word"))

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded = map(
                vocabulary.encode_word,
                batch["word"].cast(pa.binary()).to_numpy(zero_copy_only=False),
            )
            yield batch.append_column(
                "ids", pa.array(list(encoded), pa.list_(pa.int32()))
            )

    lexicon = (
        words.select("word")
        .distinct()
        .mapInArrow(encode_words, "word string, ids array<int>")
    )
    lexicon = write_scratch_table(lexicon, "lexicon")

    def join_shard(shard: int) -> DataFrame:
        is_in_shard = F.pmod(F.xxhash64("word"), F.lit(_JOIN_PASSES)) == shard
        slot_ids = (
            words.where(is_in_shard)
            .join(lexicon.where(is_in_shard), "word")
            .drop("word")
        )
        sorted_slot_ids = slot_ids.sortWithinPartitions("block", "slot")
        packed_ids = sorted_slot_ids.mapInArrow(
            _pack_ids_by_block, "block long, slots binary, lengths binary, ids binary"
        )
        return write_scratch_table(packed_ids, "parcels")

    packed_ids = reduce(DataFrame.union, map(join_shard, range(_JOIN_PASSES)))
    ids_by_block = packed_ids.groupBy("block").agg(
        F.collect_list(F.struct("slots", "lengths", "ids")).alias("parcels")
    )
    blocks_with_ids = blocks.drop("words").join(
        ids_by_block.hint("merge"), "block", "left"
    )
    return blocks_with_ids.mapInArrow(_reassemble_blocks, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each (doc_id, ids) row into (doc_id, ids, decoded), where `decoded` is the concatenated token bytes.

    A null `ids` array is treated as empty. `decoded` is null if any id is null or not in the vocabulary. If the query
    plan ever shuffles the token table join, the job fails rather than returning bytes out of order.
    """

    def chunk_ids(ids: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(ids), F.lit(1)), F.lit(_TOKENS_PER_ROW)
        )
        return F.transform(starts, lambda start: F.slice(ids, start, _TOKENS_PER_ROW))

    docs = encoded.select(
        F.col("doc_id").cast("long"),
        F.coalesce("ids", F.array()).cast("array<int>").alias("ids"),
    )
    rows = docs.select(
        "doc_id", F.posexplode_outer(chunk_ids(F.col("ids"))).alias("run", "ids")
    )

    # The token table is the same size as the vocabulary already held on the driver. Broadcasting it preserves the
    # partitioning and order of each document's rows, so they can be reassembled without a shuffle.
    token_table = lookup_side(
        vocabulary.token_table(encoded.sparkSession), len(vocabulary.ranks)
    )
    pieces = []
    for position in range(_TOKENS_PER_ROW):
        token_col = f"token_{position}"
        piece_col = f"piece_{position}"
        rows = rows.join(
            token_table.toDF(token_col, piece_col),
            F.get("ids", position) == F.col(token_col),
            "left",
        )
        pieces.append(
            F.when(F.size("ids") > position, F.col(piece_col)).otherwise(F.lit(b""))
        )
    rows = rows.select("doc_id", "run", "ids", F.concat(*pieces).alias("piece"))
    return rows.mapInArrow(
        _concatenate_token_rows, "doc_id long, ids array<int>, decoded binary"
    )


@cache
def _to_java_pattern(pattern: str) -> str:
    """Extend the pattern's Unicode classes with explicit ranges, checked only for characters unknown to the JVM."""
    characters = pa.array(
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if code_point not in _SURROGATES
    )
    for char_class, is_member in _VERSION_DEPENDENT_CLASSES.items():
        members = code_points(
            "".join(characters.filter(is_member(characters)).to_pylist())
        )
        runs = np.split(members, np.flatnonzero(np.diff(members) > 1) + 1)
        ranges = "".join(rf"\x{{{run[0]:x}}}-\x{{{run[-1]:x}}}" for run in runs)
        pattern = pattern.replace(char_class, rf"[{char_class}[\p{{Cn}}&&[{ranges}]]]")
    return f"(?U){pattern}"


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], block_words: int
) -> Iterator[pa.Table]:
    """Yield blocks of consecutive documents with about `block_words` words, or fewer if `_BLOCK_BYTES` is reached."""
    buffered, num_words, num_bytes = [], 0, 0
    for batch in batches:
        word_counts = batch["words"].value_lengths().to_numpy()
        for row_range in split_ranges_by_size(
            word_counts, min(block_words, _WORDS_PER_BATCH)
        ):
            buffered.append(batch[row_range])
            num_words = num_words + int(word_counts[row_range].sum())
            num_bytes = num_bytes + buffered[-1].nbytes
            if num_words >= block_words or num_bytes >= _BLOCK_BYTES:
                yield pa.Table.from_batches(buffered)
                buffered, num_words, num_bytes = [], 0, 0
    if buffered:
        yield pa.Table.from_batches(buffered)
    # Python workers are reused across tasks, and Arrow would otherwise retain a block's worth of memory in each.
    buffered.clear()
    pa.default_memory_pool().release_unused()


def _dictionary_encode_block(docs: pa.Table) -> pa.RecordBatch:
    """Return one row with the block's distinct words, most frequent first, and the word's slot at each position."""
    dict_encoded = pc.list_flatten(docs["words"]).dictionary_encode().combine_chunks()
    frequencies = pa.table(
        {
            "count": dict_encoded.indices.value_counts().field("counts"),
            "word": dict_encoded.dictionary,
        }
    )
    order = pc.sort_indices(
        frequencies, [("count", "descending"), ("word", "ascending")]
    ).to_numpy()
    columns = {
        "doc_ids": docs["doc_id"].combine_chunks(),
        "word_counts": pc.list_value_length(docs["words"]).combine_chunks(),
        "words": dict_encoded.dictionary.take(order),
    }
    row = {
        name: list_array(values, np.array([0, len(values)]))
        for name, values in columns.items()
    }
    slots = pa.array(
        [
            _compress_ints(
                pa.array(np.argsort(order), pa.int32())
                .take(dict_encoded.indices)
                .to_numpy()
            )
        ]
    )
    return pa.record_batch(row).add_column(2, "slots", slots)


def _pack_ids_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress each batch's (slot, ids) rows into one row per block, reducing them to a third of their size."""
    for batch in batches:
        blocks, starts, counts = np.unique(
            batch["block"].to_numpy(), return_index=True, return_counts=True
        )
        groups = [batch.slice(start, count) for start, count in zip(starts, counts)]
        yield pa.record_batch(
            {
                "block": blocks,
                "slots": [
                    _compress_ints(np.diff(group["slot"].to_numpy(), prepend=0))
                    for group in groups
                ],
                "lengths": [
                    _compress_ints(group["ids"].value_lengths().to_numpy())
                    for group in groups
                ],
                "ids": [
                    _compress_ints(group["ids"].flatten().to_numpy())
                    for group in groups
                ],
            }
        )


def _reassemble_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch.to_struct_array():
            ids_by_slot = _unpack_block_ids(block["parcels"].as_py() or [])
            slots = _decompress_ints(block["slots"].as_buffer())
            word_counts = block["word_counts"].values.to_numpy()
            word_offsets = lengths_to_offsets(word_counts)
            for row_range in split_ranges_by_size(word_counts, _WORDS_PER_BATCH):
                ids = ids_by_slot.take(
                    slots[word_offsets[row_range.start] : word_offsets[row_range.stop]]
                )
                ids_by_doc = list_array(
                    ids.values,
                    ids.offsets.to_numpy()[lengths_to_offsets(word_counts[row_range])],
                )
                yield pa.record_batch(
                    {"doc_id": block["doc_ids"].values[row_range], "ids": ids_by_doc}
                )
    pa.default_memory_pool().release_unused()


def _unpack_block_ids(packed_rows: list[dict[str, bytes]]) -> pa.ListArray:
    """Decompress the token ids of a block's words and return them in slot order."""
    if not packed_rows:
        return pa.array([], pa.list_(pa.int32()))
    slots = np.concatenate(
        [np.cumsum(_decompress_ints(row["slots"])) for row in packed_rows]
    )
    ids = [
        list_array(
            _decompress_ints(row["ids"]),
            lengths_to_offsets(_decompress_ints(row["lengths"])),
        )
        for row in packed_rows
    ]
    return pa.concat_arrays(ids).take(np.argsort(slots))


def _concatenate_token_rows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive token rows into documents. A document's rows may span several batches."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        if len(starts := _document_starts(batch)) and (buffered or starts[-1]):
            yield _rows_to_documents(
                pa.concat_batches([*buffered, batch[: starts[-1]]])
            )
            buffered, batch = [], batch[starts[-1] :]
        buffered.append(batch)
    if buffered:
        yield _rows_to_documents(pa.concat_batches(buffered))


def _document_starts(rows: pa.RecordBatch) -> np.ndarray:
    return np.flatnonzero(rows["run"].to_numpy() == 0)


def _rows_to_documents(rows: pa.RecordBatch) -> pa.RecordBatch:
    chunk_indices = rows["run"].to_numpy()
    if chunk_indices[0] or np.any(
        (chunk_indices[1:] != 0) & (chunk_indices[1:] != chunk_indices[:-1] + 1)
    ):
        raise RuntimeError(
            "the join with the token table has reordered the rows of a document"
        )
    offsets = np.append(_document_starts(rows), len(rows))
    return pa.record_batch(
        {
            "doc_id": rows["doc_id"].take(offsets[:-1]),
            "ids": list_array(
                rows["ids"].values, rows["ids"].offsets.to_numpy()[offsets]
            ),
            "decoded": pc.binary_join(
                list_array(rows["piece"], offsets), pa.scalar(b"", rows["piece"].type)
            ),
        }
    )


def _compress_ints(numbers: np.ndarray) -> bytes:
    """Compress 32-bit integers with a byte shuffle and zstd, so that small values compress to near their entropy."""
    return zstandard.compress(
        numbers.astype("<i4", copy=False).view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def _decompress_ints(compressed: bytes | pa.Buffer) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
        4, -1
    )
    return byte_planes.T.copy().view("<i4").ravel()
