"""Exact top-k BM25 search over a corpus for a set of query items, using integer scores.

The corpus is tokenized once into a table of index shards that can be reused across searches. Items are sent to the
shards in blocks, and a dual-tree search prunes document batches that cannot reach the top k for a batch of items.
Documents are never shuffled: each task emits its local top hits per item, and Spark merges them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkbars.llm.batches import ALPHANUMERIC, TokenizedTexts, chunk_ranges, list_array
from sparkbars.llm.dual_tree import DualTreeSearch, SparseVectors
from sparkbars.sources.scratch import write_scratch_table

TOP_K = 10
SHARD_BYTES = 4 << 20
ITEM_BLOCK_BYTES = 1 << 20

# Every Nth input partition is searched first. The resulting kth-best scores let the rest prune from their first shard.
_PARTITION_SAMPLING_STRIDE = 8

# `vectors` holds the three arrays of the sparse term-frequency matrix as int32. Its coordinates index into `terms`.
_SHARD_SCHEMA = (
    "n_docs long, n_terms long, terms array<string>, holders array<long>, doc_ids array<long>, lengths array<long>, "
    "vectors array<binary>"
)


@dataclass(frozen=True)
class Bm25Params:
    """BM25 parameters: term-frequency saturation (k1, in tenths) and length normalization (b, in hundredths)."""

    k1_tenths: int = 8
    b_percent: int = 75

    def weights(self, doc_freqs: np.ndarray, n_docs: int) -> np.ndarray:
        """Return the IDF, in thousandths, of terms that occur in `doc_freqs` of `n_docs` documents."""
        return np.floor(1000 * np.log((2 * n_docs + 2) / (2 * doc_freqs + 1))).astype(
            np.int64
        )

    def impacts(
        self, counts: SparseVectors, lengths: list[int], n_docs: int, n_terms: int
    ) -> SparseVectors:
        """Return saturated, length-normalized term frequencies, in millionths."""
        norms = np.array(
            [
                100 - self.b_percent + self.b_percent * length * n_docs // n_terms
                for length in lengths
            ]
        )
        tf = counts.values.astype(np.int64)
        return counts._replace(
            values=10**9 * tf // (1000 * tf + self.k1_tenths * norms[counts.owners])
        )


@dataclass(frozen=True)
class LexicalIndex:
    """Sharded term frequencies of a corpus, with its number of non-empty documents and total token count.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Every row is a document,
    including duplicates. Documents without terms, such as null texts, are never counted or returned.
    """

    shards: DataFrame
    n_docs: int
    n_terms: int

    @classmethod
    def build(cls, docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> LexicalIndex:
        """Index rows of (doc_id, text) in shards of about `shard_bytes` of text, without a shuffle."""
        input_df = docs.select(F.col("doc_id").cast("long"), "text")
        shards = input_df.mapInArrow(partial(_index_shards, shard_bytes), _SHARD_SCHEMA)
        is_sampled = F.spark_partition_id() % _PARTITION_SAMPLING_STRIDE == 0
        shards = write_scratch_table(shards.withColumn("is_scout", is_sampled), "index")
        n_docs, n_terms = shards.agg(F.sum("n_docs"), F.sum("n_terms")).first()
        return cls(shards, n_docs or 0, n_terms or 0)

    def search(
        self,
        items: DataFrame,
        k: int = TOP_K,
        scoring: Bm25Params = Bm25Params(),
        block_bytes: int = ITEM_BLOCK_BYTES,
    ) -> DataFrame:
        """Return (item_id, rank, doc_id, score) for the top `k` positive-scoring documents per (item_id, text) row.

        The score is the sum of IDF times impact over the item's terms, including repeats. Ties are broken by ascending
        doc_id, nulls last. Each distinct row is a separate query, even if ids repeat; rows without terms have no hits.
        Items are sent to tasks in blocks of about `block_bytes`, and the index is scanned once per block.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        items = write_scratch_table(items.select("item_id", "text").distinct(), "items")
        row_bytes = F.octet_length(
            F.concat_ws(" ", F.col("item_id").cast("string"), "text")
        )
        n_blocks = (items.agg(F.sum(row_bytes)).first()[0] or 0) // block_bytes + 1
        blocks = (
            items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == i)
            for i in range(n_blocks)
        )
        return reduce(
            DataFrame.union, (self._search_block(block, k, scoring) for block in blocks)
        )

    def _search_block(self, items: DataFrame, k: int, scoring: Bm25Params) -> DataFrame:
        rows = items.toArrow().combine_chunks()
        terms, counts = _term_counts(
            TokenizedTexts.split(
                rows["text"].combine_chunks(), ALPHANUMERIC, fold_case=True
            )
        )
        tf_idf = counts.values * self._term_weights(terms, scoring)[counts.coordinates]
        vectors = counts._replace(values=tf_idf).where(tf_idf > 0)
        block = _ItemBlock(
            rows["item_id"].combine_chunks(),
            terms,
            vectors,
            k,
            scoring,
            self.n_docs,
            self.n_terms,
        )

        schema = f"item long, item_id {items.schema['item_id'].dataType.simpleString()}, doc_id long, score long"
        rank = F.row_number().over(
            Window.partitionBy("item").orderBy(
                F.desc("score"), F.asc_nulls_last("doc_id")
            )
        )

        def select_top_k(hits: DataFrame) -> DataFrame:
            return write_scratch_table(
                hits.withColumn("rank", rank).where(F.col("rank") <= k), "hits"
            )

        min_scores = np.ones(len(rows), np.int64)
        sample_hits = select_top_k(
            self.shards.where("is_scout").mapInArrow(
                partial(block.search, min_scores.copy()), schema
            )
        )
        kth_scores = (
            sample_hits.where(F.col("rank") == k).select("item", "score").toArrow()
        )
        min_scores[kth_scores["item"].to_numpy()] = kth_scores["score"].to_numpy()
        remaining_hits = self.shards.where("NOT is_scout").mapInArrow(
            partial(block.search, min_scores), schema
        )
        return select_top_k(remaining_hits.union(sample_hits.drop("rank"))).select(
            "item_id", "rank", "doc_id", "score"
        )

    def _term_weights(self, terms: pa.Array, scoring: Bm25Params) -> np.ndarray:
        """Return the corpus-wide IDF of each term in a block, or 0 for terms that occur in no document."""
        term_table = pa.table({"term": terms, "number": np.arange(len(terms))})
        query_terms = F.broadcast(self.shards.sparkSession.createDataFrame(term_table))
        shard_terms = self.shards.select(
            F.inline(F.arrays_zip("terms", "holders")).alias("term", "holders")
        )
        doc_freqs = (
            shard_terms.join(query_terms, "term")
            .groupBy("number")
            .agg(F.sum("holders").alias("holders"))
            .toArrow()
        )
        weights = np.zeros(len(terms), np.int64)
        weights[doc_freqs["number"].to_numpy()] = scoring.weights(
            doc_freqs["holders"].to_numpy(), self.n_docs
        )
        return weights


@dataclass(frozen=True)
class _ItemBlock:
    """The query vectors and scoring settings a task needs to search its shards for one block of items."""

    item_ids: pa.Array
    terms: pa.Array
    vectors: SparseVectors
    k: int
    scoring: Bm25Params
    n_docs: int
    n_terms: int

    def search(
        self, min_scores: np.ndarray, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        searcher = DualTreeSearch(self.vectors, len(self.terms), self.k, min_scores)
        for batch in batches:
            for shard in batch.to_struct_array():
                item_indices, doc_indices, scores = searcher.search(
                    self._impacts(shard)
                )
                doc_ids = shard["doc_ids"].values.take(doc_indices)
                hits = pa.record_batch(
                    {"item": item_indices, "doc_id": doc_ids, "score": scores}
                )
                hits = hits.sort_by(
                    [
                        ("item", "ascending"),
                        ("score", "descending"),
                        ("doc_id", "ascending"),
                    ]
                )

                # Limit to k hits per item, since any number of duplicate documents may tie for the last rank.
                item_indices = hits["item"].to_numpy()
                hits = hits.filter(
                    np.arange(len(item_indices))
                    - np.searchsorted(item_indices, item_indices)
                    < self.k
                )
                yield hits.add_column(1, "item_id", self.item_ids.take(hits["item"]))

    def _impacts(self, shard: pa.StructScalar) -> SparseVectors:
        """Return a shard's documents as impact vectors over this block's vocabulary."""
        counts = SparseVectors(
            *(
                np.frombuffer(part.as_buffer(), "<i4")
                for part in shard["vectors"].values
            )
        )
        term_ids = (
            pc.index_in(shard["terms"].values, self.terms)
            .fill_null(-1)
            .to_numpy()[counts.coordinates]
        )
        counts = counts._replace(coordinates=term_ids).where(term_ids >= 0)
        return self.scoring.impacts(
            counts, shard["lengths"].values.to_pylist(), self.n_docs, self.n_terms
        )


def _index_shards(
    shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_range in chunk_ranges(batch["text"], chunk_bytes=shard_bytes):
            tokens = TokenizedTexts.split(
                batch["text"][row_range], ALPHANUMERIC, fold_case=True
            )
            if not len(tokens.values):
                continue
            terms, counts = _term_counts(tokens)
            list_columns = {
                "terms": terms,
                "holders": np.bincount(counts.coordinates),
                "doc_ids": batch["doc_id"][row_range],
                "lengths": tokens.counts,
                "vectors": pa.array([part.astype("<i4").tobytes() for part in counts]),
            }
            totals = {
                "n_docs": [np.count_nonzero(tokens.counts)],
                "n_terms": [len(tokens.values)],
            }
            yield pa.record_batch(
                totals
                | {
                    name: list_array(arr, [0, len(arr)])
                    for name, arr in list_columns.items()
                }
            )


def _term_counts(tokens: TokenizedTexts) -> tuple[pa.Array, SparseVectors]:
    """Return the vocabulary of the tokenized texts and a sparse term-frequency vector for each text."""
    encoded = tokens.values.dictionary_encode()
    doc_term_keys, counts = np.unique(
        tokens.owners << 32 | encoded.indices.to_numpy(), return_counts=True
    )
    offsets = np.searchsorted(doc_term_keys >> 32, np.arange(len(tokens.bounds)))
    return encoded.dictionary.cast(pa.string()), SparseVectors(
        offsets, doc_term_keys & 0xFFFFFFFF, counts
    )
