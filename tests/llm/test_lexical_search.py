from __future__ import annotations

import math
import re
from collections import Counter
from random import Random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from sparkbars.llm.batches import lengths_to_offsets
from sparkbars.llm.dual_tree import DualTreeSearch, SparseVectors
from sparkbars.llm.lexical_search import Bm25Params, LexicalIndex
from tests.llm.samples import (
    make_documents_df,
    sort_rows,
    edge_case_documents,
    prose,
    with_conflicting_columns,
)


def tokenize(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_bm25_search(docs, items, k=10, k1=8, b=75):
    doc_term_freqs = [
        (doc_id, Counter(terms)) for doc_id, text in docs if (terms := tokenize(text))
    ]
    n_docs = len(doc_term_freqs)
    n_terms = sum(term_freqs.total() for _, term_freqs in doc_term_freqs)
    doc_freqs = Counter(term for _, term_freqs in doc_term_freqs for term in term_freqs)

    def bm25_score(terms, term_freqs):
        length_norm = 100 - b + b * term_freqs.total() * n_docs // n_terms
        return sum(
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * term_freqs[term] // (1000 * term_freqs[term] + k1 * length_norm))
            for term in terms
            if term in term_freqs
        )

    for item_id, text in set(items):
        terms = tokenize(text)
        scores = [
            (bm25_score(terms, term_freqs), doc_id)
            for doc_id, term_freqs in doc_term_freqs
        ]
        top_k = sorted(scores, key=lambda hit: (-hit[0], hit[1] is None, hit[1] or 0))[
            :k
        ]
        yield from (
            (item_id, rank, doc_id, score)
            for rank, (score, doc_id) in enumerate(top_k, 1)
            if score > 0
        )


def make_items_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "item_id string, text string")
    )


def to_sparse_vectors(matrix):
    rows, columns = np.nonzero(matrix)
    return SparseVectors(
        lengths_to_offsets(np.count_nonzero(matrix, axis=1)),
        columns,
        matrix[rows, columns],
    )


def test_edge_case_rankings_match_reference(spark):
    docs = edge_case_documents()
    items = [(str(i), text and text[:20_000]) for i, (_, text) in enumerate(docs)]
    items += [
        (None, "ONE again, Again"),
        ("twice", "one"),
        ("twice", "one"),
        ("twice", "École"),
        ("none", "absent"),
    ]
    result_df = LexicalIndex.build(make_documents_df(spark, docs)).search(
        make_items_df(spark, items)
    )
    assert sort_rows(result_df.collect()) == sort_rows(
        reference_bm25_search(docs, items)
    )
    assert result_df.dtypes == [
        ("item_id", "string"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]


def test_rankings_match_reference_with_shards_blocks_and_tied_duplicates(spark):
    rng = Random(4)
    duplicate_text = prose(rng, 20, 300)
    doc_ids = rng.sample(range(5000), 900)
    docs = [
        (
            doc_id,
            prose(rng, rng.randrange(1, 60), 300) if doc_id % 3 else duplicate_text,
        )
        for doc_id in doc_ids
    ]
    items = [
        ("hot", duplicate_text),
        *((str(i), prose(rng, rng.randrange(1, 12), 350)) for i in range(40)),
    ]
    index = LexicalIndex.build(
        make_documents_df(spark, docs).repartition(10), shard_bytes=6000
    )

    result_df = index.search(make_items_df(spark, items), block_bytes=800)
    assert sort_rows(result_df.collect()) == sort_rows(
        reference_bm25_search(docs, items)
    )
    result_df = index.search(
        make_items_df(spark, items),
        k=3,
        scoring=Bm25Params(k1_tenths=12, b_percent=100),
    )
    assert sort_rows(result_df.collect()) == sort_rows(
        reference_bm25_search(docs, items, k=3, k1=12, b=100)
    )


def test_zero_idf_term_and_empty_inputs_return_no_results(spark):
    docs_df = spark.range(2000).selectExpr("id AS doc_id", "'everywhere' AS text")
    index = LexicalIndex.build(docs_df)
    assert index.search(make_items_df(spark, [("a", "everywhere")])).isEmpty()
    assert index.search(make_items_df(spark, [])).isEmpty()
    assert (
        LexicalIndex.build(docs_df.limit(0))
        .search(make_items_df(spark, [("a", "everywhere")]))
        .isEmpty()
    )


@settings(deadline=None, max_examples=60)
@given(
    st.integers(0, 10**6), st.integers(0, 70), st.integers(0, 200), st.integers(1, 5)
)
def test_dual_tree_search_returns_top_k_with_ties(seed, n_queries, n_docs, k):
    rng = np.random.default_rng(seed)
    queries, docs = (
        rng.integers(1, 4, (n, 30)) * (rng.random((n, 30)) < 0.08)
        for n in (n_queries, n_docs)
    )
    scores = queries @ docs.T
    kth_scores = np.sort(np.hstack([np.ones((n_queries, k), np.int64), scores]))[:, -k]
    actual = DualTreeSearch(
        to_sparse_vectors(queries), 30, k, np.ones(n_queries, np.int64)
    ).search(to_sparse_vectors(docs))
    assert sorted(zip(*actual)) == [
        (*pair, scores[pair])
        for pair in zip(*np.nonzero(scores >= kth_scores[:, None]))
    ]


def test_dual_tree_search_prunes_most_pairs():
    rng = np.random.default_rng(5)
    docs = rng.integers(1, 100, (4000, 2000)) * (rng.random((4000, 2000)) < 0.01)
    searcher = DualTreeSearch(
        to_sparse_vectors(docs[:64]), 2000, 1, np.ones(64, np.int64)
    )
    query_indices, doc_indices, _ = searcher.search(to_sparse_vectors(docs[:200]))
    assert sorted(zip(query_indices, doc_indices)) == [(i, i) for i in range(64)]
    assert not len(searcher.search(to_sparse_vectors(docs[200:]))[0])
    assert searcher.scored_pairs < 0.06 * 64 * 4000
