from __future__ import annotations

import re
from collections import defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sparkbars.llm import decontamination, queries
from sparkbars.llm.fm_index import FmIndex, suffix_array
from tests.comparing import counting_rows, get_executed_plan
from tests.llm.samples import (
    make_documents_df,
    sort_rows,
    edge_case_documents,
    prose,
    sha256,
    read_table_rows,
)


def reference_tokenize(text: str | None) -> tuple[str, ...]:
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            re.sub("[A-Z]", lambda m: m[0].lower(), text or ""),
        )
    )


def reference_overlaps(docs, items, window_words: int = 13) -> list[tuple]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = reference_tokenize(text)
        for start in range(max(len(words) - window_words + 1, bool(words))):
            item_ids_by_ngram[words[start : start + window_words]].add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    overlaps = []
    for doc_id, text in docs:
        words = reference_tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(words[start : start + size]):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        overlaps.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(map(str, matched_ids - {None})),
            )
        )
    return overlaps


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from([1, 1, 1, 2, 3, 70_000]), max_size=150),
    st.lists(st.integers(0, 5), min_size=1, max_size=4),
)
def test_fm_index_finds_all_occurrences(text, pattern):
    terminated = [*text, 0]
    assert suffix_array(np.array(terminated)).tolist() == sorted(
        range(len(terminated)), key=lambda i: terminated[i:]
    )
    index = FmIndex(np.array(text), sample_rate=5)
    (low,), (high,) = index.search(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    positions = index.locate(np.arange(low, high))
    assert sorted(positions) == [
        i for i in range(len(text)) if text[i : i + len(pattern)] == pattern
    ]


def test_contamination_query_matches_reference(spark, data_dir):
    docs = read_table_rows(data_dir, "documents", "doc_id", "text")
    items = read_table_rows(data_dir, "benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            sha256(",".join(item_ids)),
            n_hit > 0 and 20 * n_hit >= n_words,
        )
        for doc_id, n_words, n_hit, item_ids in reference_overlaps(docs, items)
    ]
    assert any(row[-1] for row in expected)
    assert sort_rows(
        queries.benchmark_contamination(spark, data_dir).collect()
    ) == sort_rows(expected)


@pytest.mark.parametrize("block_bytes", [120, 12])
def test_edge_cases_match_reference_with_small_shards_and_multiple_blocks(
    spark, block_bytes
):
    rng = Random(3)
    docs = [
        *edge_case_documents(),
        *((100 + i, prose(rng, rng.randrange(60), 4)) for i in range(40)),
    ]
    items = [(i, prose(rng, rng.randrange(3, 9), 4).upper()) for i in range(12)]
    items += [
        (2, "AGAIN, again!"),
        (None, "one"),
        (20, None),
        (21, "..."),
        (22, "École STRAßE"),
        items[0],
    ]
    input_dfs = make_documents_df(spark, docs), make_benchmark_df(spark, items)
    overlap_df = decontamination.with_benchmark_overlap(
        *input_dfs, window_words=5, block_bytes=block_bytes, shard_bytes=500
    )
    actual = overlap_df.select(
        "doc_id", "overlap.n_words", "overlap.n_hit", "overlap.item_ids"
    ).collect()
    assert sort_rows(actual) == sort_rows(reference_overlaps(docs, items, 5))


def test_blocks_share_one_index_and_extra_passes_write_only_matches(spark):
    docs_df = make_documents_df(spark, [(i, f"text number{i}") for i in range(2000)])
    benchmark_df = make_benchmark_df(spark, [(i, f"number{i}") for i in range(10, 30)])
    plan = get_executed_plan(
        decontamination.with_benchmark_overlap(docs_df, benchmark_df, block_bytes=40)
    )
    assert (
        plan.count("ArrowEvalPython"),
        plan.count("Exchange"),
        plan.count("FileScan"),
    ) == (1, 0, 0)
    with counting_rows(spark) as row_counts:
        overlap_df = decontamination.with_benchmark_overlap(
            docs_df, benchmark_df, block_bytes=20
        )
        assert overlap_df.where("overlap.n_hit = 1").count() == 20
    assert row_counts["written"] <= 2 * 20


def test_handles_ngram_heavily_repeated_in_document_and_benchmark(spark):
    docs_df = make_documents_df(spark, [(1, "la " * 200_000)])
    benchmark_df = make_benchmark_df(spark, [(1, "la " * 50_000), (2, "la la")])
    overlap = (
        decontamination.with_benchmark_overlap(docs_df, benchmark_df).first().overlap
    )
    assert overlap == (200_000, 200_000, ["1", "2"], [(0, 200_000)])


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    docs_df = make_documents_df(
        spark, [(1, "hit" + " w" * 19), (2, "hit" + " w" * 20), (3, None), (4, "")]
    )
    clean_df = decontamination.drop_contaminated(
        docs_df, make_benchmark_df(spark, [(1, "Hit")])
    )
    assert clean_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == [2, 3, 4]
    assert (
        decontamination.drop_contaminated(docs_df, make_benchmark_df(spark, [])).count()
        == 4
    )


def test_overlapping_matches_are_removed_as_one_span(spark):
    docs_df = make_documents_df(spark, [(1, "Né: a, b, c; d - and B c.")])
    overlap_df = decontamination.with_benchmark_overlap(
        docs_df, make_benchmark_df(spark, [(1, "a b c")]), 2
    )
    spans, text = overlap_df.select(
        "overlap.spans", decontamination.remove_spans("text", F.col("overlap.spans"))
    ).first()
    assert (spans, text) == ([(1, 4), (6, 8)], "Né: ; d - and .")
