from __future__ import annotations

import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sparkbars.llm import queries, recompression, substrings
from tests.llm.samples import (
    make_documents_df,
    sort_rows,
    edge_case_documents,
    prose,
    sha256,
    read_table_rows,
)


def reference_remove_substrings(docs, width: int = 35) -> list[tuple]:
    tokenized = [
        tuple(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for _, text in docs
    ]
    counts = Counter(
        words[i : i + width]
        for words in tokenized
        for i in range(len(words) - width + 1)
    )
    result = []
    for (doc_id, _), words in zip(docs, tokenized):
        starts = [
            i for i in range(len(words) - width + 1) if counts[words[i : i + width]] > 1
        ]
        removed = set().union(*(range(i, i + width) for i in starts))
        result.append(
            (
                doc_id,
                len(words),
                len(removed),
                " ".join(w for i, w in enumerate(words) if i not in removed),
            )
        )
    return result


def encode_words(words: list[int]) -> np.ndarray:
    return recompression.hash_words(
        pa.array([b"%d" % word for word in words], pa.binary())
    )


@settings(deadline=None, max_examples=400)
@given(
    st.randoms(use_true_random=True),
    st.sampled_from([1, 2, 3, 8, 1000]),
    st.integers(1, 40),
)
def test_identical_windows_have_same_anchor_regardless_of_context(
    rng, vocabulary, width
):
    phrases = [
        [rng.randrange(vocabulary) for _ in range(rng.choice([1, 2, 3, 7, 45]))]
        for _ in range(6)
    ]
    words = [
        word
        for _ in range(30)
        for word in rng.choice(phrases) * rng.choice([1, 1, 2, 9])
    ]
    symbols, anchors = recompression.window_anchors(encode_words(words), width)
    anchor_by_window = {}
    for i in range(len(words) - width + 1):
        anchor = (
            symbols.name[anchors[i]],
            symbols.start[anchors[i]] - i,
            symbols.end[anchors[i]] - i,
        )
        assert 0 <= anchor[1] < anchor[2] <= width
        assert (
            anchor_by_window.setdefault(tuple(words[i : i + width]), anchor) == anchor
        )


def test_anchors_are_long_and_sparse():
    symbols, anchors = recompression.window_anchors(
        encode_words(list(range(20_000))), 35
    )
    assert np.median((symbols.end - symbols.start)[anchors]) >= 6
    assert len(set(anchors)) < 20_000 / 10


def test_query_matches_brute_force(spark, data_dir):
    docs = read_table_rows(data_dir, "documents", "doc_id", "text")
    expected = [(*row[:3], sha256(row[3])) for row in reference_remove_substrings(docs)]
    assert sort_rows(queries.repeated_passages(spark, data_dir).collect()) == sort_rows(
        expected
    )


@pytest.mark.parametrize(("width", "vocabulary"), [(35, 5000), (12, 2)])
def test_matches_reference_on_edge_cases_and_passages_near_window_width(
    spark, width, vocabulary
):
    rng = Random(width)
    passages = [prose(rng, width + extra, vocabulary) for extra in (-1, 0, 1, 30)] + [
        "a b c " * width,
        "z " * width,
    ]
    docs = edge_case_documents()
    for doc_id in range(100, 160):
        parts = [
            rng.choice([prose(rng, rng.randrange(50), vocabulary)] * 12 + passages)
            for _ in range(3)
        ]
        docs.append((doc_id, "\n".join(parts)))
    actual = (
        substrings.remove_repeated_passages(make_documents_df(spark, docs), width)
        .drop("spans")
        .collect()
    )
    assert sort_rows(actual) == sort_rows(reference_remove_substrings(docs, width))


def test_polynomial_hash_collisions_do_not_remove_text(spark):
    def make_colliding_text(a, b):
        return " ".join(
            [
                *({"a": a, "b": b}[letter] for letter in "abbabaabbaababba"),
                *(f"t3x{n}" for n in range(19)),
            ]
        )

    docs = [
        (1, make_colliding_text("w4490060", "w33434684")),
        (2, make_colliding_text("w33434684", "w4490060")),
    ]
    assert (
        substrings.remove_repeated_passages(make_documents_df(spark, docs))
        .select("n_words", "n_removed")
        .collect()
        == [(35, 0)] * 2
    )


def test_removes_both_occurrences_of_passage_repeated_within_document(spark):
    row = substrings.remove_repeated_passages(
        make_documents_df(spark, [(1, "x a b c y a b c a b")]), 3
    ).first()
    assert (row.spans, row.kept_text) == ([(1, 4), (5, 8)], "x y a b")
