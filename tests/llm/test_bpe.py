from __future__ import annotations

import os
from itertools import batched
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from sparkbars.llm import bpe, queries
from tests.llm.samples import (
    make_documents_df,
    sort_rows,
    edge_case_documents,
    sha256,
    read_table_rows,
)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.from_rank_file(
        Path(os.environ["TOKENIZER_DIR"], queries.MULTILINGUAL_RANKS_FILE)
    )


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding(
        "ranks",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


def test_round_trip_query_matches_tiktoken(spark, data_dir, library):
    expected = []
    for doc_id, text in read_table_rows(data_dir, "documents", "doc_id", "text"):
        ids = library.encode_ordinary(text)
        expected.append(
            (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        )
    assert sort_rows(queries.token_round_trips(spark, data_dir).collect()) == sort_rows(
        expected
    )


@settings(deadline=None, max_examples=300)
@given(st.text("aaabenst世é", min_size=1, max_size=60))
def test_encode_word_matches_tiktoken(vocabulary, library, word):
    assert vocabulary.encode_word(word.encode()) == library.encode_ordinary(word)


def test_edge_cases_round_trip_across_small_blocks_and_batches(
    spark, set_conf, vocabulary, library
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 97)
    rows = [
        *edge_case_documents(),
        (30, "<|endoftext|> he'll\u0085\u3000  ½٣ \r\n\r\n"),
    ]
    decoded = bpe.decode(
        bpe.encode(make_documents_df(spark, rows), vocabulary, block_words=100),
        vocabulary,
    )
    expected = [
        (doc_id, library.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert sort_rows(decoded.collect()) == sort_rows(expected)


def test_pretokenization_matches_tiktoken_across_unicode_versions(
    spark, vocabulary, library
):
    # An apostrophe starts a contraction after a letter or a number, but is grouped with any other preceding character.
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x34000, 50),
        0x10FFFF,
    ]
    rows = [
        (batch[0], "".join(f"{chr(code_point)}'s " for code_point in batch))
        for batch in batched(code_points, 2000)
    ]
    encoded = dict(bpe.encode(make_documents_df(spark, rows), vocabulary).collect())
    assert [
        hex(doc_id)
        for doc_id, text in rows
        if encoded[doc_id] != library.encode_ordinary(text)
    ] == []


def test_null_and_empty_text_encode_to_no_tokens(spark, vocabulary):
    assert sort_rows(
        bpe.encode(make_documents_df(spark, [(1, None), (2, "")]), vocabulary).collect()
    ) == [(1, []), (2, [])]


def test_unknown_ids_decode_to_null(spark, vocabulary):
    rows = [(1, [0, 10**6]), (2, None), (3, [None]), (4, [0])]
    decoded = bpe.decode(
        spark.createDataFrame(rows, "doc_id long, ids array<int>").coalesce(1),
        vocabulary,
    )
    assert dict(decoded.select("doc_id", "decoded").collect()) == {
        1: None,
        2: b"",
        3: None,
        4: b"!",
    }


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="every single byte"):
        bpe.Vocabulary({b"a": 0})


def test_decode_fails_if_join_reorders_tokens(spark, monkeypatch, vocabulary):
    monkeypatch.setattr(bpe, "_TOKENS_PER_ROW", 1)
    monkeypatch.setattr(bpe, "lookup_side", lambda table, rows: table.hint("merge"))
    encoded = spark.createDataFrame(
        [(1, list(range(300, 0, -1)))], "doc_id long, ids array<int>"
    )
    with pytest.raises(PythonException, match="reordered the rows"):
        bpe.decode(encoded, vocabulary).collect()
