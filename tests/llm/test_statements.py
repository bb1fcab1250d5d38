"""Check corpus queries that have a SQL equivalent against DuckDB, on the sample tables and on edge cases."""

from __future__ import annotations

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sparkbars.llm import queries, statements
from tests.comparing import assert_same_rows
from tests.llm.samples import edge_case_documents

COLUMNS = {
    "documents": ["doc_id", "text"],
    "benchmark": ["item_id", "text"],
    "pages": ["page_id", "url", "html"],
}
SQL_BY_QUERY = {
    queries.archived_captures: statements.ARCHIVED_CAPTURES_SQL,
    queries.benchmark_contamination: statements.BENCHMARK_CONTAMINATION_SQL,
    queries.repeated_passages: statements.REPEATED_PASSAGES_SQL,
    queries.exact_copies: statements.EXACT_COPIES_SQL,
    queries.best_matching_documents: statements.BEST_MATCHING_DOCUMENTS_SQL,
}


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory):
    """Write synthetic documents, benchmark items that quote them, and pages with duplicate HTML."""
    docs = edge_case_documents()
    corpus_dir = tmp_path_factory.mktemp("odd-corpus")
    texts = [text for _, text in docs]
    rows = {
        "documents": docs,
        "benchmark": [
            (None, "ONE"),
            *((item_id, text and text[:120]) for item_id, text in enumerate(texts)),
        ],
        "pages": [
            (page_id, f"https://example.org/{page_id}", html)
            for page_id, html in enumerate(texts * 3)
        ],
    }
    for name, columns in COLUMNS.items():
        pq.write_table(
            pa.table(list(zip(*rows[name])), names=columns),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


@pytest.mark.parametrize("tables", ["data_dir", "odd_corpus"])
@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_sql_equivalent(request, spark, query, tables):
    corpus_dir = request.getfixturevalue(tables)
    with duckdb.connect() as connection:
        for name in COLUMNS:
            connection.register(name, pq.read_table(f"{corpus_dir}/{name}.parquet"))
        expected = connection.sql(SQL_BY_QUERY[query]).to_arrow_table()
    assert_same_rows(query(spark, corpus_dir), expected)
