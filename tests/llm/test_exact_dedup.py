from __future__ import annotations

from collections import defaultdict
from random import Random

import pytest

from sparkbars.llm import exact_dedup
from tests.llm.samples import make_documents_df, sort_rows, edge_case_documents, prose

RESULT_COLUMNS = ("doc_id", "text", "keep_id", "group_size", "kept")


def fold_case(text):
    return (text or "").encode().lower()


def reference_dedup(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[fold_case(text)].append(doc_id)
    for doc_id, text in rows:
        member_ids = ids_by_text[fold_case(text)]
        keep_id = max(
            (member_id for member_id in member_ids if member_id is not None),
            default=None,
        )
        yield doc_id, text, keep_id, len(member_ids), doc_id == keep_id


def duplicate_test_documents():
    long_text = prose(Random(1), 3000)
    texts = [
        long_text,
        long_text.upper(),
        long_text + " ",
        long_text[:-1] + "?",
        "?" + long_text[1:],
    ]
    texts += ["É", "é", "\u212a", "k", "K", "\0", "\0\0"]
    return [
        *edge_case_documents(),
        *enumerate(texts, 100),
        (None, "k"),
        (None, "nameless"),
        (None, "NAMELESS"),
    ]


@pytest.mark.parametrize("chunk_bytes", [97, exact_dedup.CHUNK_BYTES])
def test_duplicate_groups_match_reference(spark, chunk_bytes):
    rows = duplicate_test_documents()
    result_df = exact_dedup.with_duplicate_groups(
        make_documents_df(spark, rows), chunk_bytes
    )
    assert sort_rows(result_df.select(*RESULT_COLUMNS).collect()) == sort_rows(
        reference_dedup(rows)
    )
    assert result_df.columns == make_documents_df(spark, rows).columns


@pytest.mark.parametrize("chunk_bytes", [1, 128, 1000])
def test_combined_chunk_hashes_match_full_text_polynomial_hash(spark, chunk_bytes):
    def reference_fingerprint(text):
        high, low = (
            sum(
                byte * pow(base, position, modulus)
                for position, byte in enumerate(fold_case(text))
            )
            % modulus
            for base, modulus in zip(exact_dedup.HASH_BASES, exact_dedup.MODULI)
        )
        return high << 32 | low

    rows = list(
        enumerate([None, "A", "世界😀" * 300, "\x7f" * 128, prose(Random(2), 500)])
    )
    actual = exact_dedup.fingerprints(
        make_documents_df(spark, rows * 2), chunk_bytes
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (doc_id, len(fold_case(text)), reference_fingerprint(text), 2)
        for doc_id, text in rows
    ]


def test_fingerprint_collisions_are_resolved_by_comparing_chunks(spark):
    # With hash base 1, the fingerprint is the sum of the bytes, so all anagrams collide.
    rng = Random(3)
    prefix = "the same long opening " * 5
    rows = [
        (doc_id, prefix + "".join(rng.sample("abCd", 4))) for doc_id in range(60)
    ] + [(60, "x"), (61, "X")]
    docs_df = make_documents_df(spark, rows)
    assert (
        exact_dedup.fingerprints(docs_df, points=(1, 1))
        .select("fingerprint")
        .distinct()
        .count()
        == 2
    )
    result_df = exact_dedup.with_duplicate_groups(
        docs_df, chunk_bytes=16, points=(1, 1)
    )
    assert sort_rows(result_df.select(*RESULT_COLUMNS).collect()) == sort_rows(
        reference_dedup(rows)
    )


def test_handles_skewed_duplicate_group(spark):
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'Hot', concat('text ', id)) AS text"
    )
    counts_df = (
        exact_dedup.with_duplicate_groups(docs_df).groupBy("group_size", "kept").count()
    )
    assert sorted(map(tuple, counts_df.collect())) == [
        (1, True, 20_000),
        (10_000, False, 9_999),
        (10_000, True, 1),
    ]


def test_drop_exact_duplicates_keeps_one_unchanged_row_per_text(spark):
    rows = duplicate_test_documents()
    docs_df = make_documents_df(spark, rows)
    deduplicated_df = exact_dedup.drop_exact_duplicates(docs_df)
    expected = {
        (keep_id, fold_case(text)) for _, text, keep_id, *_ in reference_dedup(rows)
    }
    actual = deduplicated_df.collect()
    assert sort_rows((row.doc_id, fold_case(row.text)) for row in actual) == sort_rows(
        expected
    )
    assert deduplicated_df.columns == docs_df.columns and set(actual) <= set(
        docs_df.collect()
    )
