from __future__ import annotations

from os.path import commonprefix
from random import Random

from pyspark.sql import functions as F

from sparkbars.llm import fingerprints
from tests.llm.samples import make_documents_df, sort_rows, edge_case_documents


def plain_fingerprint(text: str | None) -> str:
    hex_digest = f"{len(text or ''):08x}"
    for base, modulus in zip(fingerprints.BASES, fingerprints.MODULI):
        hash_value = 0
        for character in reversed(text or ""):
            hash_value = (hash_value * base + ord(character) + 1) % modulus
        hex_digest += f"{hash_value:08x}"
    return hex_digest


def test_fingerprint_matches_reference_polynomial_hash(spark):
    rows = [*edge_case_documents(), (30, "\0"), (31, "\0\0")]
    actual = (
        make_documents_df(spark, rows)
        .select("doc_id", fingerprints.fingerprint("text"))
        .collect()
    )
    assert sort_rows(actual) == sort_rows(
        (doc_id, plain_fingerprint(text)) for doc_id, text in rows
    )


def test_common_extension_and_spans_equal_match_direct_comparison(spark):
    rng = Random(6)
    rows = [
        (None, 0, None, 0, 0),
        ("a", None, "a", 0, 1),
        ("ab" * 40_000, 2, "ab" * 39_000, 0, 70_000),
    ]
    for _ in range(600):
        left, right = (
            "".join(rng.choices("aaaaaaaé😀", k=rng.randrange(40))) for _ in range(2)
        )
        rows.append(
            (left, rng.randint(-1, 25), right, rng.randint(-1, 25), rng.randint(-1, 8))
        )
    pairs_df = spark.createDataFrame(
        rows, "one string, i int, other string, j int, size int"
    ).coalesce(2)
    args = ("one", F.col("i"), "other", F.col("j"))
    result_columns = fingerprints.common_extension(*args), fingerprints.spans_equal(
        *args, F.col("size")
    )
    result_df = pairs_df.select("*", *result_columns)
    for left, i, right, j, size, extension, is_equal in result_df.collect():
        left, right = left or "", right or ""
        offsets_in_bounds = (
            i is not None and 0 <= i <= len(left) and 0 <= j <= len(right)
        )
        assert extension == (
            len(commonprefix([left[i:], right[j:]])) if offsets_in_bounds else None
        )
        spans_in_bounds = offsets_in_bounds and 0 <= size <= min(
            len(left) - i, len(right) - j
        )
        assert is_equal == (
            left[i : i + size] == right[j : j + size] if spans_in_bounds else None
        )


def test_similarity_is_common_prefix_and_suffix_fraction(spark):
    cases = [
        ("abcd", "abcd", 1.0),
        (None, "", 1.0),
        ("abcd", None, 0.0),
        ("abcd", "wxyz", 0.0),
        ("ab😀d", "abcd", 0.75),
        ("aaaa", "aaaaaaaa", 0.5),
    ]
    cases_df = spark.createDataFrame(cases, "one string, other string, expected double")
    for left, right, expected, actual in cases_df.select(
        "*", fingerprints.compare_texts("one", "other", "one")
    ).collect():
        assert actual.likeness == [expected, 1.0]
        assert actual.fingerprints == list(map(plain_fingerprint, (left, right, left)))
