"""Every key, token and password here is made up for the test, most of them by a seeded random generator."""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import pairwise
from random import Random
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from sparkbars.llm import queries, secrets
from tests.llm.samples import (
    make_documents_df,
    sort_rows,
    edge_case_documents,
    sha256,
    read_table_rows,
)

REFERENCE_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]

NON_SECRET_TOKENS = [
    "internationalizations",
    "DONAUDAMPFSCHIFFFAHRTSGESELLSCHAFT",
    "AbstractSingletonProxyFactoryBean",
    "parseHTTPResponseHeaders2",
    "/usr/share/doc/examples/readme",
    "a-rather-long-address-of-some-article-2024",
    "MAX_PARTITION_BYTES_DEFAULT",
    "123e4567-e89b-12d3-a456-426614174000",
    "31415926535897932384626",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789abcdefghijklmnopqrstuvwxyz",
    "Xy1Xy1Xy1Xy1Xy1Xy1Xy1Xy1Xy1",
    "-" * 80,
]


def plain_spans(
    text: str | None, whole_matches: bool = False
) -> list[tuple[str, int, int]]:
    spans = [
        (match.start(0 if whole_matches else group), order, kind, match.end(group))
        for order, (kind, regex, group, min_length) in enumerate(REFERENCE_PATTERNS)
        for match in re.finditer(regex, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def reference_p_value(token: str) -> float:
    encodings = [
        encoding
        for encoding in secrets.ENCODINGS.values()
        if set(token) <= set(encoding.alphabet)
    ]
    if not encodings:
        return 1.0
    (alphabet, text_distance), length = encodings[0], len(token)
    size, char_counts = len(alphabet), Counter(token)
    chi_squared = (
        sum((char_counts[symbol] - length / size) ** 2 for symbol in alphabet)
        * size
        / length
    )
    variance = 2 / (9 * (size - 1))
    uniformity = ((chi_squared / (size - 1)) ** (1 / 3) - 1 + variance) / math.sqrt(
        variance
    )
    products = [
        a * b
        for a, b in pairwise(
            alphabet.index(symbol) - (size - 1) / 2 for symbol in token
        )
    ]
    runs = sum(1 if product < 0 else -1 for product in products) / math.sqrt(length - 1)
    serial = sum(products) * 12 / (size**2 - 1) / math.sqrt(length - 1)
    distance = math.hypot(max(uniformity, 0), runs, serial)
    return (
        NormalDist().cdf(distance - text_distance * math.sqrt(length))
        if distance <= 4.5
        else 1.0
    )


def reference_random_spans(text: str, fdr: float = 0.05) -> set[tuple[int, int]]:
    """Return the spans of long tokens selected by a length-weighted Benjamini-Hochberg procedure."""
    tokens = re.finditer(r"[A-Za-z0-9+/_-]{20,}", text)
    tokens = [
        m
        for m in tokens
        if not re.fullmatch("[A-Z]+|[0-9]+|[a-z]*([A-Z][a-z]+){0,40}", m[0])
    ]
    total_chars = sum(len(m[0]) for m in tokens)
    ranked = sorted(
        (reference_p_value(m[0]) / (len(m[0]) * len(tokens) / total_chars), m.span())
        for m in tokens
    )
    passing_ranks = [
        rank
        for rank, (weighted_p, _) in enumerate(ranked, 1)
        if weighted_p <= rank * fdr / len(tokens)
    ]
    return {span for _, span in ranked[: max(passing_ranks, default=0)]}


def scan_texts(spark, texts) -> list[list[tuple]]:
    rows = (
        make_documents_df(spark, enumerate(texts))
        .select("doc_id", secrets.find_secret_spans("text"))
        .collect()
    )
    return [[tuple(span) for span in spans] for _, spans in sorted(rows)]


def test_query_matches_reference_without_python_udfs_or_shuffles(spark, data_dir):
    expected = []
    for doc_id, text in read_table_rows(data_dir, "documents", "doc_id", "text"):
        spans = plain_spans(text, whole_matches=True)
        counts = Counter(kind for kind, _, _ in spans)
        findings = ",".join("%s:%d:%d" % span for span in spans)
        expected.append(
            (
                doc_id,
                counts["assign"],
                counts["access"],
                counts["hex"],
                sha256(findings),
                findings,
                0,
            )
        )
    result_df = queries.secret_findings(spark, data_dir)
    assert sort_rows(result_df.collect()) == sort_rows(expected)
    assert not re.search(
        "Python|Arrow|Pandas|Exchange",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_assignment_span_includes_key_but_min_length_applies_to_value(spark, tmp_path):
    text = f'😀 Token = "{"0a" * 12}" password=short'
    make_documents_df(spark, [(1, text)]).write.parquet(f"{tmp_path}/documents.parquet")
    row = queries.secret_findings(spark, str(tmp_path)).first()
    findings = "assign:2:35,hex:11:35"
    assert row[1:6] == (1, 0, 1, sha256(findings), findings)


def test_patterns_match_reference_on_edge_cases_and_dense_matches(spark):
    rng = Random(4)
    parts = [
        "token",
        "PASSWD",
        "Api_Key",
        "ſecret",
        ":",
        "=",
        " ",
        '"',
        "😀",
        "\n",
        "AKIA",
        "Q7" * 4,
        "0af" * 4,
        "abc",
    ]
    texts = [text for _, text in edge_case_documents()] + [
        "".join(rng.choices(parts, k=80)) for _ in range(300)
    ]
    texts += ["token: token: abcdefg", "é token=abcdef " * 5000]
    actual = [
        [span for span in spans if span[0] != secrets.RANDOM_KIND]
        for spans in scan_texts(spark, texts)
    ]
    assert actual == list(map(plain_spans, texts))


@pytest.mark.parametrize("length", [32, 64])
def test_detects_random_tokens_in_every_encoding(spark, length):
    rng = Random(length)
    tokens = [
        "".join(rng.choices(enc.alphabet, k=length))
        for enc in secrets.ENCODINGS.values()
        for _ in range(60)
    ]
    hits = [
        (4, 4 + length) in {span[1:] for span in spans}
        for spans in scan_texts(spark, [f"See {t}." for t in tokens])
    ]
    assert min(sum(hits[i : i + 60]) for i in range(0, len(hits), 60)) >= 50
    assert sum(hits) / len(hits) > 0.94


def test_randomness_tests_and_fdr_control_match_reference(spark):
    rng = Random(6)
    alphabets = [enc.alphabet for enc in secrets.ENCODINGS.values()]

    def make_token():
        random_token = "".join(
            rng.choices(rng.choice(alphabets), k=rng.choice([20, 22, 28, 40]))
        )
        return rng.choice([random_token, rng.choice(NON_SECRET_TOKENS)])

    texts = [
        " ".join(make_token() for _ in range(rng.choice([1, 3, 30])))
        for _ in range(150)
    ]
    actual = [
        {span[1:] for span in spans if span[0] == secrets.RANDOM_KIND}
        for spans in scan_texts(spark, texts)
    ]
    assert actual == [
        reference_random_spans(text) - {span[1:] for span in plain_spans(text)}
        for text in texts
    ]
    assert sum(map(len, actual)) > 300


def test_non_secret_tokens_are_not_flagged(spark):
    assert scan_texts(spark, NON_SECRET_TOKENS) == [[]] * len(NON_SECRET_TOKENS)


def test_only_long_tokens_are_significant_among_many_candidates(spark):
    short, long = (
        "".join(Random(5).choices(secrets.ENCODINGS["base62"].alphabet, k=size))
        for size in (20, 64)
    )
    filler = " some-ordinary-long-file-name" * 300
    assert list(
        map(len, scan_texts(spark, [short, short + filler, long + filler]))
    ) == [1, 0, 1]


def test_randomness_statistics_match_hand_computed_values(spark):
    stats = spark.range(1).select(secrets.randomness_tests(F.lit("0f0f0"))).first()[0]
    chi_squared = (3**2 + 2**2) * 16 / 5 - 5
    assert stats.encoding == "hex"
    assert stats.uniformity == pytest.approx(
        ((chi_squared / 15) ** (1 / 3) - 1 + 2 / 135) / (2 / 135) ** 0.5
    )
    assert (stats.runs, stats.serial) == pytest.approx(
        (2, -4 * 7.5**2 / (255 / 12) / 2)
    )


def test_redaction_replaces_merged_spans_once_and_preserves_other_text(spark):
    key = "0123456789abcdef" * 2
    secret_docs = [
        (30, f'😀 token = "{key}"\ufeff and {key}'),
        (31, f"{key} AKIA{'Q' * 16}{key}!"),
    ]
    docs_df = make_documents_df(spark, [*edge_case_documents(), *secret_docs])
    redacted_df = secrets.redact_secrets(docs_df)
    expected = [
        *edge_case_documents(),
        (30, '😀 token = "[SECRET]"\ufeff and [SECRET]'),
        (31, "[SECRET] [SECRET]!"),
    ]
    assert redacted_df.columns == docs_df.columns
    assert sort_rows(redacted_df.select("doc_id", "text").collect()) == sort_rows(
        expected
    )
