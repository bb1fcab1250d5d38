from __future__ import annotations

import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sparkbars.llm import language, queries
from tests.llm.samples import (
    make_documents_df,
    sort_rows,
    edge_case_documents,
    read_table_rows,
    with_conflicting_columns,
)

# Synthetic training sentences.
LABELLED_TEXTS = [
    (
        "en",
        "The weather of the north is colder than that of the south, and the nights there are longer.",
    ),
    ("en", "Whoever thinks that this is the end has not thought it through."),
    (
        "de",
        "Das Wetter im Norden ist kälter als im Süden, und die Nächte sind dort länger.",
    ),
    ("de", "Wer denkt, dass dies schon das Ende ist, hat nicht zu Ende gedacht."),
    ("de", None),
    ("xx", "1 2 3"),
    (None, "zzz zzz zzz"),
]


def reference_profile(texts: list[str | None], profile_size: int) -> list[str]:
    counts = Counter()
    for word in "".join(
        c.lower()[0] if c.isalpha() else " " for c in " ".join(filter(None, texts))
    ).split():
        counts.update(
            [
                *word,
                *(
                    f" {word} "[i : i + n]
                    for n in (2, 3)
                    for i in range(len(word) + 3 - n)
                ),
            ]
        )
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[
        :profile_size
    ]


def reference_detect_language(
    text: str | None, profiles, profile_size: int
) -> tuple[str, float]:
    doc_profile = reference_profile([text], profile_size)
    penalty = max(profile_size, *map(len, profiles.values()))
    if not doc_profile:
        return "und", 0.0
    distance, lang = min(
        (
            sum(
                (
                    abs(lang_profile.index(ngram) - rank)
                    if ngram in lang_profile
                    else penalty
                )
                for rank, ngram in enumerate(doc_profile)
            ),
            lang,
        )
        for lang, lang_profile in profiles.items()
    )
    return lang, 1 - distance / (penalty * len(doc_profile))


@pytest.fixture(scope="module")
def profiles(spark):
    labelled_df = spark.createDataFrame(LABELLED_TEXTS, "lang string, text string")
    return language.fit_profiles(with_conflicting_columns(labelled_df), 120)


def test_profiles_match_reference(profiles):
    texts_by_lang = {
        key: [text for lang, text in LABELLED_TEXTS if lang == key]
        for key in ("de", "en")
    }
    assert profiles == {
        lang: reference_profile(texts, 120) for lang, texts in texts_by_lang.items()
    }


def test_edge_case_predictions_match_reference(spark, profiles):
    predictions_df = make_documents_df(spark, edge_case_documents()).select(
        "doc_id", language.identify_language("text", profiles, 30).alias("verdict")
    )
    expected = [
        (doc_id, *reference_detect_language(text, profiles, 30))
        for doc_id, text in edge_case_documents()
    ]
    assert sort_rows(
        predictions_df.select("doc_id", "verdict.*").collect()
    ) == sort_rows(expected)


def test_handles_ties_and_missing_profiles(spark):
    tied_prediction = language.identify_language(
        F.lit("a"), {"two": ["a"], "one": ["a"]}
    )["lang"]
    assert spark.range(1).select(
        tied_prediction, language.identify_language(F.lit("a"), {})
    ).first() == ("one", ("und", 0.0))


def test_filter_keeps_only_recognized_and_requested_languages(spark, profiles):
    docs_df = make_documents_df(
        spark,
        enumerate(
            ["the other north", "die Nächte im Süden", "ночи там длиннее", "42", None]
        ),
    )
    assert sorted(
        row.doc_id for row in language.filter_by_language(docs_df, profiles).collect()
    ) == [0, 1]
    assert [
        row.doc_id
        for row in language.filter_by_language(docs_df, profiles, ["de"]).collect()
    ] == [1]


def test_fit_profiles_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 1 values"):
        language.fit_profiles(
            spark.createDataFrame(LABELLED_TEXTS, "lang string, text string"),
            max_languages=1,
        )


def test_held_out_accuracy(spark, data_dir):
    lang_by_doc_id = dict(read_table_rows(data_dir, "documents", "doc_id", "lang"))
    rows = queries.document_languages(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(lang_by_doc_id)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    is_correct = [
        row.lang_pred == lang_by_doc_id[row.doc_id] for row in rows if row.held_out
    ]
    assert sum(is_correct) / len(is_correct) > 0.97
