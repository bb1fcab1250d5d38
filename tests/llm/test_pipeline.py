from __future__ import annotations

from random import Random

import pytest

import corpus_pipeline
from sparkbars.llm import language, queries
from tests.llm.samples import edge_case_documents, sha256, with_conflicting_columns

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
}


def write_tables(spark, output_dir, **rows_by_table) -> str:
    for table_name, schema in SCHEMAS.items():
        df = with_conflicting_columns(
            spark.createDataFrame(rows_by_table.get(table_name, []), schema)
        )
        df.write.parquet(f"{output_dir}/{table_name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("empty-corpus"))


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, tmp_path):
    rng = Random(9)
    syllables = "the an er in on re st ou ing".split()
    words = ["".join(rng.choices(syllables, k=3)) for _ in range(12_000)]
    clean_text, duplicate_text, contaminated_text, secret_text = (
        " ".join(words[i : i + 3000]) for i in range(0, len(words), 3000)
    )
    # The password is a dummy test value.
    texts = [
        clean_text,
        duplicate_text,
        duplicate_text + " more",
        "12345",
        None,
        "совсем другой язык",
        contaminated_text,
        f"{secret_text} password: madeup123",
    ]
    rows = [
        (doc_id, text, None if doc_id == 5 else "en", None, len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    corpus_dir = write_tables(
        spark, tmp_path, documents=rows, benchmark=[(1, contaminated_text[:2000])]
    )

    source_df = docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    doc_ids_per_stage = []
    for stage_name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == source_df.dtypes
        stage(spark, docs_df, corpus_dir).write.parquet(f"{corpus_dir}/{stage_name}")
        docs_df = spark.read.parquet(f"{corpus_dir}/{stage_name}")
        doc_ids_per_stage.append(sorted(row.doc_id for row in docs_df.collect()))
    assert doc_ids_per_stage == [
        [0, 1, 2, 6, 7],
        [0, 1, 6, 7],
        [0, 1, 7],
        [0, 1, 7],
        [0, 1, 7],
    ]
    expected = {
        0: sha256(clean_text),
        1: sha256(duplicate_text),
        7: sha256(f"{secret_text} password: [SECRET]"),
    }
    assert dict(docs_df.select("doc_id", "decoded_sha256").collect()) == expected


def test_unlabelled_corpus_is_filtered_by_saved_profiles_or_kept_with_warning(
    spark, tmp_path
):
    texts = ["the other one is there", "совсем другой язык", "12345", None]
    docs_df = spark.createDataFrame(
        [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)],
        SCHEMAS["documents"],
    )

    def get_retained_ids():
        return sorted(
            row.doc_id
            for row in corpus_pipeline.keep_known_languages(
                spark, docs_df, str(tmp_path)
            ).collect()
        )

    with pytest.warns(UserWarning, match="no language has a profile"):
        assert get_retained_ids() == [0, 1]
    profiles = language.fit_profiles(docs_df.where("doc_id = 0").fillna("en", "lang"))
    language.save_profiles(spark, profiles, f"{tmp_path}/language_profiles.parquet")
    assert get_retained_ids() == [0]
    with pytest.raises(ValueError, match="no profile of ru"):
        language.filter_by_language(docs_df, profiles, wanted=["en", "ru"])


def test_redaction_adds_no_columns(spark):
    docs_df = spark.createDataFrame([(1, "plain")], "doc_id long, text string")
    assert corpus_pipeline.redact_secrets(spark, docs_df, "unused").collect() == [
        (1, "plain")
    ]


def test_pipeline_handles_edge_case_documents(spark, tmp_path):
    rows = [
        (doc_id, text, f"lang {doc_id}", None, None)
        for doc_id, text in edge_case_documents()
    ]
    corpus_dir = write_tables(spark, tmp_path, documents=rows, benchmark=[(None, None)])
    result = corpus_pipeline.run(spark, corpus_dir).collect()
    doc_ids = [row.doc_id for row in result]
    assert not {1, 2, 3} & set(doc_ids) and (
        doc_ids.count(9),
        doc_ids.count(10),
        doc_ids.count(None),
    ) == (1, 2, 1)
    assert {row.decoded_sha256 for row in result} <= {
        sha256(text) for _, text in edge_case_documents() if text
    }


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicate_groups,
        queries.page_main_texts,
        queries.token_round_trips,
        queries.document_languages,
        queries.quality_grades,
        queries.archived_captures,
        queries.secret_findings,
        queries.benchmark_contamination,
        queries.repeated_passages,
        queries.exact_copies,
        queries.best_matching_documents,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_return_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []
