from __future__ import annotations

import os
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sparkbars.llm import quality, queries
from sparkbars.llm.corpus import load_table
from tests.llm.samples import make_documents_df, edge_case_documents, read_table_rows

RATINGS_SCHEMA = "doc_id long, grade int"


def test_filters_low_quality_and_toxic_held_out_documents(spark, tmp_path):
    source_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    (tmp_path / "documents.parquet").symlink_to(
        os.path.join(source_dir, "documents.parquet")
    )
    load_table(spark, source_dir, "labels").where("doc_id % 4 > 0").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    keep_by_doc_id = dict(
        queries.quality_grades(spark, str(tmp_path)).select("doc_id", "keep").collect()
    )
    held_out = [
        row
        for row in read_table_rows(source_dir, "labels", "doc_id", "quality", "toxic")
        if row[0] % 4 == 0
    ]
    assert (
        np.mean(
            [
                keep_by_doc_id[doc_id]
                for doc_id, is_high_quality, is_toxic in held_out
                if is_high_quality and not is_toxic
            ]
        )
        > 0.98
    )
    assert (
        np.mean(
            [
                keep_by_doc_id[doc_id]
                for doc_id, is_high_quality, _ in held_out
                if not is_high_quality
            ]
        )
        < 0.1
    )
    assert (
        np.mean(
            [keep_by_doc_id[doc_id] for doc_id, _, is_toxic in held_out if is_toxic]
        )
        < 0.2
    )


def test_fit_recovers_known_cumulative_link_model(spark):
    rng = Random(8)
    effects = {"dull": -2.0, "plain": 0.0, "fine": 1.5}
    thresholds = np.array([-1.5, 0.0, 2.0])
    texts = rng.choices(list(effects), k=9000)
    cumulative_probs = {
        text: 1 / (1 + np.exp(effect - thresholds)) for text, effect in effects.items()
    }
    grade_probs = {
        text: np.diff(values, prepend=0, append=1)
        for text, values in cumulative_probs.items()
    }
    ratings = [
        (doc_id, rng.choices([1, 2, 3, 5], grade_probs[text])[0])
        for doc_id, text in enumerate(texts)
    ]
    model = quality.fit_ordinal_model(
        make_documents_df(spark, enumerate(texts)),
        spark.createDataFrame(ratings, RATINGS_SCHEMA),
    )
    assert np.diff(model.thresholds) == pytest.approx(np.diff(thresholds), abs=0.1)
    for text, prediction in (
        make_documents_df(spark, enumerate(effects))
        .select("text", model.assess("text", 3))
        .collect()
    ):
        assert prediction.expected_grade == pytest.approx(
            grade_probs[text] @ [1, 2, 3, 5], abs=0.08
        )
        assert prediction.tail_probability == pytest.approx(
            grade_probs[text][2:].sum(), abs=0.03
        )


def test_fit_matches_dense_proximal_gradient_descent(spark):
    rng, l1, l2 = np.random.default_rng(1), 0.5, 1.0
    word_mask = rng.random((150, 12)) < 0.4
    texts = [" ".join(f"w{word}" for word in np.flatnonzero(row)) for row in word_mask]
    grades = np.digitize(
        word_mask @ rng.normal(0, 1.5, 12) + rng.logistic(size=150), [-1, 1]
    )
    ratings_df = spark.createDataFrame(enumerate(grades.tolist()), RATINGS_SCHEMA)
    docs_df = make_documents_df(spark, enumerate(texts))
    model = quality.fit_ordinal_model(
        docs_df, ratings_df, l1_penalty=l1, l2_penalty=l2, tolerance=1e-4
    )

    features = quality._hashed_features(pa.array(texts)).to_pylist()
    buckets = sorted(set().union(*features))
    design_matrix = np.array(
        [[bucket in row for bucket in buckets] for row in features], float
    )
    weights, thresholds = np.zeros(len(buckets)), np.array([-np.inf, -1, 1, np.inf])
    for _ in range(30_000):
        lower_cdf, upper_cdf = (
            1 / (1 + np.exp(design_matrix @ weights - thresholds[grades + offset]))
            for offset in (0, 1)
        )
        lower_grad, upper_grad = (
            cdf * (1 - cdf) / (upper_cdf - lower_cdf) for cdf in (lower_cdf, upper_cdf)
        )
        weights -= 0.002 * (design_matrix.T @ (upper_grad - lower_grad) + l2 * weights)
        weights = np.sign(weights) * np.maximum(np.abs(weights) - 0.002 * l1, 0)
        thresholds[1:-1] -= 0.002 * (
            np.bincount(grades, lower_grad)[1:] - np.bincount(grades, upper_grad)[:-1]
        )
    assert model.buckets.tolist() == np.compress(weights != 0, buckets).tolist()
    assert [*model.weights, *model.thresholds] == pytest.approx(
        [*weights[weights != 0], *thresholds[1:-1]], abs=1e-3
    )


def test_fit_learns_enough_weights_for_large_vocabulary(spark):
    rng = Random(2)
    texts = [
        " ".join(f"w{2 * rng.randrange(500, 3500) + i % 2}" for _ in range(5))
        for i in range(12_000)
    ]
    docs_df = make_documents_df(spark, enumerate(texts))
    grade = F.col("doc_id") % 2
    model = quality.fit_ordinal_model(
        docs_df, docs_df.where("doc_id < 10000").select("doc_id", grade.alias("grade"))
    )
    held_out_correct = (
        docs_df.where("doc_id >= 10000")
        .select(model.assess("text", 1)["likeliest_grade"] == grade)
        .collect()
    )
    assert len(model.weights) > 3000 and np.mean(held_out_correct) > 0.95


def test_fit_handles_edge_cases_regardless_of_partitioning(spark):
    docs_df = make_documents_df(spark, edge_case_documents())
    ratings = [
        (1, 0),
        (2, 0),
        (6, 2),
        (7, 2),
        (7, 1),
        (9, 2),
        (10, 2),
        (4, None),
        (None, 0),
        (99, 7),
    ]
    ratings = spark.createDataFrame(ratings, RATINGS_SCHEMA)
    model = quality.fit_ordinal_model(docs_df, ratings)
    assert (
        model.grades.tolist() == [0, 1, 2] and model.thresholds[0] < model.thresholds[1]
    )
    assert (
        quality.fit_ordinal_model(docs_df.repartition(5), ratings).weights.tolist()
        == model.weights.tolist()
    )
    rows = docs_df.select("doc_id", model.assess("text", 2)).collect()
    assert len(rows) == len(edge_case_documents()) and dict(rows)[1] == dict(rows)[2]
    assert all(
        0 <= prediction.expected_grade <= 2 and 0 <= prediction.tail_probability <= 1
        for _, prediction in rows
    )


@pytest.mark.parametrize(
    ("ratings", "expected"), [([], (None, None, None)), ([(1, 4)], (4.0, 4.0, 1.0))]
)
def test_fit_handles_fewer_than_two_grades(spark, ratings, expected):
    docs_df = make_documents_df(spark, [(1, "some text")])
    model = quality.fit_ordinal_model(
        docs_df, spark.createDataFrame(ratings, RATINGS_SCHEMA)
    )
    assert docs_df.select(model.assess("text", 2)).first()[0] == expected


def test_training_sample_respects_row_and_feature_limits(spark):
    docs_df = make_documents_df(spark, [(doc_id, None) for doc_id in range(50)])
    ratings_df = docs_df.select("doc_id", F.col("doc_id").alias("grade"))
    assert (
        len(quality.fit_ordinal_model(docs_df, ratings_df, sample_rows=7).grades) == 7
    )
    assert (
        len(quality.fit_ordinal_model(docs_df, ratings_df, sample_features=3).grades)
        == 3
    )
