"""Tests for direction models, using the exact optimum where one exists and holdout performance otherwise."""

from __future__ import annotations

import dataclasses

import numpy as np
import pandas as pd
import pytest
from sparkbars.ml.regimes import find_regimes
from sparkbars.operators.bars import BAR_KEY
from sparkbars.operators.indicators import FEATURES
from sparkbars.plans.sql import load_query_sql
from sparkbars.plans.streams import stream_direction_scores
from tests.builders import day, table
from tests.comparing import collect_column, run_sql

KEY_COLUMNS = list(BAR_KEY)


def fit_reference_logistic(train, features, standardize=True):
    """Fit an L2-regularized, class-balanced logistic regression by Newton's method and return a probability predictor."""
    mean = train[features].mean()
    scale = train[features].std(ddof=0) if standardize else 1

    def build_design_matrix(pdf):
        return np.column_stack([(pdf[features] - mean) / scale, np.ones(len(pdf))])

    x = build_design_matrix(train)
    y = train["target"].to_numpy()
    weights = len(y) / (2 * np.bincount(y)[y])
    penalty, beta = np.diag([1.0] * len(features) + [0.0]), np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ beta))
        beta -= np.linalg.solve(
            x.T * (weights * p * (1 - p)) @ x + penalty,
            x.T @ (weights * (p - y)) + penalty @ beta,
        )
    return lambda pdf: 1 / (1 + np.exp(-build_design_matrix(pdf) @ beta))


def to_sorted_pandas(arrow_table):
    return arrow_table.to_pandas().sort_values(KEY_COLUMNS, ignore_index=True)


@dataclasses.dataclass
class ReferenceModel:
    rows: pd.DataFrame
    features: list[str]
    cutoff: object

    def assert_scored(self, result, input_pdf):
        actual = to_sorted_pandas(result.toArrow())
        expected_probs = fit_reference_logistic(
            self.rows[self.rows["bar_date"] <= self.cutoff], self.features
        )(input_pdf)
        assert (
            actual[KEY_COLUMNS].values.tolist()
            == input_pdf[KEY_COLUMNS].values.tolist()
        )
        np.testing.assert_allclose(actual["p_up"], expected_probs, atol=1e-7)
        assert list(actual["prediction"]) == list(actual["p_up"] > 0.5)


@pytest.fixture(scope="module")
def optimum(odd_dir):
    pdf = to_sorted_pandas(run_sql(load_query_sql("training_table"), odd_dir))
    features = list(
        run_sql(load_query_sql("anova_feature_ranking"), odd_dir)
        .to_pandas()
        .query("selected")["feature"]
    )
    return ReferenceModel(pdf, features, sorted(pdf["bar_date"])[len(pdf) * 4 // 5])


def test_four_distinct_points_produce_four_regimes(spark):
    points = [(50.0, 0.1, 0.2)] * 60 + [
        (50.0, volatility, 0.2) for volatility in (0.2, 0.3, 9.0)
    ]
    schema = "symbol string, bar_date date, rsi double, volatility_20d double, bb_width double"
    regimes = find_regimes(
        table(spark, [("S", day(i), *point) for i, point in enumerate(points)], schema)
    )
    assert collect_column(regimes.means, "bars", "regime") == [60, 1, 1, 1]
