"""Queries for next-bar direction prediction: training data, model training and evaluation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbars.jobs.training import (
    forecast_next_moves,
    retrain_periodically,
    store_training_rows,
)
from sparkbars.ml import dataset, evaluation
from sparkbars.ml.bundle import ModelBundle
from sparkbars.ml.models import Boosting, Forest, Learner, Logistic
from sparkbars.ml.regimes import find_regimes
from sparkbars.ml.training import (
    TrainingSet,
    cross_validate,
    ensemble_predictions,
    fit_models,
)
from sparkbars.operators.bars import BAR_KEY
from sparkbars.operators.indicators import FEATURES
from sparkbars.plans.inputs import load_series
from sparkbars.sources.scratch import new_scratch_folder
from sparkbars.sources.stored_table import overwrite_table
from sparkbars.sources.tables import load_table, empty_dataframe

_BAR_KEY_SCHEMA = "symbol string, bar_date date"
_FORECAST_SCHEMA = "p_up double, prediction int"


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the training dataset: all 17 features and a label for whether the next close is higher."""
    return overwrite_table(
        dataset.build_training_rows(load_series(spark, data_dir)),
        new_scratch_folder(spark, "training_rows"),
    )


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, date range and class balance of the training dataset."""
    return dataset.profile_dataset(
        dataset.build_training_rows(load_series(spark, data_dir))
    )


def profiled_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training dataset, collecting its row count, date range and class balance in the same pass."""
    return store_training_rows(
        load_series(spark, data_dir), new_scratch_folder(spark, "training_rows")
    )


def anova_feature_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by ANOVA F statistic against the target and mark the top 15 as selected."""
    return dataset.rank_features(
        dataset.build_training_rows(load_series(spark, data_dir))
    )


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 80/20 train/test split for both orderings and return summary statistics for each split."""
    dataset_df = training_table(spark, data_dir)
    output_dir = new_scratch_folder(spark, "splits")
    split_dfs = (
        dataset.with_train_test_split(
            dataset_df, dataset.find_cutoff_date(dataset_df, order)
        ).withColumn("ordering", F.lit(name))
        for name, order in dataset.ORDERINGS.items()
    )
    return dataset.describe_split(
        overwrite_table(reduce(DataFrame.unionByName, split_dfs), output_dir),
        ["ordering"],
    )


def time_series_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training row's position and cross-validation fold for both orderings."""
    keys_df = training_table(spark, data_dir).select(*BAR_KEY)
    fold_dfs = []
    for name, order in dataset.ORDERINGS.items():
        train_df = (
            dataset.with_train_test_split(
                keys_df, dataset.find_cutoff_date(keys_df, order)
            )
            .where("side = 'train'")
            .drop("side")
        )
        fold_dfs.append(
            dataset.with_folds(train_df, order).select(
                F.lit(name).alias("ordering"), "*"
            )
        )
    return reduce(DataFrame.unionByName, fold_dfs)


def scaled_weighted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize all rows using training set statistics and add balanced class weights to the training rows."""
    return dataset.standardize_and_weight(_load_split_rows(spark, data_dir)).select(
        *BAR_KEY, "side", "target", "weight", *FEATURES
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's distribution in the training and test sets, to detect feature drift."""
    return dataset.feature_distributions(_load_split_rows(spark, data_dir))


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the class-balanced logistic regression model, and score every row."""
    return _fit_and_score(spark, data_dir, Logistic())


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the class-balanced random forest, and score every row."""
    return _fit_and_score(spark, data_dir, Forest())


def fit_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the gradient-boosted trees, and score every row."""
    return _fit_and_score(spark, data_dir, Boosting())


def cross_validate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accuracy of the three classifiers under five-fold expanding-window cross-validation."""
    return cross_validate(TrainingSet.prepare(training_table(spark, data_dir)))


def ensemble_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three classifiers' test set predictions and their ensemble mean."""
    training_set = TrainingSet.prepare(training_table(spark, data_dir))
    models = fit_models(training_set)
    if not models:
        probability_schema = ", ".join(
            f"p_{name} double" for name in evaluation.MODEL_NAMES
        )
        return empty_dataframe(
            spark,
            f"{_BAR_KEY_SCHEMA}, target int, {probability_schema}, {_FORECAST_SCHEMA}",
        )
    return ensemble_predictions(models, training_set.test).drop(*FEATURES, "side")


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the logistic model as a bundle, reload it, and predict each symbol's next-bar direction."""
    training_set = TrainingSet.prepare(training_table(spark, data_dir))
    output_dir = new_scratch_folder(spark, "scoring")
    models = fit_models(training_set, [Logistic()])
    if not models:
        return empty_dataframe(
            spark, f"{_BAR_KEY_SCHEMA}, model_type string, {_FORECAST_SCHEMA}"
        )
    ModelBundle.tested_on(models[0], training_set.test).save(
        spark, f"{output_dir}/model"
    )
    return forecast_next_moves(
        load_series(spark, data_dir), f"{output_dir}/model", output_dir
    )


def walk_forward_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a logistic model per quarter, using only labels known before it, and return its predictions."""
    return retrain_periodically(
        load_series(spark, data_dir), new_scratch_folder(spark, "retraining")
    )


def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each bar with one of four market regimes and write the per-regime means."""
    regimes = find_regimes(training_table(spark, data_dir))
    overwrite_table(regimes.means, new_scratch_folder(spark, "regime_means"))
    return regimes.labels


def model_accuracy_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accuracy and exact AUC of each model's stored predictions, and flag the best model."""
    return evaluation.with_best(
        evaluation.accuracy_and_auc(_load_settled_scores(spark, data_dir))
    ).drop("up_rows")


def approx_monthly_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the AUC per model and month."""
    scores_df = _load_settled_scores(spark, data_dir).withColumn(
        "month_start", F.trunc("bar_date", "month")
    )
    return evaluation.accuracy_and_auc(scores_df, ("model_name", "month_start")).drop(
        "accuracy"
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return precision, recall, F1 and support for each model's stored predictions, per class and averaged."""
    return evaluation.direction_report(_load_settled_scores(spark, data_dir))


def _load_split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    dataset_df = training_table(spark, data_dir)
    return dataset.with_train_test_split(
        dataset_df, dataset.find_cutoff_date(dataset_df)
    )


def _fit_and_score(spark: SparkSession, data_dir: str, learner: Learner) -> DataFrame:
    training_set = TrainingSet.prepare(training_table(spark, data_dir))
    models = fit_models(training_set, [learner])
    if not models:
        return empty_dataframe(
            spark, f"{_BAR_KEY_SCHEMA}, side string, target int, {_FORECAST_SCHEMA}"
        )
    ModelBundle(models[0]).save(spark, new_scratch_folder(spark, "model"))
    return (
        models[0]
        .predict(training_set.rows)
        .select(*BAR_KEY, "side", "target", "p_up", "prediction")
    )


def _load_settled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.settle_scores(
        load_table(spark, data_dir, "model_scores"), load_series(spark, data_dir)
    )
