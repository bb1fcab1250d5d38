"""Training data preparation: labelling, feature selection, time-based split, validation folds, scaling and weights."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from sparkbars.operators.bars import BAR_KEY
from sparkbars.operators.indicators import FEATURES, with_features
from sparkbars.operators.quantiles import percentile_name, quantile_profile
from sparkbars.operators.series import DAILY, PER_FILE, Series
from sparkbars.operators.slicing import (
    MIN_SLICE_ROWS,
    running_sum,
    with_preceding_aggregates,
)
from sparkbars.session import with_isolated_session

NUM_SELECTED_FEATURES = 15
TRAIN_FRACTION = Fraction(4, 5)
NUM_FOLDS = 5
DRIFT_PERCENTILES = (1, 25, 50, 75, 99)

# Two sort orders for multi-symbol data. The models use the chronological one, because only it prevents later dates
# from leaking into a fold's training rows and keeps the training fraction close to `TRAIN_FRACTION`.
CHRONOLOGICAL_ORDER = ("bar_date", "symbol")
ORDERINGS = {"stacked": ("symbol", "bar_date"), "chronological": CHRONOLOGICAL_ORDER}


class ScalingParams(NamedTuple):
    """The mean and standard deviation used to standardize a feature."""

    mean: float
    deviation: float


def with_target(
    bars: DataFrame, series: Series = DAILY, last_bar_target: int | None = 0
) -> DataFrame:
    """Add `target`: 1 if the next close is strictly higher, else 0. Each series' last bar gets `last_bar_target`."""
    is_up = F.lead("close").over(series.window) > F.col("close")
    return bars.withColumn(
        "target", F.coalesce(is_up.cast("int"), F.lit(last_bar_target))
    )


def build_training_rows(
    bars: DataFrame, series: Series = DAILY, last_bar_target: int | None = 0
) -> DataFrame:
    """Return the bars that have all `FEATURES` and a target. Targets are computed before any bar is dropped."""
    key_columns = dict.fromkeys((*BAR_KEY, *series.keys, *series.order))
    df = with_features(with_target(bars, series, last_bar_target), series).select(
        *key_columns, *FEATURES, "target"
    )
    return df.dropna()


def build_dated_training_rows(bars: DataFrame) -> DataFrame:
    """Build daily training rows with `settled_date`, the date the target became known (null for a series' last bar)."""
    labelled = with_target(bars).withColumn(
        "settled_date", F.lead("bar_date").over(DAILY.window)
    )
    return (
        with_features(labelled)
        .select(*BAR_KEY, *FEATURES, "target", "settled_date")
        .dropna(subset=list(FEATURES))
    )


def profile_dataset(df: DataFrame) -> DataFrame:
    """Return a single row with the size, date range and class balance of the training data."""
    per_symbol = df.groupBy("symbol").agg(
        F.count("*").alias("samples"),
        F.count_if(F.col("target") == 1).alias("up_rows"),
        F.min("bar_date").alias("first_date"),
        F.max("bar_date").alias("last_date"),
    )
    sample_count, up_count = (
        F.coalesce(F.sum(name), F.lit(0)) for name in ("samples", "up_rows")
    )
    return per_symbol.agg(
        *_profile_columns(
            sample_count,
            F.count("*"),
            F.min("first_date"),
            F.max("last_date"),
            up_count,
        )
    )


def observe_profile(df: DataFrame) -> tuple[DataFrame, Callable[[], DataFrame]]:
    """Return `df` with the `profile_dataset` metrics observed, and a function that returns them after the first write.

    Observations do not support distinct aggregates, so each symbol is counted on its first row. Daily training rows
    are already partitioned by symbol, so flagging that row requires no shuffle.
    """
    observation = Observation()
    counts = F.count("*"), F.count_if("_opens_symbol")
    metrics = _profile_columns(
        *counts, F.min("bar_date"), F.max("bar_date"), F.count_if(F.col("target") == 1)
    )
    flagged_df = df.withColumn("_opens_symbol", DAILY.row_number() == 1)

    def get_profile() -> DataFrame:
        # Spark may short-circuit a plan that turns out to be empty, in which case no metrics are reported.
        empty_profile = flagged_df.limit(0).agg(*metrics)
        observed = {
            name: F.lit(value).cast(empty_profile.schema[name].dataType)
            for name, value in observation.get.items()
        }
        return empty_profile.withColumns(observed)

    # In Spark 4.1, using an observation makes the session unserializable, which breaks fitted forest models.
    return (
        with_isolated_session(flagged_df)
        .observe(observation, *metrics)
        .drop("_opens_symbol"),
        get_profile,
    )


def _profile_columns(
    sample_count: Column,
    symbol_count: Column,
    first_date: Column,
    last_date: Column,
    up_count: Column,
) -> list[Column]:
    return [
        sample_count.alias("samples"),
        symbol_count.alias("symbols"),
        F.lit(len(FEATURES)).alias("feature_count"),
        first_date.alias("first_date"),
        last_date.alias("last_date"),
        (sample_count - up_count).alias("down_rows"),
        up_count.alias("up_rows"),
        F.try_divide(sample_count - up_count, sample_count).alias("down_share"),
        F.try_divide(up_count, sample_count).alias("up_share"),
    ]


def rank_features(
    df: DataFrame,
    top_k: int = NUM_SELECTED_FEATURES,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Rank features by one-way ANOVA F statistic against the target, and flag the best `top_k` as `selected`.

    The score is null for a feature that is constant within both classes, or when a class is missing.
    """
    moments = (
        F.struct(
            F.lit(name).alias("feature"),
            F.avg(name).alias("mean"),
            F.var_pop(name).alias("variance"),
        )
        for name in features
    )
    per_class = df.groupBy("target").agg(
        F.count("*").cast("double").alias("size"), F.array(*moments).alias("all")
    )
    class_stats = per_class.select("size", F.inline("all"))
    total_count = F.sum("size")
    mean_diff = F.max("mean") - F.min("mean")
    ss_between = F.max("size") * F.min("size") / total_count * mean_diff * mean_diff
    ss_within = F.sum(F.col("size") * F.col("variance"))
    f_score = F.when(
        (F.count("*") == 2) & (total_count > 2),
        F.try_divide(ss_between * (total_count - 2), ss_within),
    )
    feature_names = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(features))).alias("feature")
    )
    scores = feature_names.join(
        class_stats.groupBy("feature").agg(f_score.alias("f_score")), "feature", "left"
    )
    rank = F.row_number().over(Window.orderBy(F.desc_nulls_last("f_score"), "feature"))
    return scores.withColumn("feature_rank", rank).withColumn(
        "selected", F.col("feature_rank") <= top_k
    )


def selected_features(ranking: DataFrame) -> tuple[str, ...]:
    """Return the feature names selected by `rank_features`, best first."""
    return tuple(
        row.feature
        for row in ranking.where("selected").orderBy("feature_rank").collect()
    )


def find_cutoff_date(
    df: DataFrame,
    order_by: Sequence[str] = CHRONOLOGICAL_ORDER,
    fraction: Fraction = TRAIN_FRACTION,
) -> date | None:
    """Return the date of the row at `fraction` of the way through the `order_by` order, or None if `df` is empty.

    Avoids a global sort by narrowing down the position with row counts per value of each ordering column in turn.
    """
    leading_columns = order_by[: order_by.index("bar_date")]
    position = int(df.count() * fraction) if leading_columns else None
    for name in leading_columns:
        counts = _with_global_offset(df.groupBy(name).count(), [name], F.col("count"))
        if cutoff_group := counts.where(
            (position - F.col("row_no")).between(0, F.col("count") - 1)
        ).first():
            position, df = position - cutoff_group["row_no"], df.where(
                F.col(name) == cutoff_group[name]
            )
    daily_counts = dict(sorted(df.groupBy("bar_date").count().collect()))
    position = (
        position if leading_columns else int(sum(daily_counts.values()) * fraction)
    )
    return next(
        (
            day
            for day, running_total in zip(
                daily_counts, accumulate(daily_counts.values())
            )
            if running_total > position
        ),
        None,
    )


def with_train_test_split(df: DataFrame, cutoff: date | None) -> DataFrame:
    """Add `side`: 'train' up to and including `cutoff`, 'test' after it."""
    return df.withColumn(
        "side", F.when(F.col("bar_date") <= F.lit(cutoff), "train").otherwise("test")
    )


def describe_split(df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Summarize the `side` split per group: the cutoff date, train and test row counts, and the first test date."""
    is_train = F.col("side") == "train"
    return df.groupBy(*group_by).agg(
        F.max(F.when(is_train, F.col("bar_date"))).alias("cutoff_date"),
        F.count_if(is_train).alias("train_rows"),
        F.count_if(~is_train).alias("test_rows"),
        F.min(F.when(~is_train, F.col("bar_date"))).alias("first_test_date"),
    )


def chronological_order(df: DataFrame) -> tuple[str, ...]:
    """Return `CHRONOLOGICAL_ORDER` plus tie-breaker columns for rows read from files, where dates can repeat."""
    return (
        *CHRONOLOGICAL_ORDER,
        *(name for name in (*PER_FILE.keys, *PER_FILE.order) if name in df.columns),
    )


def fold_ranges(row_count: int, num_folds: int = NUM_FOLDS) -> list[range]:
    """Return the test row range of each expanding-window fold. Each fold trains on all preceding rows."""
    fold_size = row_count // (num_folds + 1)
    return [
        range(
            row_count - remaining * fold_size, row_count - (remaining - 1) * fold_size
        )
        for remaining in range(num_folds, 0, -1)
    ]


def with_folds(
    df: DataFrame,
    order_by: Sequence[str],
    num_folds: int = NUM_FOLDS,
    min_slice_rows: int = MIN_SLICE_ROWS,
) -> DataFrame:
    """Add the 0-based `row_no` in `order_by` order, the row's `test_fold`, and that fold's `fold_train_rows`."""
    first_fold = fold_ranges(df.count(), num_folds)[0]
    row_no = F.col("row_no")
    fold = F.when(
        row_no >= first_fold.start,
        F.floor(F.try_divide(row_no - first_fold.start, F.lit(len(first_fold)))),
    )
    return _with_global_offset(df, order_by, F.lit(1), min_slice_rows).withColumns(
        {
            "test_fold": fold.cast("int"),
            "fold_train_rows": fold * len(first_fold) + first_fold.start,
        }
    )


def compute_training_stats(
    df: DataFrame, features: Sequence[str]
) -> tuple[tuple[int, int], dict[str, ScalingParams]]:
    """Compute the class counts (target 0, target 1) and the `compute_scaling_params` result in a single pass."""
    class_counts = (F.count_if(F.col("target") == target) for target in (0, 1))
    down_count, up_count, *moments = df.agg(
        *class_counts, *_moment_aggregates(features)
    ).first()
    return (down_count, up_count), dict(
        zip(features, map(ScalingParams._make, moments))
    )


def compute_scaling_params(
    df: DataFrame, features: Sequence[str]
) -> dict[str, ScalingParams]:
    """Compute each feature's mean and population standard deviation. A constant feature gets a deviation of 1."""
    return dict(
        zip(
            features,
            map(ScalingParams._make, df.agg(*_moment_aggregates(features)).first()),
        )
    )


def scaling_sql(scaling_params: Mapping[str, ScalingParams]) -> dict[str, str]:
    """Return the SQL expression that standardizes each feature. SQL strings can be saved as a model stage."""
    return {
        name: f"(`{name}` - ({mean!r}D)) / {stddev!r}D"
        for name, (mean, stddev) in scaling_params.items()
    }


def standardize(
    df: DataFrame, scaling_params: Mapping[str, ScalingParams]
) -> DataFrame:
    """Replace each feature in `scaling_params` with its standardized value."""
    return df.withColumns(
        {name: F.expr(sql) for name, sql in scaling_sql(scaling_params).items()}
    )


def has_both_classes(df: DataFrame) -> bool:
    """Return whether `df` contains both target classes, as required to train or evaluate a classifier."""
    return all(compute_training_stats(df, ())[0])


def balanced_class_weight(class_counts: tuple[int, int]) -> Column:
    """Return a sample weight that gives both classes the same total weight and sums to the row count."""
    down_count, up_count = class_counts
    return F.try_divide(
        F.lit((down_count + up_count) / 2),
        F.when(F.col("target") == 1, up_count).otherwise(down_count),
    )


def standardize_and_weight(
    df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Standardize both splits using training set statistics, and add a class-balanced `weight` to the training rows."""
    is_train = F.col("side") == "train"
    class_counts, scaling_params = compute_training_stats(df.where(is_train), features)
    return standardize(df, scaling_params).withColumn(
        "weight", F.when(is_train, balanced_class_weight(class_counts))
    )


def feature_distributions(
    df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return the exact count, min and max, and approximate `DRIFT_PERCENTILES`, per split and feature."""
    grouped = df.unpivot("side", list(features), "feature", "value").groupBy(
        "side", "feature"
    )
    exact_aggs = (
        F.count("*").alias("samples"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    return quantile_profile(
        grouped, F.col("value"), DRIFT_PERCENTILES, *exact_aggs
    ).select(
        "side",
        "feature",
        "samples",
        "min_value",
        *map(percentile_name, DRIFT_PERCENTILES),
        "max_value",
    )


def _moment_aggregates(features: Sequence[str]) -> list[Column]:
    def mean_and_stddev(name: str) -> Column:
        stddev = F.nullif(F.stddev_pop(name), F.lit(0.0))
        return F.struct(
            F.coalesce(F.avg(name), F.lit(0.0)), F.coalesce(stddev, F.lit(1.0))
        )

    return list(map(mean_and_stddev, features))


def _with_global_offset(
    df: DataFrame,
    order_by: Sequence[str],
    size: Column,
    min_slice_rows: int = MIN_SLICE_ROWS,
) -> DataFrame:
    """Add `row_no`, the cumulative sum of `size` over all preceding rows in the whole table."""
    single_series_df = df.withColumn("_table", F.lit(0))
    series = Series(("_table",), tuple(order_by))
    offsets_df = with_preceding_aggregates(
        single_series_df, series, {"row_no": running_sum(size)}, min_slice_rows
    )
    return offsets_df.fillna(0, "row_no").drop("_table")
