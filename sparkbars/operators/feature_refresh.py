"""Incremental feature computation that can resume at any bar, so a new load does not reprocess the full history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkbars.operators.bars import BAR_KEY, filter_tradable_bars
from sparkbars.operators.indicators import (
    INITIAL_STATE_COLUMN,
    FEATURE_INPUTS,
    FEATURE_LOOKBACK,
    FEATURE_STATE,
    FEATURES,
    with_features,
)
from sparkbars.operators.joins import lookup_side
from sparkbars.operators.series import DAILY, Series

# Number of trailing rows retained per symbol, enough to restart at any of its last 50 bars.
TAIL_BARS = 2 * FEATURE_LOOKBACK

# Columns needed to resume computation after a stored row.
TAIL_COLUMNS = (*BAR_KEY, "bar_no", *FEATURE_INPUTS, "state")


def compute_resumable_features(bars: DataFrame, series: Series = DAILY) -> DataFrame:
    """Compute features for numbered daily bars, with the inputs and running `state` needed to resume after any row."""
    return _to_storage_schema(with_features(bars, series))


def get_restart_dates(new_bars: DataFrame) -> DataFrame:
    """Return, for each symbol in `new_bars`, the earliest date whose features may change."""
    return lookup_side(
        new_bars.groupBy("symbol").agg(F.min("bar_date").alias("restart_date"))
    )


def filter_from_restart(df: DataFrame, restart_dates: DataFrame) -> DataFrame:
    """Keep the rows on or after their symbol's restart date. Symbols without a restart date are dropped."""
    return (
        df.join(restart_dates, "symbol")
        .where("bar_date >= restart_date")
        .drop("restart_date")
    )


def filter_before_restart(df: DataFrame, restart_dates: DataFrame) -> DataFrame:
    """Keep the rows that `filter_from_restart` drops."""
    joined = df.join(restart_dates, "symbol", "left")
    return joined.where("restart_date IS NULL OR bar_date < restart_date").drop(
        "restart_date"
    )


def get_tail_rows(features: DataFrame, num_rows: int = TAIL_BARS) -> DataFrame:
    """Return `TAIL_COLUMNS` for each symbol's last `num_rows` rows, filtering on `bar_no` to avoid a sort."""
    last_bar_nos = lookup_side(
        features.groupBy("symbol").agg(F.max("bar_no").alias("last_no"))
    )
    return (
        features.join(last_bar_nos, "symbol")
        .where(F.col("last_no") - F.col("bar_no") < num_rows)
        .select(*TAIL_COLUMNS)
    )


def find_restarts_beyond_tail(tails: DataFrame, restart_dates: DataFrame) -> DataFrame:
    """Return the restart dates that are too old for the rows from `get_tail_rows` to fill their lookback windows."""
    coverage = (
        tails.join(restart_dates, "symbol")
        .groupBy("symbol", "restart_date")
        .agg(
            F.count_if(F.col("bar_date") < F.col("restart_date")).alias("at_hand"),
            F.min("bar_no").alias("first_no"),
        )
    )
    return coverage.where(
        (F.col("at_hand") < FEATURE_LOOKBACK) & (F.col("first_no") > 1)
    ).select(restart_dates.columns)


def resume_features(
    stored: DataFrame, current_bars: DataFrame, restart_dates: DataFrame
) -> DataFrame:
    """Recompute features from each symbol's restart date onward, resuming from the stored rows before that date.

    The output schema matches `compute_resumable_features`. The last stored bars warm up the rolling windows. The latest
    of them seeds the running state, and the others contribute zero to it.
    """
    lookback_rows = get_tail_rows(
        stored.join(restart_dates, "symbol").where("bar_date < restart_date"),
        FEATURE_LOOKBACK,
    )
    is_latest = F.col("bar_no") == F.max("bar_no").over(DAILY.whole)
    zero_state = F.struct(*(F.lit(0.0).alias(name) for name in FEATURE_STATE))
    initial_state = F.when(is_latest, F.col("state")).otherwise(zero_state)
    warmup_bars = lookback_rows.select(
        *BAR_KEY, "bar_no", *FEATURE_INPUTS, initial_state.alias(INITIAL_STATE_COLUMN)
    )
    new_bars = filter_from_restart(filter_tradable_bars(current_bars), restart_dates)
    bar_no_offset = F.coalesce(F.first("bar_no").over(DAILY.so_far) - 1, F.lit(0))
    combined = warmup_bars.unionByName(
        new_bars.select(*BAR_KEY, *FEATURE_INPUTS), allowMissingColumns=True
    )
    features = with_features(
        combined.withColumn("bar_no", bar_no_offset + DAILY.row_number())
    )
    return _to_storage_schema(features.where(F.isnull(INITIAL_STATE_COLUMN)))


def _to_storage_schema(features: DataFrame) -> DataFrame:
    return features.select(
        *BAR_KEY,
        *FEATURES,
        "bar_no",
        *FEATURE_INPUTS,
        F.struct(*FEATURE_STATE).alias("state"),
    )
