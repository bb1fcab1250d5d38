"""Technical indicator queries over bars and ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbars.functions.clock import utc_midnight
from sparkbars.jobs.merges import FeatureStore
from sparkbars.operators import indicators, ticks
from sparkbars.operators.bars import BAR_KEY
from sparkbars.operators.feature_refresh import get_restart_dates
from sparkbars.operators.series import DAILY
from sparkbars.plans.inputs import load_series
from sparkbars.sources.scratch import new_scratch_folder
from sparkbars.sources.stored_table import overwrite_table
from sparkbars.sources.tables import load_table

_DAYS_IN_NEW_LOAD = 7


def bar_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's price change, gain and loss, and its 1-bar and 5-bar returns."""
    specs = (indicators.price_changes(), indicators.returns(1), indicators.returns(5))
    bars = _load_daily_indicators(spark, data_dir, *specs)
    return bars.select(
        *BAR_KEY, "bar_no", "delta", "gain", "loss", "return_1d", "return_5d"
    )


def basic_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar RSI using simple averages, and the 20-bar and 50-bar SMAs."""
    specs = (indicators.simple_rsi(), indicators.sma(20), indicators.sma(50))
    return _load_daily_indicators(spark, data_dir, *specs).select(
        *BAR_KEY, "close", "rsi", "sma_20", "sma_50"
    )


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-bar Bollinger bands and their width relative to the close."""
    bars = _load_daily_indicators(spark, data_dir, indicators.bollinger())
    return bars.select(*BAR_KEY, "bb_middle", "bb_upper", "bb_lower", "bb_width")


def rolling_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the typical price and its 20-bar volume-weighted average (VWAP)."""
    return _load_daily_indicators(spark, data_dir, indicators.vwap()).select(
        *BAR_KEY, "typical_price", "vwap"
    )


def volume_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute on-balance volume and the ratio of volume to its 20-bar average."""
    specs = (indicators.on_balance_volume(), indicators.volume_ratio())
    return _load_daily_indicators(spark, data_dir, *specs).select(
        *BAR_KEY, "obv", "vol_ratio"
    )


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the annualized volatility of the last 20 returns."""
    return _load_daily_indicators(spark, data_dir, indicators.volatility()).select(
        *BAR_KEY, "volatility_20d"
    )


def ema_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12-bar and 26-bar EMAs, the MACD and its signal line."""
    bars_with_emas = _load_daily_indicators(
        spark, data_dir, indicators.ema(12), indicators.ema(26)
    )
    bars = indicators.add_indicators(bars_with_emas, DAILY, indicators.macd())
    return bars.select(*BAR_KEY, "ema_12", "ema_26", "macd", "macd_signal")


def wilder_rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar RSI with Wilder's smoothing."""
    return _load_daily_indicators(spark, data_dir, indicators.wilder_rsi()).select(
        *BAR_KEY, "rsi"
    )


def average_true_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the true range and its smoothed 14-bar average (ATR)."""
    return _load_daily_indicators(
        spark, data_dir, indicators.average_true_range()
    ).select(*BAR_KEY, "true_range", "atr")


def adx_trend_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar directional indicators and ADX, and flag bars with an ADX above 25."""
    trend_strength = indicators.with_trend_strength(load_series(spark, data_dir))
    return trend_strength.select(*BAR_KEY, "plus_di", "minus_di", "adx", "strong_trend")


def ml_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the table of all 17 model features, including warm-up bars."""
    features = indicators.with_features(load_series(spark, data_dir)).select(
        *BAR_KEY, *indicators.FEATURES
    )
    return overwrite_table(features, new_scratch_folder(spark, "features"))


def incremental_feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the last week's downloads into a stored feature table and return the new or restated rows."""
    raw_bars = load_table(spark, data_dir, "daily_bars")
    last_date = F.lit(raw_bars.agg(F.max("bar_date")).first()[0]).cast("date")
    is_new = F.col("fetched_at") >= utc_midnight(
        F.date_sub(last_date, _DAYS_IN_NEW_LOAD)
    )

    store = FeatureStore(spark, new_scratch_folder(spark, "feature_store"))
    restart_dates = get_restart_dates(raw_bars.where(is_new))
    store.apply(raw_bars.where(~is_new))
    stale_features = store.read_from(restart_dates)
    store.apply(raw_bars.where(is_new))

    restated_keys = stale_features.select(*BAR_KEY, F.lit("restated").alias("outcome"))
    refreshed_features = (
        store.read_from(restart_dates)
        .join(restated_keys, list(BAR_KEY), "left")
        .fillna("new", "outcome")
    )
    return refreshed_features.select(*BAR_KEY, "outcome", *indicators.FEATURES)


def tick_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute EMAs, RSI, on-balance volume and drawdown for every tick."""
    return ticks.running_indicators(load_table(spark, data_dir, "ticks"))


def approx_tick_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and tail quantiles of each symbol's tick-to-tick returns, for intraday value at risk."""
    return ticks.return_quantiles(load_table(spark, data_dir, "ticks"))


def _load_daily_indicators(
    spark: SparkSession, data_dir: str, *wanted: indicators.Indicator
) -> DataFrame:
    return indicators.add_indicators(load_series(spark, data_dir), DAILY, *wanted)
