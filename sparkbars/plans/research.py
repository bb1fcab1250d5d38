"""Market-wide research queries: strategy variants, portfolio backtests and correlation analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkbars.ml.evaluation import current_scores
from sparkbars.operators import correlation, portfolio, research
from sparkbars.operators.backtests import multifactor_backtest
from sparkbars.plans.inputs import load_series
from sparkbars.sources.tables import load_table


def parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return multi-factor backtest totals for 24 combinations of threshold, SMA, stop-loss and take-profit settings."""
    return research.sweep_settings(load_series(spark, data_dir))


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each quarter using the oversold threshold that performed best in the previous quarter."""
    return research.walk_forward(load_series(spark, data_dir))


def backtest_with_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each symbol's multi-factor backtest result with and without fees and slippage."""
    return research.compare_costs(load_series(spark, data_dir))


def exit_reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the multi-factor strategy's trade count, holding period and profit by exit reason."""
    return research.compare_exits(
        multifactor_backtest(load_series(spark, data_dir)).trades()
    )


def model_signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each model's stored predictions as trading signals under the risk exit rules."""
    scores_df = current_scores(load_table(spark, data_dir, "model_scores"))
    return research.compare_forecasters(load_series(spark, data_dir), scores_df)


def factor_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute returns to an unfiltered baseline plus mean reversion, trend and volume, per symbol and overall."""
    return research.attribute_returns(load_series(spark, data_dir))


def portfolio_daily_equity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum multi-factor equity across symbols by date and check it against the drawdown limit."""
    return portfolio.daily_totals(
        multifactor_backtest(load_series(spark, data_dir)).equity()
    )


def risk_managed_portfolio_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily backtest results for a portfolio that trades all symbols with shared capital and all risk controls."""
    return portfolio.shared_pool_backtest(load_series(spark, data_dir))


def correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbol pairs whose returns over the trailing year have a correlation of at least 0.8."""
    return correlation.find_correlated_pairs(load_series(spark, data_dir))


def correlation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into connected components of correlated pairs, to identify concentration risk."""
    return correlation.find_correlated_groups(load_series(spark, data_dir))
