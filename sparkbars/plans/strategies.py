"""Queries for signals, trade ledgers and backtest results of the basic, multi-factor and custom strategies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkbars.jobs.series_backtest import run_series_backtest
from sparkbars.operators import backtests, signals
from sparkbars.operators.bars import BAR_KEY
from sparkbars.operators.series_rules import trailing_stop_rule
from sparkbars.operators.tick_ledger import TICK_LEDGER_COLUMNS, backtest_ticks
from sparkbars.operators.ticks import interval_bars
from sparkbars.plans.inputs import load_series
from sparkbars.sources.scratch import new_scratch_folder
from sparkbars.sources.stored_table import overwrite_table
from sparkbars.sources.tables import load_table


def basic_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the basic strategy's buy signal (oversold in an uptrend) and exit flag for each bar."""
    return signals.with_basic_signals(load_series(spark, data_dir)).select(
        *BAR_KEY, "close", "signal", "exit_flag"
    )


def latest_buy_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return alerts for the symbols whose latest bar has a basic strategy buy signal."""
    return overwrite_table(
        signals.last_bar_alerts(load_series(spark, data_dir)),
        new_scratch_folder(spark, "alerts"),
    )


def sma_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars where the 20-bar SMA crosses the 50-bar SMA."""
    return signals.find_crossovers(load_series(spark, data_dir)).select(
        *BAR_KEY, "direction", "close", "sma_20", "sma_50"
    )


def multifactor_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the multi-factor strategy's indicators, factor flags and long or short signal for each bar."""
    signals_df = signals.with_multifactor_signals(
        load_series(spark, data_dir), with_risk_indicators=True
    )
    value_cols = (
        "close",
        "rsi",
        "sma_20",
        "sma_50",
        "atr",
        "bb_upper",
        "bb_lower",
        "vwap",
        "volatility_20d",
    )
    return signals_df.select(*BAR_KEY, *value_cols, *signals.FACTOR_FLAGS, "signal")


def basic_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the basic strategy's trades for each symbol, investing all available cash on each buy."""
    return (
        backtests.basic_backtest(load_series(spark, data_dir))
        .trades()
        .select(*backtests.BASIC_LEDGER_COLUMNS)
    )


def basic_net_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the basic strategy's net profit and open position value, per symbol and in total."""
    return backtests.net_profit(
        backtests.basic_backtest(load_series(spark, data_dir)).results()
    )


def intraday_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the basic strategy on one-minute bars and return its signals, trades and profit per symbol."""
    return backtests.intraday_profit(
        interval_bars(load_table(spark, data_dir, "ticks"))
    )


def tick_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the basic strategy's trades, treating each tick as a bar."""
    return backtest_ticks(load_table(spark, data_dir, "ticks")).select(
        *TICK_LEDGER_COLUMNS
    )


def risk_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the multi-factor strategy's trades, with the exit reason for each sell."""
    return (
        backtests.multifactor_backtest(load_series(spark, data_dir))
        .trades()
        .select(*backtests.RISK_LEDGER_COLUMNS)
    )


def equity_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the multi-factor strategy's cash, shares, equity, return and drawdown for each bar."""
    equity_df = backtests.multifactor_backtest(load_series(spark, data_dir)).equity()
    output_cols = (*BAR_KEY, "cash", "shares", "equity", "ret", "drawdown")
    return overwrite_table(
        equity_df.select(*output_cols), new_scratch_folder(spark, "equity")
    )


def backtest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the multi-factor strategy's return, Sharpe ratio, drawdown and win rate per symbol."""
    results_df = backtests.multifactor_backtest(load_series(spark, data_dir)).results()
    return backtests.performance_metrics(results_df, ["symbol"])


def custom_strategy_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest custom signals under the risk exit rules and return the trades per account and symbol."""
    custom_signals_df = load_table(spark, data_dir, "custom_signals")
    accounts_df = load_table(spark, data_dir, "accounts")
    backtest = backtests.backtest_account_signals(
        load_series(spark, data_dir), custom_signals_df, accounts_df
    )
    return backtest.trades().select("account_id", *backtests.RISK_LEDGER_COLUMNS)


def series_strategy_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the trades of a path-dependent rule: long while above a trailing stop in a strong trend."""
    output_dir = new_scratch_folder(spark, "backtest")
    return run_series_backtest(
        load_series(spark, data_dir), trailing_stop_rule(), output_dir
    )
