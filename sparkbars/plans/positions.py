"""Queries for account holdings and trades."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkbars.jobs.merges import TradeStore
from sparkbars.jobs.risk_report import report_holdings_risk
from sparkbars.jobs.valuation import value_accounts_as_of, write_statements
from sparkbars.operators import positions, sizing, trades
from sparkbars.plans.inputs import load_series
from sparkbars.sources.scratch import new_scratch_folder
from sparkbars.sources.tables import load_table


def trade_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the P&L of each recorded long and short trade."""
    trades_df = trades.with_pnl(load_table(spark, data_dir, "trades"))
    return trades_df.select(
        "trade_id", "account_id", "symbol", "is_long", "is_open", "pnl"
    )


def merge_trade_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge exit records into the trade store, closing or correcting trades, and return all stored trades."""
    store = TradeStore.starting_from(
        load_table(spark, data_dir, "trades"), new_scratch_folder(spark, "trade_store")
    )
    store.apply(load_table(spark, data_dir, "trade_exits"))
    return trades.with_pnl(store.read()).select(
        "trade_id", "exit_id", "outcome", "exit_date", "exit_price", "pnl"
    )


def trade_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's closed trade count, win rate, win ratio and profit factor."""
    return trades.win_rates(load_table(spark, data_dir, "trades"))


def kelly_fractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's Kelly fraction, both raw and clamped to the position limit."""
    return sizing.kelly_stakes(load_table(spark, data_dir, "trades"))


def trade_exit_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the risk exit rules on each recorded long trade and return the simulated exit date and reason."""
    return trades.replay_exits(
        load_table(spark, data_dir, "trades"), load_series(spark, data_dir)
    )


def daily_open_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily long exposure, short exposure and unrealized P&L of each account's open trades."""
    return trades.open_exposure(
        load_table(spark, data_dir, "trades"), load_series(spark, data_dir)
    )


def open_trades_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each account's open trades as of each of its trade entries and the end of each trading hour."""
    trades_df, ticks_df = (
        load_table(spark, data_dir, name) for name in ("trades", "ticks")
    )
    return value_accounts_as_of(
        trades_df,
        ticks_df,
        load_series(spark, data_dir),
        new_scratch_folder(spark, "valuation"),
    )


def account_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each account's month-end statements: cash, realized and unrealized P&L, value, return and drawdown."""
    input_dfs = (
        load_table(spark, data_dir, name) for name in ("accounts", "trades", "ticks")
    )
    return write_statements(
        *input_dfs,
        load_series(spark, data_dir),
        new_scratch_folder(spark, "statements"),
    )


def mark_to_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each holding at its symbol's latest close."""
    prices_df = positions.get_latest_closes(load_series(spark, data_dir))
    valued_df = positions.mark_holdings(
        load_table(spark, data_dir, "holdings"), prices_df
    )
    return valued_df.select(
        "account_id",
        "symbol",
        "quantity",
        "price_date",
        "price",
        "market_value",
        "unrealized_pnl",
    )


def account_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's value as cash plus the market value of its holdings."""
    account_values_df = _load_account_values(spark, data_dir)
    return account_values_df.select(
        "account_id", "cash", "positions", "unpriced", "market_value", "account_value"
    )


def holdings_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each account's historical value at risk (one-year lookback) and its position limit breaches."""
    accounts_df = load_table(spark, data_dir, "accounts")
    holdings_df = load_table(spark, data_dir, "holdings")
    return report_holdings_risk(
        accounts_df,
        holdings_df,
        load_series(spark, data_dir),
        new_scratch_folder(spark, "risk"),
    )


def holding_exit_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the exit conditions for each long holding at the latest close."""
    return positions.check_exits(
        load_table(spark, data_dir, "holdings"), load_series(spark, data_dir)
    )


def intraday_stop_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first tick that breaches each long holding's stop-loss or take-profit level."""
    return positions.find_first_level_breaches(
        load_table(spark, data_dir, "holdings"), load_table(spark, data_dir, "ticks")
    )


def volatility_position_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an order size for each custom signal from signal strength, volatility and current account value."""
    custom_signals_df = load_table(spark, data_dir, "custom_signals")
    return sizing.size_orders(
        custom_signals_df,
        load_series(spark, data_dir),
        _load_account_values(spark, data_dir),
    )


def _load_account_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return positions.value_accounts(
        load_table(spark, data_dir, "accounts"), mark_to_market(spark, data_dir)
    )
