"""Tests for user-defined signal and position sizing rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from sparkbars.operators import backtests, sizing
from sparkbars.plans import runs
from sparkbars.sources.tables import SCHEMAS
from tests.builders import make_bars, day, table
from tests.comparing import collect_column


def exceeds(left, right):
    return None not in (left, right) and left - right > 1e-9 * max(
        abs(left), abs(right)
    )


def reference_macd_backtest(bars):
    """Backtest the MACD strategy on one file's features and return (buy count, shares bought, final equity, sell count)."""
    cash = 500_000.0
    shares = 0
    entry_price = 0.0
    buy_sizes = []
    sell_count = 0
    for bar in bars:
        in_range = entry_price * (1 - 0.04) <= bar.close <= entry_price * (1 + 0.15)
        if shares and (
            not in_range or exceeds(bar.rsi, 75) or exceeds(bar.sma_50, bar.sma_20)
        ):
            cash = cash + shares * bar.close
            shares = 0
            sell_count = sell_count + 1
        is_signal = exceeds(bar.sma_20, bar.sma_50) and exceeds(
            bar.macd, bar.macd_signal
        )
        if not shares and is_signal and bar.atr and bar.close > 0:
            shares = int(min(cash * 0.01 / (2 * bar.atr), cash / bar.close))
            entry_price = bar.close
            cash -= shares * bar.close
            buy_sizes += [shares] * (shares > 0)
    return len(buy_sizes), sum(buy_sizes), cash + shares * bars[-1].close, sell_count


def test_size_orders_accepts_custom_rule(spark):
    signals = table(spark, [(1, 7, "S", day(0), -0.5)], SCHEMAS["custom_signals"])
    accounts = table(
        spark,
        [(7, 0.2, 10_020.0)],
        "account_id bigint, max_position_size double, account_value double",
    )
    default_orders = sizing.size_orders(signals, make_bars(spark, [10.0]), accounts)
    custom_orders = sizing.size_orders(
        signals,
        make_bars(spark, [10.0]),
        accounts,
        rule=lambda signal, *_: F.abs(signal),
    )
    assert (
        collect_column(default_orders, "shares"),
        collect_column(custom_orders, "shares"),
    ) == ([100], [500])


def test_signal_table_equity_curve_includes_every_bar(spark):
    rows = [("late", "S", day(3), 1.0), ("never", "S", day(1), 0.0)]
    signals = table(
        spark, rows, "owner string, symbol string, bar_date date, signal double"
    )
    backtest = backtests.backtest_signal_table(
        make_bars(spark, [100.0] * 4 + [101.0, 102.0]), signals, "owner"
    )
    assert (
        collect_column(backtest.equity(), "equity", "owner", "bar_no")
        == [1e6] * 4 + [1_002_000, 1_004_000] + [1e6] * 6
    )
    assert collect_column(backtest.results(), "bars") == [6, 6]
