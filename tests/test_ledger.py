"""Tests for account simulation and the ledger scan that drives it."""

from __future__ import annotations

import dataclasses

import pytest
from pyspark.sql import functions as F

from sparkbars.operators import backtests
from sparkbars.operators.account import Account
from sparkbars.operators.signals import is_long
from sparkbars.plans.inputs import load_series
from sparkbars.plans.sql import load_query_sql
from sparkbars.plans.strategies import (
    backtest_metrics,
    custom_strategy_ledger,
    equity_curves,
)
from sparkbars.settings import BASIC_RULES, RISK_RULES, Thresholds
from tests.builders import make_bars
from tests.comparing import assert_same_rows, collect_column, run_sql


def trade(rules, closes, entries, trailing_stops=None):
    return Account(rules, rules.capital).trade(
        closes, entries, [None] * len(closes), trailing_stops
    )


@pytest.mark.parametrize(
    ("close", "shares"),
    [(300.0, [333]), (0.1, [999_999]), (1e6, []), (0.0, []), (1e-300, [])],
)
def test_full_allocation_never_exceeds_available_cash(close, shares):
    assert [fill.shares for fill in trade(BASIC_RULES, [close], [True])] == shares


def test_can_stop_out_and_reenter_on_same_bar():
    fills = trade(RISK_RULES, [100, 94], [True, True])
    actual = [(fill.action, fill.shares, fill.pnl, fill.exit_reason) for fill in fills]
    assert actual == [
        ("BUY", 2_000, None, None),
        ("SELL", 2_000, -12_000, "stop"),
        ("BUY", 2_102, None, None),
    ]


def test_close_equal_to_stop_price_does_not_trigger_exit():
    assert len(trade(RISK_RULES, [100, 95, 110], [True, False, False])) == 1


def test_trailing_stop_only_rises_and_resets_for_each_position():
    fills = trade(
        RISK_RULES,
        [100, 108, 107, 105, 104],
        [True, False, False, True, False],
        [98, 106, 101, 103, 102],
    )
    assert [(fill.bar, fill.exit_reason) for fill in fills] == [
        (0, None),
        (3, "trail"),
        (3, None),
    ]


def test_fees_and_slippage_reduce_position_size_and_cash():
    (buy,) = trade(
        dataclasses.replace(RISK_RULES, fee_rate=0.01, slippage=0.02), [100], [True]
    )
    assert (buy.shares, buy.fee, buy.cash) == pytest.approx(
        (1_941, 1_979.82, 1e6 - 1_941 * 102 - 1_979.82)
    )


def test_custom_rule_backtest_applies_risk_exits(spark):
    backtest = backtests.backtest_signal_rule(
        make_bars(spark, [100, 94]), lambda bars: bars["close"] > 0
    )
    assert collect_column(backtest.equity(), "equity", "bar_no") == [1_000_000, 988_000]


def test_custom_rule_receives_factor_flags(spark, odd_dir):
    trades = backtests.backtest_signal_rule(
        load_series(spark, odd_dir), is_long
    ).trades()
    assert_same_rows(
        trades.select(*backtests.RISK_LEDGER_COLUMNS),
        run_sql(load_query_sql("risk_ledger"), odd_dir),
    )


def test_series_without_trades_has_zero_metrics(spark):
    results = backtests.backtest_signal_rule(
        make_bars(spark, [5, 6, 7]), lambda _: F.lit(float("nan"))
    ).results()
    assert backtests.performance_metrics(results, ["bars"]).collect() == [
        (3, 1_000_000, 0, 0, 0, 0, 0)
    ]


@pytest.mark.parametrize(
    "query", [equity_curves, backtest_metrics, custom_strategy_ledger]
)
def test_account_state_persists_across_arrow_batches(spark, odd_dir, set_conf, query):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    assert_same_rows(
        query(spark, odd_dir), run_sql(load_query_sql(query.__name__), odd_dir)
    )


@pytest.mark.parametrize(
    "settings", [{"rsi_oversold": 80}, {"sma_short": 50}, {"sma_short": 0}]
)
def test_rejects_invalid_thresholds(settings):
    with pytest.raises(ValueError):
        Thresholds(**settings)
