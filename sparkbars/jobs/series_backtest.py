"""Backtest a strategy defined as a function of a whole bar series."""

from __future__ import annotations

import runpy

from pyspark.sql import DataFrame

from sparkbars.operators.backtests import RISK_LEDGER_COLUMNS, backtest_signal_rule
from sparkbars.operators.ledger import SizingRule
from sparkbars.operators.series import DAILY
from sparkbars.operators.series_rules import SeriesRule
from sparkbars.settings import DEFAULT_THRESHOLDS, RISK_RULES, Thresholds, TradingRules
from sparkbars.sources.stored_table import overwrite_table


def run_series_backtest(
    bars: DataFrame,
    rule: SeriesRule,
    output: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    trading_rules: TradingRules = RISK_RULES,
    sizing: SizingRule | None = None,
) -> DataFrame:
    """Backtest the signals of `rule` on sequence-numbered daily bars with risk exits, and write `<output>/ledger`."""
    trades = backtest_signal_rule(
        bars, rule, DAILY, thresholds, trading_rules, sizing
    ).trades()
    return overwrite_table(trades.select(*RISK_LEDGER_COLUMNS), f"{output}/ledger")


def load_rule(rule_spec: str) -> SeriesRule:
    """Load a `SeriesRule`, or wrap a plain series function in one, from a spec such as 'strategies.py:breakout'.

    The file is executed on the driver and its functions are serialized with the tasks, so executors do not need a copy.
    """
    path, _, name = rule_spec.rpartition(":")
    if not path:
        raise ValueError(f"name a rule as <file>:<name>, not as {rule_spec!r}")
    rule = runpy.run_path(path)[name]
    return rule if isinstance(rule, SeriesRule) else SeriesRule(rule)
