"""Tests for the what-if analyses and interval aggregation against hand-calculated results."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from sparkbars.operators import research, ticks
from sparkbars.operators.ledger import Backtest, Trigger
from sparkbars.operators.series import DAILY
from sparkbars.settings import TradingRules
from sparkbars.sources.tables import SCHEMAS
from tests.builders import make_bars, table


def test_baseline_and_filter_contributions_sum_to_strategy_return(spark):
    """Holding from the first qualifying bar returns 3 unfiltered, 1 with `a`, 0.6 with `b` and 0.25 with both."""
    factors = {"a": F.col("bar_no").isin(2, 4), "b": F.col("bar_no").isin(3, 4)}
    rules = TradingRules(
        8000.0, position_fraction=None, stop_loss=None, take_profit=None
    )
    attribution_df = research.attribute_to_filters(
        make_bars(spark, [10.0, 20.0, 25.0, 32.0, 40.0]), factors, F.lit(None), rules
    )
    for scope in ("symbol", "all"):
        actual = {
            row.factor: row[3:]
            for row in attribution_df.where(F.col("scope") == scope).collect()
        }
        assert actual["baseline"] == pytest.approx((3, 3, 0.25))
        assert actual["a"] == pytest.approx((((1 - 3) + (0.25 - 0.6)) / 2, 1, 0.25))
        assert actual["b"] == pytest.approx((((0.6 - 3) + (0.25 - 1)) / 2, 0.6, 0.25))
        assert sum(
            contribution for contribution, *_ in actual.values()
        ) == pytest.approx(0.25)


def test_exits_are_summarized_by_reason(spark):
    """Start with 1,000 and invest fully whenever flat: 10 shares from 100 to 90, to 100, to 80, then to 84 (trend exit)."""
    trigger = Trigger(F.lit(True), F.when(F.col("bar_no") == 7, "trend"))
    bars_df = make_bars(spark, [100.0, 90.0, 91.0, 100.0, 100.0, 80.0, 84.0])
    summary_df = research.compare_exits(
        Backtest(bars_df, DAILY, [trigger], [TradingRules(1000.0, None)]).trades()
    )
    actual = {reason: metrics for reason, *metrics in summary_df.collect()}
    assert actual == {
        "stop": pytest.approx([2, 0, -300, -0.15, 1.5]),
        "take": pytest.approx([1, 1, 100, 1 / 9, 2]),
        "trend": pytest.approx([1, 1, 40, 0.05, 1]),
    }


def test_ticks_are_aggregated_to_each_interval(spark):
    market_open = datetime(2024, 9, 13, 9)
    tick_data = [
        (1, 0, 10.0, 1),
        (3, 4, 12.0, 2),
        (2, 4, 8.0, 4),
        (4, 5, 11.0, 8),
        (5, 15, 9.0, 16),
        (6, 16, 0.0, 32),
    ]
    tick_data.append(tick_data[2])
    rows = [
        (n, "S", market_open + timedelta(minutes=minute), price, size, market_open)
        for n, minute, price, size in tick_data
    ]
    bars_df = ticks.multi_interval_bars(
        table(spark, rows, SCHEMAS["ticks"]), (5, 15, 60)
    )
    assert sorted(
        bars_df.withColumn("bar_start", F.unix_seconds("bar_start") % 3600 / 60)
        .drop("symbol")
        .collect()
    ) == [
        ("15m", 0, 10.0, 12.0, 8.0, 11.0, 15, 4),
        ("15m", 15, 9.0, 9.0, 9.0, 9.0, 16, 1),
        ("5m", 0, 10.0, 12.0, 8.0, 12.0, 7, 3),
        ("5m", 5, 11.0, 11.0, 11.0, 11.0, 8, 1),
        ("5m", 15, 9.0, 9.0, 9.0, 9.0, 16, 1),
        ("60m", 0, 10.0, 12.0, 8.0, 9.0, 31, 5),
    ]
