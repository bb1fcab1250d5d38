"""Tests for the physical plan properties that keep queries efficient on large tables."""

from __future__ import annotations

import re

import pytest

from sparkbars.operators import ticks
from sparkbars.plans import indicators, learning, performance, research, strategies
from sparkbars.sources.tables import load_table
from tests.comparing import get_executed_plan


@pytest.mark.parametrize(
    "query",
    [
        indicators.ema_macd,
        strategies.multifactor_signals,
        strategies.basic_ledger,
        strategies.risk_ledger,
    ],
)
def test_bars_are_shuffled_once_for_deduplication_and_once_by_symbol(
    spark, data_dir, query
):
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*), \d+\)",
        get_executed_plan(query(spark, data_dir)),
    )
    assert [re.sub(r"#\d+", "", columns) for columns in shuffle_keys] == [
        "symbol",
        "symbol, bar_date",
    ]


def test_bars_are_partially_deduplicated_before_shuffle(spark, data_dir):
    pre_shuffle_plan = get_executed_plan(
        indicators.bar_returns(spark, data_dir)
    ).rpartition("Exchange")[2]
    assert re.search(r"WindowGroupLimit .* Partial", pre_shuffle_plan)


def test_indicators_and_signals_use_no_python_udfs(spark, data_dir):
    for query in (
        indicators.ema_macd,
        indicators.tick_indicators,
        strategies.multifactor_signals,
    ):
        assert not re.search(
            "Python|Arrow|Pandas", get_executed_plan(query(spark, data_dir))
        )


def test_sliced_ticks_and_initial_states_share_one_scan(spark, data_dir):
    result = ticks.running_indicators(
        load_table(spark, data_dir, "ticks"), min_slice_rows=500
    )
    result.collect()
    final_plan = get_executed_plan(result).partition("== Initial Plan ==")[0]
    assert "opening" in final_plan and final_plan.count("FileScan") == 1


def test_parameter_sweep_uses_one_scan_and_one_backtest_pass(spark, data_dir):
    plan = get_executed_plan(research.parameter_sweep(spark, data_dir))
    assert (plan.count("FileScan"), plan.count("MapInArrow")) == (1, 1)


def test_unused_price_columns_are_pruned(spark, data_dir):
    scan = get_executed_plan(strategies.basic_ledger(spark, data_dir)).partition(
        "FileScan"
    )[2]
    assert not re.search(r"\b(open|high|low)#", scan)


def test_benchmark_filter_is_pushed_down(spark, data_dir):
    assert "EqualTo(symbol," in get_executed_plan(
        performance.benchmark_relative_metrics(spark, data_dir)
    )


def test_feature_ranking_does_not_unpivot_bars(spark, data_dir):
    plan = get_executed_plan(learning.anova_feature_ranking(spark, data_dir))
    assert "Expand" not in plan and "Exchange hashpartitioning(target" in plan
