"""Tests that jobs return no rows or zero totals when their input tables are empty."""

from __future__ import annotations

import pytest

from sparkbars.plans import (
    ingestion,
    learning,
    positions,
    research,
    runs,
    strategies,
    streams,
)


@pytest.mark.parametrize(
    "query",
    [
        learning.fit_random_forest,
        learning.ensemble_direction,
        learning.market_regimes,
        learning.walk_forward_retraining,
        ingestion.ingest_intraday_bars,
        ingestion.session_bars,
        positions.account_statements,
        positions.holdings_risk_report,
        positions.open_trades_as_of,
        research.correlated_pairs,
        research.correlation_groups,
        research.risk_managed_portfolio_backtest,
        runs.custom_strategy_from_files,
        runs.trade_log_summary,
        runs.backtest_timestamped_files,
        runs.repair_trade_log,
        runs.top_up_trade_log,
        strategies.series_strategy_ledger,
        strategies.tick_ledger,
        streams.stream_alerts_from_history,
        streams.stream_log_summary,
        streams.stream_mark_to_market,
        streams.stream_minute_bars,
        streams.stream_model_accuracy,
        streams.stream_session_closes,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()


def test_net_profit_returns_market_total_for_empty_input(spark, empty_dir):
    assert strategies.basic_net_profit(spark, empty_dir).collect() == [
        ("all", "", 0, 0, 0, 0)
    ]


def test_training_table_profile_matches_dataset_profile_for_empty_input(
    spark, empty_dir
):
    expected = learning.dataset_profile(spark, empty_dir).collect()
    assert learning.profiled_training_table(spark, empty_dir).collect() == expected


def test_full_run_reports_zero_counts_for_empty_input(spark, empty_dir):
    assert runs.full_system_run(spark, empty_dir).collect() == [
        (0, 0, 0, 0, None, None, None, None, None)
    ]
