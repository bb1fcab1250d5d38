"""Queries for per-account return and risk metrics, computed from end-of-day equity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbars.operators import performance
from sparkbars.operators.trades import win_rates
from sparkbars.plans.inputs import load_series
from sparkbars.settings import BENCHMARK_SYMBOL
from sparkbars.sources.scratch import new_scratch_folder
from sparkbars.sources.stored_table import overwrite_table
from sparkbars.sources.tables import load_table


def equity_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's return on initial capital, volatility, Sharpe ratio, drawdown and trade win rate."""
    accounts_df = load_table(spark, data_dir, "accounts")
    trades_df = load_table(spark, data_dir, "trades")
    return performance.capital_figures(
        _load_equity_curves(spark, data_dir), accounts_df, win_rates(trades_df)
    )


def return_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the eight return-based performance metrics for each account."""
    return performance.return_figures(_load_equity_curves(spark, data_dir))


def growth_and_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return, cumulative growth, running peak and both drawdown measures for each equity mark."""
    marks_df = performance.with_growth(_load_equity_curves(spark, data_dir))
    return marks_df.select(
        "account_id",
        "mark_date",
        "equity",
        "ret",
        "growth",
        "peak",
        "drawdown",
        "growth_drawdown",
    )


def performance_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each account's text report and its formatted metrics."""
    reports_df = return_metrics(spark, data_dir).select(
        "account_id",
        *(
            formatted_col.alias(name)
            for name, formatted_col in performance.figure_texts().items()
        ),
        performance.report_text(F.col("account_id")).alias("report"),
    )
    return overwrite_table(reports_df, new_scratch_folder(spark, "reports"))


def drawdown_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the depth, duration and recovery of each drawdown period per account."""
    return performance.underwater_periods(_load_equity_curves(spark, data_dir))


def tail_risk_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's 95% value at risk and expected shortfall, and its Sortino and Calmar ratios."""
    return performance.tail_figures(_load_equity_curves(spark, data_dir))


def benchmark_relative_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's beta, alpha, correlation and tracking error against the benchmark index fund."""
    return performance.benchmark_figures(
        _load_equity_curves(spark, data_dir),
        load_series(spark, data_dir),
        BENCHMARK_SYMBOL,
    )


def _load_equity_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    return performance.account_curves(load_table(spark, data_dir, "equity_marks"))
