"""Queries that run the end-to-end jobs and trade log operations once against the input tables."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbars.functions.clock import in_trailing_period
from sparkbars.functions.numeric import is_below, sum_or_zero
from sparkbars.jobs import file_backtests
from sparkbars.jobs.daily_run import run_daily
from sparkbars.jobs.full_run import run_everything
from sparkbars.jobs.ingest import ingest_bars
from sparkbars.jobs.timestamped_backtests import run_timestamped_backtest
from sparkbars.jobs.trade_logging import (
    LogSummaries,
    TradeLog,
    log_folder_trades,
    repair_log,
)
from sparkbars.jobs.training import train_models
from sparkbars.operators.ledger import SizingRule
from sparkbars.operators.trade_log import as_log_rows, summary_by_symbol, with_profit
from sparkbars.plans import strategies
from sparkbars.plans.inputs import restore_bar_folder, restore_listed_bar_folder
from sparkbars.settings import Thresholds, TradingRules
from sparkbars.sources.scratch import checkpoint_reliably, new_scratch_folder
from sparkbars.sources.tables import load_table


def basic_backtest_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the basic strategy and return its trades and profit per CSV file and in total."""
    bar_dir, files_df = restore_listed_bar_folder(spark, data_dir)
    return file_backtests.run_basic_backtest(
        spark, bar_dir, new_scratch_folder(spark, "backtest"), files=files_df
    )


def multifactor_backtest_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the multi-factor strategy and return its performance metrics per CSV file."""
    bar_dir = restore_bar_folder(spark, data_dir)
    return file_backtests.run_multifactor_backtest(
        spark, bar_dir, new_scratch_folder(spark, "backtest")
    ).metrics


def custom_strategy_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a custom strategy per CSV file: buy when MACD is above its signal line in an uptrend, sized by ATR."""

    def size_for_one_percent_risk(
        cash: float, close: float, atr: float | None
    ) -> float | None:
        return min(cash * 0.01 / (2 * atr), cash / close) if atr else None

    backtest = file_backtests.run_custom_backtest(
        spark,
        restore_bar_folder(spark, data_dir),
        new_scratch_folder(spark, "backtest"),
        signal_rule=lambda bars: bars["bullish"]
        & is_below(bars["macd_signal"], bars["macd"]),
        sizing=SizingRule(("close", "atr"), size_for_one_percent_risk),
        thresholds=Thresholds(rsi_overbought=75.0),
        rules=TradingRules(capital=500_000.0, stop_loss=0.04, take_profit=0.15),
    )
    buys_by_file = backtest.ledger.where("action = 'BUY'").groupBy("file_name")
    buy_totals_df = buys_by_file.agg(
        F.count("*").alias("buys"), sum_or_zero("shares").alias("shares_bought")
    )
    metrics_df = backtest.metrics.join(buy_totals_df, "file_name", "left").fillna(
        0, ["buys", "shares_bought"]
    )
    return metrics_df.select(
        *dict.fromkeys(
            ["file_name", "symbol", "bars", *buy_totals_df.columns, *metrics_df.columns]
        )
    )


def backtest_timestamped_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both strategies' trades and final value per file, for daily and ingested five-minute CSV files."""
    ticks_df = load_table(spark, data_dir, "ticks")
    watchlist_df = load_table(spark, data_dir, "watchlist")
    intraday_dir = new_scratch_folder(spark, "intraday_folder")
    output_dir = new_scratch_folder(spark, "backtest")

    def run_backtest(name: str, bar_dir: str, files_df: DataFrame) -> DataFrame:
        backtest = run_timestamped_backtest(
            spark, bar_dir, f"{output_dir}/{name}", files=files_df
        )
        return backtest.results.select(F.lit(name).alias("folder"), "*")

    daily_df = run_backtest("daily", *restore_listed_bar_folder(spark, data_dir))
    return daily_df.unionByName(
        run_backtest(
            "intraday",
            intraday_dir,
            ingest_bars(ticks_df, watchlist_df, intraday_dir, interval="5m"),
        )
    )


def portfolio_report_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pooled return and risk metrics and total value for the multi-factor backtest of all CSV files."""
    output_dir = new_scratch_folder(spark, "backtest")
    backtest = file_backtests.run_multifactor_backtest(
        spark, restore_bar_folder(spark, data_dir), output_dir
    )
    return file_backtests.report_portfolio(backtest, output_dir)


def train_direction_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate, fit and test the three classifiers on the CSV files, and save the best model."""
    return train_models(
        spark, restore_bar_folder(spark, data_dir), new_scratch_folder(spark, "models")
    )


def full_system_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline (CSV refresh, backtest, portfolio report, model training) and return one summary row."""
    fetch_bars = partial(load_table, spark, data_dir, "daily_bars")
    watchlist_df = load_table(spark, data_dir, "watchlist")
    bar_dir = restore_bar_folder(spark, data_dir)
    return run_everything(
        spark, fetch_bars, watchlist_df, bar_dir, new_scratch_folder(spark, "full_run")
    )


def daily_alert_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job, which also logs trades and updates the summaries, and return its messages."""
    output_dir = new_scratch_folder(spark, "daily_run")
    trade_log = TradeLog.starting_from(
        load_table(spark, data_dir, "trade_log"), output_dir
    )
    raw_bars_df = load_table(spark, data_dir, "daily_bars")
    watchlist_df = load_table(spark, data_dir, "watchlist")
    return run_daily(
        raw_bars_df,
        watchlist_df,
        f"{output_dir}/bar_folder",
        trade_log,
        output_dir,
        run_id="daily",
    )


def log_trades_and_summarize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the basic strategy's trades on the CSV files to the trade log, and summarize the whole log."""
    return log_folder_trades(
        spark, restore_bar_folder(spark, data_dir), _copy_trade_log(spark, data_dir)
    )


def format_trade_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the basic strategy's trades as log rows and human-readable lines."""
    log_df = as_log_rows(strategies.basic_ledger(spark, data_dir))
    return log_df.select(
        "symbol", "seq", "trade_date", "action", "shares", "price", "pnl", "line"
    )


def append_trade_log_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the idempotent append of the basic strategy's trades twice; count appended and skipped rows per symbol."""
    trade_log = _copy_trade_log(spark, data_dir)
    ledger_df = checkpoint_reliably(strategies.basic_ledger(spark, data_dir))
    stage_dfs = {"offered": ledger_df, "old_rows": trade_log.read()}
    for stage in ("after_first_run", "log_rows"):
        trade_log.append_new(ledger_df)
        stage_dfs[stage] = trade_log.read()

    tagged_dfs = (
        df.select("symbol", F.lit(stage).alias("stage"))
        for stage, df in stage_dfs.items()
    )
    counts_df = (
        reduce(DataFrame.unionByName, tagged_dfs)
        .fillna("", "symbol")
        .groupBy("symbol")
        .agg(*(F.count_if(F.col("stage") == stage).alias(stage) for stage in stage_dfs))
        .withColumn("appended", F.col("after_first_run") - F.col("old_rows"))
    )
    return counts_df.selectExpr(
        "symbol", "old_rows", "appended", "offered - appended AS skipped", "log_rows"
    )


def top_up_trade_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the log with basic strategy trades up to a week ago, then incrementally load the last month.

    Return each trade with the run that logged it, if any.
    """
    trade_log = _copy_trade_log(spark, data_dir)
    ledger_df = checkpoint_reliably(strategies.basic_ledger(spark, data_dir))
    as_of_date = F.lit(ledger_df.agg(F.max("bar_date")).first()[0]).cast("date")
    in_last_week, in_last_month = (
        in_trailing_period(F.col("bar_date"), period, as_of_date)
        for period in ("7d", "1mo")
    )
    appended_dfs = [
        trade_log.append_new(ledger_df.where(date_filter)).select(
            "symbol", "seq", F.lit(run_name).alias("logged_by")
        )
        for run_name, date_filter in (
            ("backfill", ~in_last_week),
            ("top_up", in_last_month),
        )
    ]
    trades_df = ledger_df.select("symbol", "seq", "bar_date", "action")
    return trades_df.join(
        reduce(DataFrame.unionByName, appended_dfs), ["symbol", "seq"], "left"
    )


def repair_trade_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the repaired trade log and return each row's parsed values and status (kept, duplicate or rejected)."""
    return repair_log(
        load_table(spark, data_dir, "trade_log"), new_scratch_folder(spark, "log")
    )


def scan_trade_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each log row with the parsed profit value used by the summaries, or null if it cannot be parsed."""
    return with_profit(load_table(spark, data_dir, "trade_log"))


def trade_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize profit, wins, losses and win ratio from the manually edited trade log, per symbol and overall."""
    summary_df = checkpoint_reliably(
        summary_by_symbol(load_table(spark, data_dir, "trade_log"))
    )
    overall_df = summary_df.where("scope = 'all'").drop("scope", "symbol")
    LogSummaries(spark, new_scratch_folder(spark, "log")).replace(overall_df)
    return summary_df


def _copy_trade_log(spark: SparkSession, data_dir: str) -> TradeLog:
    return TradeLog.starting_from(
        load_table(spark, data_dir, "trade_log"), new_scratch_folder(spark, "log")
    )
