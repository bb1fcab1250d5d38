"""Queries that replay the input tables through the streaming jobs, stopping and restarting after each input batch."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbars.jobs.live_alerts import (
    start_alert_stream,
    is_before_cutoff,
    store_history,
)
from sparkbars.ml.bundle import ModelBundle
from sparkbars.ml.models import Logistic
from sparkbars.ml.training import TrainingSet, fit_models
from sparkbars.plans import learning
from sparkbars.sources.scratch import new_scratch_folder
from sparkbars.sources.tables import load_table, empty_dataframe
from sparkbars.streaming.accounts import live_drawdown_alerts, live_log_summary
from sparkbars.streaming.accuracy import live_accuracy
from sparkbars.streaming.bars import live_buy_alerts, live_forecasts, live_ledger
from sparkbars.streaming.feeds import FeedReplay, run_replays
from sparkbars.streaming.sessions import live_session_closes
from sparkbars.streaming.sinks import LiveTable, append_to_file_sink
from sparkbars.streaming.ticks import live_account_values, live_interval_bars


def stream_buy_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the basic strategy's buy alerts as bars arrive."""
    return _run_replay(
        spark,
        data_dir,
        lambda bars_df, output_dir: append_to_file_sink(
            live_buy_alerts(bars_df), output_dir
        ),
        "daily_bars",
    )


def stream_alerts_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit buy alerts from a stream bootstrapped from stored history, with a cutoff one week before the latest bar."""
    raw_bars_df = load_table(spark, data_dir, "daily_bars")
    scratch_dir = new_scratch_folder(spark, "stream")
    cutoff_date = (
        raw_bars_df.agg(F.max("bar_date")).first()[0] or date.today()
    ) - timedelta(weeks=1)
    store_history(raw_bars_df, f"{scratch_dir}/history", cutoff_date)
    replay = FeedReplay(
        raw_bars_df.where(~is_before_cutoff(cutoff_date)),
        "daily_bars",
        f"{scratch_dir}/daily_bars",
    )
    live_table = start_alert_stream(
        spark, f"{scratch_dir}/history", replay.landing, f"{scratch_dir}/output"
    )
    run_replays(live_table.writer, replay)
    return live_table.read()


def stream_risk_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the multi-factor strategy's trades as bars arrive."""
    return _run_replay(
        spark,
        data_dir,
        lambda bars_df, output_dir: append_to_file_sink(
            live_ledger(bars_df), output_dir
        ),
        "daily_bars",
    )


def stream_direction_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming bars dated after the training cutoff with the saved logistic model."""
    training_set = TrainingSet.prepare(learning.training_table(spark, data_dir))
    models = fit_models(training_set, [Logistic()])
    if not models:
        return empty_dataframe(
            spark, "symbol string, bar_date date, p_up double, prediction int"
        )
    model_dir = new_scratch_folder(spark, "model")
    ModelBundle(models[0]).save(spark, model_dir)

    def build_score_stream(bars_df: DataFrame, output_dir: str) -> LiveTable:
        predictions_df = live_forecasts(
            bars_df, ModelBundle.load(spark, model_dir).model
        )
        return append_to_file_sink(
            predictions_df.where(F.col("bar_date") > training_set.cutoff), output_dir
        )

    return _run_replay(spark, data_dir, build_score_stream, "daily_bars")


def stream_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each model's daily accuracy from the score and bar streams."""
    return _run_replay(spark, data_dir, live_accuracy, "model_scores", "daily_bars")


def stream_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the tick stream into one-minute bars, dropping duplicates and ticks more than ten minutes late."""
    return _run_replay(spark, data_dir, live_interval_bars, "ticks")


def stream_session_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each symbol's session bar once from the tick stream, as soon as the trading session is known to be closed."""
    scratch_dir = new_scratch_folder(spark, "stream")
    replay = FeedReplay(
        load_table(spark, data_dir, "ticks"), "ticks", f"{scratch_dir}/ticks"
    )
    live_table = live_session_closes(spark, replay.landing, f"{scratch_dir}/output")
    run_replays(live_table.writer, replay)
    return live_table.read()


def stream_mark_to_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each account's market value and unrealized P&L from the tick stream."""
    holdings_df = load_table(spark, data_dir, "holdings")
    return _run_replay(
        spark,
        data_dir,
        lambda ticks_df, output_dir: live_account_values(
            ticks_df, holdings_df, output_dir
        ),
        "ticks",
    )


def stream_drawdown_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert each time an incoming equity mark causes an account to cross the drawdown limit."""

    def build_alert_stream(marks_df: DataFrame, output_dir: str) -> LiveTable:
        return append_to_file_sink(live_drawdown_alerts(marks_df), output_dir)

    return _run_replay(spark, data_dir, build_alert_stream, "equity_marks")


def stream_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the profit and win-ratio summaries as rows are appended to the trade log."""
    return _run_replay(spark, data_dir, live_log_summary, "trade_log")


def _run_replay(
    spark: SparkSession, data_dir: str, job: Callable[..., LiveTable], *tables: str
) -> DataFrame:
    """Replay the full history of `tables` through `job(*streams, output_dir)` and return the sink's contents."""
    scratch_dir = new_scratch_folder(spark, "stream")
    replays = [
        FeedReplay(load_table(spark, data_dir, name), name, f"{scratch_dir}/{name}")
        for name in tables
    ]
    live_table = job(*(replay.stream for replay in replays), f"{scratch_dir}/output")
    run_replays(live_table.writer, *replays)
    return live_table.read()
