"""Daily job that ingests bars, runs the basic strategy, logs trades and emits alerts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkbars.functions.formatting import format_run_summary
from sparkbars.functions.numeric import sum_or_zero
from sparkbars.jobs.ingest import ingest_bars, read_ingested_bars
from sparkbars.jobs.trade_logging import TradeLog
from sparkbars.operators.bars import BAR_KEY, get_latest_bars, number_bars
from sparkbars.operators.ledger import Backtest
from sparkbars.operators.series import DAILY
from sparkbars.operators.signals import EXIT_REASONS, buy_alerts, with_basic_signals
from sparkbars.settings import BASIC_RULES
from sparkbars.sources.scratch import checkpoint_reliably
from sparkbars.sources.stored_table import IdempotencyKey, StoredTable


def run_daily(
    raw_bars: DataFrame,
    tickers: DataFrame | Sequence[str],
    bar_folder: str,
    trade_log: TradeLog,
    output_dir: str,
    run_id: str,
    period: str = "6mo",
) -> DataFrame:
    """Ingest bars for `period`, run the basic strategy, log the trades and return this run's alert messages.

    Messages are appended to `<output_dir>/alerts` for a downstream notifier: one per symbol whose latest bar has a buy
    signal, plus a summary with the run's realized P&L. The job is idempotent per `run_id`: rerunning it completes an
    interrupted run without duplicating log entries or alerts.
    """
    spark = raw_bars.sparkSession
    ingested_files = ingest_bars(raw_bars, tickers, bar_folder, period)
    bars = number_bars(
        read_ingested_bars(spark, bar_folder).join(ingested_files, "file_name")
    )
    signals = checkpoint_reliably(
        with_basic_signals(bars).select(
            *BAR_KEY, "bar_no", "close", "signal", *EXIT_REASONS
        )
    )
    ledger = checkpoint_reliably(
        Backtest.of_signals(signals, DAILY, BASIC_RULES).trades()
    )

    if not ledger.isEmpty():
        trade_log.append(ledger, run_id)
        trade_log.refresh_summaries()

    alerts = StoredTable(spark, f"{output_dir}/alerts")
    alerts.append(
        _build_alert_messages(signals, ledger).withColumn("run_id", F.lit(run_id)),
        IdempotencyKey(run_id),
    )
    return alerts.read().where(F.col("run_id") == run_id).drop("run_id")


def _build_alert_messages(signals: DataFrame, ledger: DataFrame) -> DataFrame:
    buy_messages = (
        buy_alerts(get_latest_bars(signals))
        .join(ledger.groupBy("symbol").count(), "symbol", "left")
        .selectExpr(
            "'buy' AS kind",
            "symbol",
            "close AS amount",
            "coalesce(count, 0) AS trades",
            "message",
        )
    )
    summary = ledger.agg(
        sum_or_zero("pnl").alias("amount"), F.count("*").alias("trades")
    ).withColumns(
        {
            "kind": F.lit("summary"),
            "symbol": F.lit(""),
            "message": format_run_summary(F.col("amount")),
        }
    )
    return buy_messages.unionByName(summary)
