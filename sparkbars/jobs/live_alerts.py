"""Streaming alert job that bootstraps its state from stored history, so it can alert from the first bar."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbars.functions.clock import utc_midnight
from sparkbars.operators.bars import build_daily_series
from sparkbars.settings import DEFAULT_THRESHOLDS, Thresholds
from sparkbars.sources.stored_table import overwrite_table, read_versioned_table
from sparkbars.streaming.bars import live_buy_alerts
from sparkbars.streaming.feeds import read_feed
from sparkbars.streaming.keyed_state import seeding_session
from sparkbars.streaming.sinks import LiveTable, append_to_file_sink


def is_before_cutoff(cutoff: date) -> Column:
    """Check whether a raw bar was fetched before midnight UTC at the start of `cutoff`."""
    return F.col("fetched_at") < utc_midnight(F.lit(cutoff))


def store_history(
    raw_bars: DataFrame, history_path: str, cutoff: date | None = None
) -> DataFrame:
    """Store each symbol's numbered daily series, using the bars fetched before `cutoff` (all bars by default)."""
    return overwrite_table(
        build_daily_series(
            raw_bars if cutoff is None else raw_bars.where(is_before_cutoff(cutoff))
        ),
        history_path,
    )


def start_alert_stream(
    spark: SparkSession,
    history_path: str,
    landing_dir: str,
    output_dir: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> LiveTable:
    """Append buy alerts to `output_dir` for bars arriving in `landing_dir`, as if the history had been streamed first.

    The history is read once, in the first micro-batch, and only each symbol's latest bars are kept as state. On restart
    the job resumes from its checkpoint and ignores any later changes to the history rows.
    """
    session = seeding_session(spark)
    feed = read_feed(session, "daily_bars", landing_dir)
    history = read_versioned_table(session, history_path)
    return append_to_file_sink(live_buy_alerts(feed, thresholds, history), output_dir)
