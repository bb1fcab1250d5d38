"""Streaming account monitoring: drawdown alerts from equity marks, and trade log summaries."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkbars.functions.numeric import relative_change
from sparkbars.jobs.trade_logging import LogSummaries
from sparkbars.operators.trade_log import overall_summary
from sparkbars.settings import DRAWDOWN_LIMIT
from sparkbars.streaming.keyed_state import Records, StateUpdate, apply_with_state
from sparkbars.streaming.sinks import LiveTable, for_each_batch

_ACCOUNT_STATE_FIELDS = "last_day int, peak double, in_breach boolean"
_ALERT_FIELDS = "day int, equity double, peak double"


def live_drawdown_alerts(feed: DataFrame, limit: float = DRAWDOWN_LIMIT) -> DataFrame:
    """Emit an alert each time an account's drawdown from peak equity goes from within `limit` to exceeding it.

    The peak is never reset. Marks dated on or before the account's last processed mark are ignored.
    """

    def update_state(marks: Records, state: tuple | None) -> StateUpdate:
        last_day, last_peak, was_in_breach = state or (-np.inf, 0.0, False)
        marks = marks[marks["day"] > last_day]
        if not len(marks):
            return state, {}
        days, equity = marks["day"], marks["equity"]
        peak = np.maximum(np.maximum.accumulate(equity), last_peak)
        in_breach = equity < peak * (1 - limit)
        is_new_breach = in_breach & ~np.concatenate(([was_in_breach], in_breach[:-1]))
        alerts = {
            "day": days[is_new_breach],
            "equity": equity[is_new_breach],
            "peak": peak[is_new_breach],
        }
        return (int(days[-1]), float(peak[-1]), bool(in_breach[-1])), alerts

    valid_marks_df = feed.where("equity > 0").select(
        "account_id", F.unix_date("mark_date").alias("day"), "equity"
    )
    alerts_df = apply_with_state(
        valid_marks_df,
        "account_id",
        _deduplicate_by_day,
        update_state,
        _ACCOUNT_STATE_FIELDS,
        _ALERT_FIELDS,
    )
    mark_date = F.date_from_unix_date("day")
    drawdown = relative_change("equity", "peak")
    return alerts_df.select(
        "account_id",
        mark_date.alias("mark_date"),
        "equity",
        "peak",
        drawdown.alias("drawdown"),
    )


def live_log_summary(feed: DataFrame, folder: str) -> LiveTable:
    """Overwrite the profit and win-ratio summaries in `folder` after each micro-batch of trade log rows."""
    summaries = LogSummaries(feed.sparkSession, folder)
    writer = for_each_batch(
        overall_summary(feed),
        folder,
        lambda summary_df, _: summaries.replace(summary_df),
        "complete",
    )
    return LiveTable(writer, summaries.read)


def _deduplicate_by_day(marks: Records) -> Records:
    return marks[np.unique(marks["day"], return_index=True)[1]]
