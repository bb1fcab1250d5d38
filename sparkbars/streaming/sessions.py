"""Session bars from a live tick feed, each emitted once, when its session closes.

Spark's session windows keep one small state row per open session, and the watermark determines when no tick can extend
a session any further. Ticks are deduplicated by tick id, which spreads a hot symbol across all tasks, and each task
merges its own ticks into sessions before the shuffle by symbol.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbars.functions.clock import HOUR, MINUTE, interval_start, micros
from sparkbars.operators.sessions import SESSION_GAP
from sparkbars.operators.ticks import filter_priced_ticks, tick_sort_struct
from sparkbars.session import clone_session
from sparkbars.streaming.feeds import read_feed
from sparkbars.streaming.sinks import LiveTable, append_to_file_sink
from sparkbars.streaming.ticks import ALLOWED_DELAY

LANDING_DELAY = HOUR

_LOCAL_MERGE_SETTINGS = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def live_session_closes(
    spark: SparkSession,
    landing: str,
    folder: str,
    gap: timedelta = SESSION_GAP,
    allowed_delay: timedelta = ALLOWED_DELAY,
    landing_delay: timedelta = LANDING_DELAY,
) -> LiveTable:
    """Read ticks from `landing` and append one bar to `folder` for each closed session.

    Sessions match `sessions.session_bars`, applied to the ticks received within `allowed_delay` of their trade time.
    The limit applies in both directions, so a tick timestamped far in the future cannot close a session. A file must
    land less than `landing_delay` after its ticks were received; otherwise Spark drops the ticks behind the watermark
    and counts them in the query progress. A session closes once any symbol trades later than the session's last tick
    by `gap + landing_delay + 2 * allowed_delay`.
    """
    if min(gap, landing_delay) <= timedelta(0) or allowed_delay < timedelta(0):
        raise ValueError(
            "give a positive session gap and landing delay, and an allowed delay that is not negative"
        )
    feed = read_feed(clone_session(spark, _LOCAL_MERGE_SETTINGS), "ticks", landing)
    is_on_time = F.abs(F.unix_micros("received_at") - F.unix_micros("ts")) <= micros(
        allowed_delay
    )
    ticks = filter_priced_ticks(feed.where(is_on_time)).withWatermark(
        "ts", _format_interval(2 * allowed_delay + landing_delay)
    )
    return append_to_file_sink(
        _aggregate_sessions(ticks.dropDuplicates(["tick_id", "ts"]), gap), folder
    )


def _aggregate_sessions(ticks: DataFrame, gap: timedelta) -> DataFrame:
    sessions = ticks.groupBy(
        "symbol", F.session_window("ts", _format_interval(gap))
    ).agg(
        F.min(tick_sort_struct()).alias("first_tick"),
        F.max(tick_sort_struct()).alias("last_tick"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.sum("volume").alias("volume"),
        F.count("*").alias("tick_count"),
    )
    time_columns = interval_start("first_tick.ts", MINUTE).alias("session_open"), F.col(
        "last_tick.ts"
    ).alias("last_ts")
    open_price = F.col("first_tick.price").alias("open")
    close_price = F.col("last_tick.price").alias("close")
    return sessions.select(
        "symbol",
        *time_columns,
        open_price,
        "high",
        "low",
        close_price,
        "volume",
        "tick_count",
    )


def _format_interval(duration: timedelta) -> str:
    return f"{micros(duration)} microseconds"
