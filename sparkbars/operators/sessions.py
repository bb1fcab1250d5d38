"""Gap-based sessionization of ticks, and bars aligned to each session's open.

No trading calendar is needed, so this works for any exchange, half days, and sessions that span midnight. Ticks are
first pre-aggregated in parallel into bars too short to contain a session gap or an interval boundary. The number of
these bars per symbol is bounded by elapsed time, so one window partition per symbol can detect sessions regardless of
tick volume.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkbars.functions.clock import (
    HOUR,
    MINUTE,
    interval_start,
    micros,
    parse_duration,
)
from sparkbars.operators.series import INTRADAY
from sparkbars.operators.ticks import (
    combine_bars,
    finalize_bars,
    filter_priced_ticks,
    ticks_to_partial_bars,
)

SESSION_GAP = 8 * HOUR
WHOLE_SESSION = "1d"
SESSION_INTERVALS = (WHOLE_SESSION, "60m")


def session_bars(
    ticks: DataFrame,
    gap: timedelta = SESSION_GAP,
    intervals: Sequence[str] = SESSION_INTERVALS,
) -> DataFrame:
    """Aggregate priced ticks into one bar per symbol, `bar_interval` and non-empty period, with its `session_open`.

    A tick starts a new session if it occurs strictly more than `gap` after the symbol's previous tick, and the session
    opens at that tick's timestamp truncated to the minute. The interval '1d' covers the whole session. Others, such as
    '60m' or '30s', split it into half-open periods [start, end) aligned to the session open.
    """
    if gap <= timedelta(0) or not intervals:
        raise ValueError("give a positive session gap and at least one interval")
    durations = {
        name: None if name == WHOLE_SESSION else parse_duration(name)
        for name in intervals
    }
    base_interval = timedelta(
        microseconds=math.gcd(
            *map(micros, filter(None, [MINUTE, gap, *durations.values()]))
        )
    )
    base_bars = combine_bars(
        ticks_to_partial_bars(filter_priced_ticks(ticks).distinct(), base_interval)
    )

    idle_micros = F.unix_micros("first_tick.ts") - F.unix_micros(
        INTRADAY.previous("last_tick.ts")
    )
    session_start_ts = F.when(
        F.coalesce(idle_micros > micros(gap), F.lit(True)), F.col("first_tick.ts")
    )
    sessionized = (
        base_bars.withColumn("session", session_start_ts)
        .withColumn("session", F.max("session").over(INTRADAY.so_far))
        .withColumn("session_open", interval_start("session", MINUTE))
    )
    periods = [
        F.struct(F.lit(name), _period_start(duration).alias("start"))
        for name, duration in durations.items()
    ]
    period_cols = F.inline(F.array(*periods)).alias("bar_interval", "bar_start")
    exploded = sessionized.select(*sessionized.drop("bar_start").columns, period_cols)
    bars = finalize_bars(
        combine_bars(exploded, "bar_interval", "session", "session_open"),
        "bar_interval",
        "session_open",
    )
    return bars.select(
        *dict.fromkeys(["symbol", "bar_interval", "bar_start", *bars.columns])
    )


def _period_start(duration: timedelta | None) -> Column:
    if duration is None:
        return F.col("session_open")
    start_micros = F.unix_micros("bar_start")
    return F.timestamp_micros(
        start_micros - (start_micros - F.unix_micros("session_open")) % micros(duration)
    )
