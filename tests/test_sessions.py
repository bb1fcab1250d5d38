"""Tests for gap-based sessionization and bars aligned to the session open."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from sparkbars.cli import main
from sparkbars.functions.clock import MINUTE, micros, format_utc_timestamp
from sparkbars.operators.sessions import session_bars
from sparkbars.operators.ticks import filter_priced_ticks
from sparkbars.sources.stored_table import read_versioned_table
from sparkbars.sources.tables import SCHEMAS, load_table
from tests.builders import table
from tests.comparing import assert_same_rows, collect_column, get_executed_plan


def make_ticks_df(spark, *times):
    timestamps = [
        datetime.fromisoformat(f"2024-09-{time}").replace(tzinfo=UTC) for time in times
    ]
    rows = [
        (tick_id, "S", ts, float(tick_id), 10, ts)
        for tick_id, ts in enumerate(timestamps, 1)
    ]
    return table(spark, rows[::-1] + rows[:1], SCHEMAS["ticks"])


def collect_bar_summaries(bars):
    start = F.substring(format_utc_timestamp("bar_start"), 9, 11)
    return (
        bars.orderBy("bar_interval", "bar_start")
        .select("bar_interval", start, "open", "close", "volume")
        .collect()
    )


def test_session_spans_midnight_and_hourly_bars_align_to_open(spark):
    ticks = make_ticks_df(
        spark,
        "12 22:15:40",
        "12 23:14:59.999999",
        "12 23:15:00",
        "13 00:10:00",
        "13 03:20:00",
    )
    assert collect_bar_summaries(session_bars(ticks)) == [
        ("1d", "12 22:15:00", 1, 5, 50),
        ("60m", "12 22:15:00", 1, 2, 20),
        ("60m", "12 23:15:00", 3, 4, 20),
        ("60m", "13 03:15:00", 5, 5, 10),
    ]


def test_session_ends_only_when_inactivity_exceeds_gap(spark):
    ticks = make_ticks_df(
        spark, "12 01:00:10", "12 01:00:50", "12 09:00:50", "12 17:00:50.000001"
    )
    assert collect_bar_summaries(session_bars(ticks, intervals=["1d"])) == [
        ("1d", "12 01:00:00", 1, 3, 30),
        ("1d", "12 17:00:00", 4, 4, 10),
    ]


def test_supports_sub_minute_intervals(spark):
    ticks = make_ticks_df(
        spark, "12 10:01:20", "12 10:01:44", "12 10:01:45", "12 10:02:29", "12 10:02:30"
    )
    assert collect_column(
        session_bars(ticks, intervals=["45s"]), "tick_count", "bar_start"
    ) == [2, 2, 1]


@pytest.mark.parametrize("seconds", [20, 79, 3600])
def test_sessions_match_spark_session_window(spark, odd_dir, seconds):
    ticks = load_table(spark, odd_dir, "ticks")
    sessions = (
        filter_priced_ticks(ticks)
        .distinct()
        .groupBy("symbol", F.session_window("ts", f"{seconds} seconds"))
    )
    expected = sessions.agg(
        F.date_trunc("minute", F.min("ts")).alias("session_open"),
        F.count("*").alias("tick_count"),
    )
    columns = ["symbol", "session_open", "tick_count"]
    assert_same_rows(
        session_bars(ticks, timedelta(seconds=seconds), ["1d"]).select(columns),
        expected.select(columns),
    )


def test_shifting_tick_timestamps_changes_only_output_timestamps(spark, odd_dir):
    def shift_times(df, *columns):
        return df.withColumns(
            {
                name: F.timestamp_micros(F.unix_micros(name) + micros(97 * MINUTE))
                for name in columns
            }
        )

    ticks = load_table(spark, odd_dir, "ticks")
    assert_same_rows(
        session_bars(shift_times(ticks, "ts")),
        shift_times(session_bars(ticks), "bar_start", "session_open"),
    )


def test_ticks_are_aggregated_by_minute_before_shuffle_by_symbol(spark, data_dir):
    shuffles = get_executed_plan(
        session_bars(load_table(spark, data_dir, "ticks"))
    ).split("Exchange hashpartitioning(")[1:]
    assert [shuffle.partition(")")[0].count("#") for shuffle in shuffles] == [1, 2, 5]


def test_cli_accepts_gap_and_intervals(spark, tmp_path):
    make_ticks_df(spark, "12 09:00:00", "12 09:20:00", "12 13:05:00").write.parquet(
        f"{tmp_path}/ticks.parquet"
    )
    options = ["--gap", "1h", "--intervals", "15m,2h"]
    main(
        [
            "session-bars",
            "--data-dir",
            str(tmp_path),
            "--output",
            f"{tmp_path}/bars",
            *options,
        ]
    )
    starts = [
        start[3:8]
        for _, start, *_ in collect_bar_summaries(
            read_versioned_table(spark, f"{tmp_path}/bars")
        )
    ]
    assert starts == ["09:00", "09:15", "13:05", "09:00", "13:05"]


@pytest.mark.parametrize(
    "settings", [{"gap": timedelta(0)}, {"intervals": []}, {"intervals": ["0m"]}]
)
def test_rejects_invalid_settings(spark, settings):
    with pytest.raises(ValueError):
        session_bars(make_ticks_df(spark), **settings)
