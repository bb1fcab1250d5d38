"""Tests that a stream seeded from stored history matches a stream that replays the full history."""

from __future__ import annotations

import shutil
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from sparkbars.cli import main
from sparkbars.jobs.live_alerts import start_alert_stream, store_history
from sparkbars.operators.backtests import RISK_LEDGER_COLUMNS, backtest_signal_rule
from sparkbars.operators.bars import BAR_KEY, build_daily_series
from sparkbars.operators.indicators import FEATURES, with_features
from sparkbars.settings import Thresholds
from sparkbars.sources.tables import SCHEMAS, load_table
from sparkbars.streaming.bars import live_buy_alerts, live_indicators, live_ledger
from sparkbars.streaming.feeds import (
    FeedReplay,
    run_available_now,
    run_replays,
    read_feed,
)
from sparkbars.streaming.keyed_state import seeding_session
from sparkbars.streaming.sinks import append_to_file_sink
from tests.builders import day, table
from tests.comparing import assert_same_rows, collect_column
from tests.odd_tables import DAYS

# A long rally followed by a slow decline, so the series is oversold in an uptrend from bar 73 onward.
CLOSES = [100.0 + 3 * i for i in range(60)] + [276.0 - i for i in range(20)]
FIRST_ALERT_DAY = 72


def make_bar_row(day_index, close, symbol="S", version=0):
    return (
        1000 * version + day_index,
        symbol,
        day(day_index),
        close,
        close,
        close,
        close,
        1,
        datetime(2020, 1, 1 + version),
    )


def make_daily_bars_df(spark, rows):
    return table(spark, rows, SCHEMAS["daily_bars"])


def make_initial_bars_df(spark, num_bars):
    return make_daily_bars_df(
        spark, [make_bar_row(i, close) for i, close in enumerate(CLOSES[:num_bars])]
    )


def test_first_streamed_bar_can_alert_and_restart_ignores_history(spark, tmp_path):
    history_dir = f"{tmp_path}/history"
    landing_dir = f"{tmp_path}/landing"
    store_history(make_initial_bars_df(spark, FIRST_ALERT_DAY), history_dir)

    def process_batch(*rows):
        make_daily_bars_df(spark, rows).write.mode("append").parquet(landing_dir)
        sink = start_alert_stream(spark, history_dir, landing_dir, f"{tmp_path}/seeded")
        query = sink.writer.trigger(availableNow=True).start()
        query.awaitTermination()
        assert sum(progress.numInputRows for progress in query.recentProgress) == len(
            rows
        )
        return sink.read()

    assert collect_column(
        process_batch(make_bar_row(FIRST_ALERT_DAY, CLOSES[FIRST_ALERT_DAY])),
        "bar_date",
    ) == [day(FIRST_ALERT_DAY)]
    store_history(make_initial_bars_df(spark, 3), history_dir)
    corrected_bar = make_bar_row(FIRST_ALERT_DAY - 1, 999.0, version=1)
    new_symbol_bar = make_bar_row(5, 1.0, "NEW")
    later_bars = [
        make_bar_row(i, CLOSES[i], version=2)
        for i in range(FIRST_ALERT_DAY, len(CLOSES))
    ]
    seeded_df = process_batch(corrected_bar, new_symbol_bar, *later_bars)

    shutil.copytree(landing_dir, f"{tmp_path}/everything")
    make_initial_bars_df(spark, FIRST_ALERT_DAY).write.mode("append").parquet(
        f"{tmp_path}/everything"
    )
    replay_sink = append_to_file_sink(
        live_buy_alerts(read_feed(spark, "daily_bars", f"{tmp_path}/everything")),
        str(tmp_path),
    )
    run_available_now(replay_sink.writer)
    assert_same_rows(seeded_df, replay_sink.read())
    assert seeded_df.count() == len(CLOSES) - FIRST_ALERT_DAY


@pytest.fixture
def resume(spark, accepted_dir, tmp_path):
    """Return a function that seeds a streaming job with the accepted bars through a cutoff date and streams the rest."""

    def run(job, cutoff_date):
        bars_df = load_table(seeding_session(spark), accepted_dir, "daily_bars")
        bar_replay = FeedReplay(
            bars_df.where(F.col("bar_date") > cutoff_date),
            "daily_bars",
            f"{tmp_path}/feed",
            2,
        )
        history_df = build_daily_series(bars_df.where(F.col("bar_date") <= cutoff_date))
        sink = append_to_file_sink(job(bar_replay.stream, history_df), str(tmp_path))
        run_replays(sink.writer, bar_replay)
        return sink.read()

    return run


@pytest.mark.parametrize("last_day", [DAYS[9], DAYS[360]])
def test_all_features_resume_from_history_during_or_after_warmup(
    spark, accepted_dir, resume, last_day
):
    streamed_df = resume(
        lambda feed, history_df: live_indicators(feed, FEATURES, history=history_df),
        last_day,
    )
    batch_df = with_features(
        build_daily_series(load_table(spark, accepted_dir, "daily_bars"))
    )
    columns = [*BAR_KEY, *FEATURES]
    assert_same_rows(
        streamed_df.select(columns),
        batch_df.where(F.col("bar_date") > last_day).select(columns),
    )


def test_seeded_ledger_starts_flat_with_warmed_up_indicators_and_custom_band_length(
    spark, accepted_dir, resume
):
    thresholds = Thresholds(rsi_oversold=45, band_length=60)
    last_day = DAYS[200]
    streamed_df = resume(
        lambda feed, history_df: live_ledger(feed, thresholds, history=history_df),
        last_day,
    )
    batch_backtest = backtest_signal_rule(
        build_daily_series(load_table(spark, accepted_dir, "daily_bars")),
        lambda bars_df: F.when(bars_df["bar_date"] > last_day, bars_df["signal"]),
        thresholds=thresholds,
    )
    assert_same_rows(streamed_df, batch_backtest.trades().select(*RISK_LEDGER_COLUMNS))
    assert not streamed_df.isEmpty()


def test_seeding_rejects_non_rocksdb_session_and_leaves_it_unchanged(spark, tmp_path):
    assert seeding_session(spark).conf.get(
        "spark.sql.session.timeZone"
    ) == spark.conf.get("spark.sql.session.timeZone")
    with pytest.raises(ValueError, match="seeding_session"):
        live_buy_alerts(
            read_feed(spark, "daily_bars", str(tmp_path)),
            history=build_daily_series(make_initial_bars_df(spark, 1)),
        )


def test_cli_stores_history_on_first_run(spark, tmp_path):
    make_initial_bars_df(spark, FIRST_ALERT_DAY).write.parquet(
        f"{tmp_path}/daily_bars.parquet"
    )
    make_daily_bars_df(
        spark, [make_bar_row(FIRST_ALERT_DAY, CLOSES[FIRST_ALERT_DAY])]
    ).write.parquet(f"{tmp_path}/landing")
    path_args = [
        "--data-dir",
        str(tmp_path),
        "--landing",
        f"{tmp_path}/landing",
        "--output",
        str(tmp_path),
    ]
    for _ in range(2):
        main(["live-alerts", *path_args])
    assert collect_column(spark.read.parquet(f"{tmp_path}/rows"), "message") == [
        "📈 BUY signal for S at ₹264.00"
    ]
