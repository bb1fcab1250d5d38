"""Tests that streaming jobs match their batch equivalents regardless of micro-batch boundaries or interruptions."""

from __future__ import annotations

import math
from contextlib import contextmanager
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from sparkbars.operators.bars import BAR_KEY
from sparkbars.operators.indicators import FEATURES
from sparkbars.plans.sql import load_query_sql
from sparkbars.sources.stored_table import StoredTable, read_versioned_table
from sparkbars.sources.tables import SCHEMAS, load_table
from sparkbars.streaming import ticks as live_ticks
from sparkbars.streaming.accounts import live_drawdown_alerts
from sparkbars.streaming.accuracy import live_accuracy
from sparkbars.streaming.bars import live_indicators, live_ledger
from sparkbars.streaming.feeds import (
    FeedReplay,
    run_available_now,
    run_replays,
    read_feed,
)
from sparkbars.streaming.sinks import append_to_file_sink
from sparkbars.streaming.ticks import live_account_values, live_interval_bars
from tests.builders import day, table
from tests.comparing import (
    assert_same_rows,
    collect_column,
    counting_rows,
    list_partition_folders,
    run_sql,
)

LATE_TICKS_SQL = (
    "SELECT DISTINCT * FROM ticks WHERE epoch_us(received_at) - epoch_us(ts) > 600e6"
)


@pytest.fixture
def replay(spark, odd_dir, tmp_path):
    return lambda name, num_batches: FeedReplay(
        load_table(spark, odd_dir, name), name, f"{tmp_path}/{name}", num_batches
    )


@pytest.fixture
def land(spark, tmp_path):
    """Return a function that appends rows to a table's landing directory and returns a stream over that directory."""

    def land_rows(table_name, rows):
        table(spark, rows, SCHEMAS[table_name]).write.mode("append").parquet(
            f"{tmp_path}/{table_name}"
        )
        return read_feed(spark, table_name, f"{tmp_path}/{table_name}")

    return land_rows


def make_tick(tick_id, minute, symbol="S", price=1.0, delay=0):
    event_time = datetime(2024, 9, 13, 10) + timedelta(minutes=minute)
    return tick_id, symbol, event_time, price, 1, event_time + timedelta(minutes=delay)


@contextmanager
def stopping_after_a_write(monkeypatch):
    """Inject a failure right after a micro-batch writes its bars or account values, and expect the query to fail."""
    original_accumulate = StoredTable.accumulate

    def write_then_fail(target_table, *args):
        original_accumulate(target_table, *args)
        if target_table.path.endswith(("bars", "account_values")):
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StoredTable, "accumulate", write_then_fail)
        yield


def test_late_file_does_not_drop_or_double_count_ticks(spark, land, tmp_path):
    late_tick = make_tick(4, -90, delay=11)
    for ticks in (
        [make_tick(1, 0)],
        [make_tick(2, 30)],
        [make_tick(3, 5), make_tick(1, 0), late_tick],
        [late_tick],
    ):
        sink = live_interval_bars(land("ticks", ticks), str(tmp_path))
        run_available_now(sink.writer)
    assert collect_column(sink.read(), "tick_count") == [1, 1, 1]
    assert collect_column(
        read_versioned_table(spark, f"{tmp_path}/late_ticks"), "tick_id"
    ) == [4]


def test_rows_read_and_written_per_micro_batch_stay_constant(
    spark, land, tmp_path, monkeypatch
):
    batch_handlers = []
    monkeypatch.setattr(
        live_ticks,
        "for_each_batch",
        lambda feed, folder, handler: batch_handlers.append(handler),
    )
    sink = live_interval_bars(land("ticks", []), str(tmp_path))
    io_counts = []
    for minute in range(30):
        ticks = [
            make_tick(100 * minute + n, minute - n % 2, f"S{n % 10}", delay=n % 2)
            for n in range(100)
        ]
        duplicates = [make_tick(100 * (minute - 1), minute - 1, "S0")] * (minute > 0)
        with counting_rows(spark) as counts:
            batch_handlers[0](
                table(spark, ticks + duplicates, SCHEMAS["ticks"]), minute
            )
        io_counts.append(counts)
    assert (
        all(counts == io_counts[1] for counts in io_counts[1:])
        and io_counts[1]["written"] == 110
    )
    assert sum(collect_column(sink.read(), "tick_count")) == 3000


def test_micro_batch_writes_only_changed_accounts_exactly_once(
    spark, land, tmp_path, monkeypatch
):
    holdings_df = table(
        spark, [(n, f"S{n}", 10, 1.0) for n in range(60)], SCHEMAS["holdings"]
    )
    feed = land("ticks", [make_tick(n, 0, f"S{n}", 2.0) for n in range(60)])
    sink = live_account_values(feed, holdings_df, str(tmp_path))
    run_available_now(sink.writer)

    land("ticks", [make_tick(100 + n, 1, f"S{n}", 5.0) for n in range(30)])
    with stopping_after_a_write(monkeypatch):
        run_available_now(sink.writer)
    run_available_now(sink.writer)
    assert read_versioned_table(spark, f"{tmp_path}/account_values").count() == 60 + 30
    assert (
        collect_column(sink.read(), "unrealized_pnl", "account_id")
        == [40.0] * 30 + [10.0] * 30
    )


def test_outlier_tick_does_not_affect_later_account_values(spark, land, tmp_path):
    outliers = {"A": 1e12, "B": 1e15, "C": math.inf}
    holdings_df = table(
        spark,
        [(n, symbol, 1001, 100.0) for n, symbol in enumerate(outliers)],
        SCHEMAS["holdings"],
    )
    for minute, price in enumerate([100.25, None, 101.37]):
        ticks = [
            make_tick(10 * minute + n, minute, symbol, price or outliers[symbol])
            for n, symbol in enumerate(outliers)
        ]
        sink = live_account_values(land("ticks", ticks), holdings_df, str(tmp_path))
        run_available_now(sink.writer)
    assert collect_column(sink.read(), "market_value") == [1001 * 101.37] * 3


def test_new_score_recomputes_only_its_date_and_state_holds_one_bar(
    spark, land, tmp_path
):
    bars = [
        (n, "S", day(n), 1.0, 1.0, 1.0, 1.0 + n, 1, datetime(2020, 1, 1))
        for n in range(70)
    ]
    scores = [(n, "model", "S", day(n), 0.9) for n in range(70)]
    sink = live_accuracy(
        land("model_scores", scores), land("daily_bars", bars), str(tmp_path)
    )
    run_available_now(sink.writer)
    partitions_before = list_partition_folders(tmp_path / "accuracy")

    land(
        "model_scores",
        [(70, "model", "S", day(40), 0.1), (71, "model", "S", day(41), None)],
    )
    run_available_now(sink.writer)
    assert [
        folder.name
        for folder in list_partition_folders(tmp_path / "accuracy") - partitions_before
    ] == ["part=2001-02-01"]
    assert (
        collect_column(sink.read(), "correct", "bar_date") == [1] * 40 + [0] + [1] * 27
    )
    assert collect_column(
        spark.read.format("statestore").load(f"{tmp_path}/checkpoint"), "value"
    ) == [((11_392, 70.0),)]


def test_streaming_features_match_batch_features_for_accepted_bars(
    replay, accepted_dir, tmp_path
):
    bar_replay = replay("daily_bars", 6)
    sink = append_to_file_sink(
        live_indicators(bar_replay.stream, FEATURES), str(tmp_path)
    )
    run_replays(sink.writer, bar_replay)
    assert_same_rows(
        sink.read().select(*BAR_KEY, *FEATURES),
        run_sql(load_query_sql("ml_features"), accepted_dir),
    )


def test_symbol_can_span_multiple_arrow_batches(replay, odd_dir, tmp_path, set_conf):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    bar_replay = replay("daily_bars", 1)
    sink = append_to_file_sink(live_ledger(bar_replay.stream), str(tmp_path))
    run_replays(sink.writer, bar_replay)
    assert_same_rows(
        sink.read(), run_sql(load_query_sql("stream_risk_ledger"), odd_dir)
    )


def test_retry_of_written_but_uncommitted_batch_is_idempotent(
    spark, replay, odd_dir, tmp_path, monkeypatch
):
    tick_replay = replay("ticks", 2)
    sink = live_interval_bars(tick_replay.stream, str(tmp_path))
    with stopping_after_a_write(monkeypatch):
        run_replays(sink.writer, tick_replay)
    run_replays(sink.writer, tick_replay)

    assert_same_rows(
        sink.read(), run_sql(load_query_sql("stream_minute_bars"), odd_dir)
    )
    assert_same_rows(
        read_versioned_table(spark, f"{tmp_path}/late_ticks"),
        run_sql(LATE_TICKS_SQL, odd_dir),
    )


@pytest.mark.parametrize(
    ("name", "job", "query"),
    [
        ("ticks", live_interval_bars, "stream_minute_bars"),
        (
            "equity_marks",
            lambda feed, path: append_to_file_sink(live_drawdown_alerts(feed), path),
            "stream_drawdown_alerts",
        ),
    ],
)
def test_deduplicates_rows_across_micro_batches(
    spark, odd_dir, tmp_path, name, job, query
):
    source_df = load_table(spark, odd_dir, name)
    landing_dir = f"{tmp_path}/landing"
    for _ in range(2):
        source_df.write.mode("append").parquet(landing_dir)
        sink = job(read_feed(spark, name, landing_dir), str(tmp_path))
        run_available_now(sink.writer)
    assert_same_rows(sink.read(), run_sql(load_query_sql(query), odd_dir))


def test_replay_resumes_from_pending_batches(spark, replay, odd_dir, tmp_path):
    assert [replay("trade_log", 2).deliver_next() for _ in range(3)] == [
        True,
        True,
        False,
    ]
    landed_df = spark.read.parquet(f"{tmp_path}/trade_log/landed").drop("delivery")
    assert_same_rows(landed_df, load_table(spark, odd_dir, "trade_log"))
