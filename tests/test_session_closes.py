"""Tests that streaming sessions are emitted exactly once and match batch output across micro-batches and restarts."""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from sparkbars.cli import main
from sparkbars.functions.clock import MINUTE
from sparkbars.operators.sessions import session_bars
from sparkbars.sources.tables import SCHEMAS
from sparkbars.streaming.feeds import FeedReplay, run_replays
from sparkbars.streaming.sessions import live_session_closes
from tests.builders import table
from tests.comparing import assert_same_rows

EVENING = datetime(2024, 9, 12, 23, 30, tzinfo=UTC)


def make_tick(tick_id, minute, symbol="S", delay=0):
    event_time = EVENING + minute * MINUTE
    return tick_id, symbol, event_time, float(tick_id), 10, event_time + delay * MINUTE


def write_landing_ticks(spark, folder, *ticks):
    table(spark, ticks, SCHEMAS["ticks"]).coalesce(1).write.mode("append").parquet(
        f"{folder}/landing"
    )


def test_streaming_sessions_match_batch_with_duplicate_and_out_of_order_ticks(
    spark, tmp_path
):
    rng, gap = random.Random(4), 4 * MINUTE
    rows = [
        make_tick(i, rng.randrange(400), rng.choice("SST"), rng.randint(-10, 10))
        for i in range(1, 300)
    ]
    replay = FeedReplay(
        table(spark, [*rows, *rows[::3], make_tick(999, 900)], SCHEMAS["ticks"]),
        "ticks",
        str(tmp_path),
    )
    job = live_session_closes(
        spark,
        replay.landing,
        f"{tmp_path}/output",
        gap,
        landing_delay=timedelta(seconds=1),
    )
    run_replays(job.writer, replay)
    expected = session_bars(table(spark, rows, SCHEMAS["ticks"]), gap, ["1d"]).drop(
        "bar_interval", "bar_start"
    )
    assert_same_rows(job.read().drop("last_ts"), expected)


def test_session_waits_for_late_tick_bridging_gap_and_ignores_far_future_timestamp(
    spark, tmp_path
):
    def ingest_and_collect(*ticks):
        write_landing_ticks(spark, tmp_path, *ticks)
        main(
            [
                "live-sessions",
                "--landing",
                f"{tmp_path}/landing",
                "--output",
                f"{tmp_path}/output",
                "--gap",
                "30m",
            ]
        )
        return (
            spark.read.parquet(f"{tmp_path}/output/rows")
            .select("symbol", "open", "close", "tick_count")
            .collect()
        )

    assert (
        ingest_and_collect(
            make_tick(1, 0), make_tick(2, 35), make_tick(3, 9000, delay=-8965)
        )
        == []
    )
    assert (
        ingest_and_collect(
            make_tick(4, 30, delay=10), make_tick(2, 35), make_tick(5, 144, "T")
        )
        == []
    )
    assert ingest_and_collect(make_tick(6, 145, "T")) == [("S", 1, 2, 3)]


def test_hot_symbol_sessions_are_merged_before_shuffle_and_state_is_evicted(
    spark, tmp_path
):
    write_landing_ticks(
        spark,
        tmp_path,
        *(make_tick(i, i / 100) for i in range(1, 3001)),
        make_tick(9999, 2000),
    )
    job = live_session_closes(spark, f"{tmp_path}/landing", f"{tmp_path}/output")
    query = job.writer.trigger(availableNow=True).start()
    query.awaitTermination()

    pre_shuffle_plan = query._jsq.explainInternal(False).partition(
        "Exchange hashpartitioning(symbol"
    )[2]
    assert "MergingSessions" in pre_shuffle_plan
    assert [
        operator.numRowsTotal for operator in query.lastProgress.stateOperators
    ] == [1, 1]
    assert job.read().agg(F.count("*"), F.sum("tick_count")).first() == (1, 3000)


@pytest.mark.parametrize(
    ("setting", "minutes"), [("gap", 0), ("landing_delay", 0), ("allowed_delay", -1)]
)
def test_rejects_invalid_settings(spark, tmp_path, setting, minutes):
    with pytest.raises(ValueError):
        live_session_closes(
            spark, str(tmp_path), str(tmp_path), **{setting: minutes * MINUTE}
        )
