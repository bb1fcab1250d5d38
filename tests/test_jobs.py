"""Tests for job outputs and idempotent reruns after an interruption."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F
from sparkbars.jobs.daily_run import run_daily
from sparkbars.jobs.merges import BarStore, FeatureStore, TradeStore
from sparkbars.jobs.risk_report import report_holdings_risk
from sparkbars.jobs.trade_logging import TradeLog, log_folder_trades
from sparkbars.operators.bars import BAR_KEY, build_daily_series
from sparkbars.operators.indicators import FEATURES, with_features
from sparkbars.operators.trade_log import overall_summary
from sparkbars.operators.trades import with_pnl
from sparkbars.plans.inputs import restore_bar_folder
from sparkbars.plans.sql import load_query_sql
from sparkbars.sources.stored_table import read_versioned_table
from sparkbars.sources.tables import SCHEMAS, load_table
from tests.builders import day, make_multi_symbol_bars, table
from tests.comparing import (
    assert_same_rows,
    collect_column,
    list_partition_folders,
    get_executed_plan,
    run_sql,
)
from tests.odd_tables import DAYS


@pytest.fixture(scope="module")
def landed(spark, odd_dir):
    return load_table(spark, odd_dir, "daily_bars")


@pytest.fixture(scope="module")
def bar_folder(spark, odd_dir):
    return restore_bar_folder(spark, odd_dir)


def read_folder_contents(folder):
    return {path.name: path.read_text() for path in folder.iterdir()}


def test_hedge_reduces_account_risk_but_not_undiversified_risk(spark, tmp_path):
    """Returns over the last four dates are -10%, +10%, -20% and 0 for A, and -5%, +5%, -10% and 0 for B."""
    bars = make_multi_symbol_bars(
        spark,
        {
            "A": [500.0, 100.0, 90.0, 99.0, 79.2, 79.2],
            "B": [1.0, 100.0, 95.0, 99.75, 89.775],
        },
    )
    accounts = table(
        spark, [(1, 0.0, 0.5, 1705.75), (2, 0.0, 0.5, None)], SCHEMAS["accounts"]
    )
    holdings = table(
        spark,
        [(1, "A", 10, None), (1, "B", -10, None), (2, "UNKNOWN", 5, None)],
        SCHEMAS["holdings"],
    )
    report = report_holdings_risk(
        accounts, holdings, bars, str(tmp_path), lookback=4, confidence=0.5
    )
    hedged, empty = report.orderBy("account_id").collect()
    tail_pnl = [-158.4 + 89.775, -79.2 + 44.8875]
    assert tuple(hedged) == pytest.approx(
        (1, 1600, 792 + 897.75, tail_pnl[1], sum(tail_pnl) / 2, -79.2, 1)
    )
    assert tuple(empty) == (2, None, 0, 0, 0, 0, None) and "var_50" in report.columns
    assert collect_column(
        read_versioned_table(spark, f"{tmp_path}/over_limit"), "symbol"
    ) == ["B"]


def test_resumed_logging_run_reports_previously_appended_rows(
    spark, bar_folder, tmp_path
):
    log = TradeLog(spark, str(tmp_path))
    first_run, rerun = (
        log_folder_trades(spark, bar_folder, log, "run").first() for _ in range(2)
    )
    assert first_run == rerun and first_run.appended_rows == first_run.log_rows > 0


def test_resumed_daily_run_logs_and_alerts_exactly_once(
    spark, odd_dir, landed, tmp_path, monkeypatch
):
    history = load_table(spark, odd_dir, "trade_log")

    def run_job():
        log = TradeLog.starting_from(history, str(tmp_path))
        return run_daily(
            landed,
            ["A.X", "A_X", "_LEAD.X"],
            f"{tmp_path}/bars",
            log,
            str(tmp_path),
            "friday",
            "1y",
        )

    def simulate_interruption(_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(TradeLog, "refresh_summaries", simulate_interruption)
        run_job()
    run_job()
    (summary,) = run_job().where("kind = 'summary'").collect()

    log = TradeLog(spark, str(tmp_path))
    assert summary.trades > 0
    assert log.summaries.read().first().log_rows == history.count() + summary.trades
    assert (
        log.read().select("log_id").distinct().count()
        == history.count() + summary.trades
    )


def test_empty_log_leaves_summaries_unchanged(spark, odd_dir, tmp_path):
    log = TradeLog(spark, str(tmp_path))
    existing_summary = overall_summary(load_table(spark, odd_dir, "trade_log"))
    log.summaries.replace(existing_summary)
    assert log.refresh_summaries().isEmpty()
    assert_same_rows(log.summaries.read(), existing_summary)


def test_bar_upsert_handles_duplicate_and_out_of_order_batches(
    spark, odd_dir, landed, tmp_path
):
    store = BarStore(spark, str(tmp_path))
    for batch_id in (1, 0, 1):
        store.apply(landed.where(F.col("bar_id") % 2 == batch_id))
    assert_same_rows(
        store.read(), run_sql(load_query_sql("upsert_daily_bars"), odd_dir)
    )


def test_incremental_feature_refresh_matches_full_recompute(
    spark, odd_dir, landed, tmp_path
):
    """The first batch ends within the warm-up period; the last updates and deletes bars and is applied twice."""
    fetched_at = F.col("fetched_at")
    store = FeatureStore(spark, str(tmp_path))
    for in_batch in (
        fetched_at < DAYS[8],
        (fetched_at >= DAYS[8]) & (fetched_at < DAYS[392]),
        *[fetched_at >= DAYS[392]] * 2,
    ):
        store.apply(landed.where(in_batch))
    assert_same_rows(
        store.read().select(*BAR_KEY, *FEATURES),
        run_sql(load_query_sql("ml_features"), odd_dir),
    )


def test_refresh_reads_and_rewrites_only_affected_partitions(
    spark, tmp_path, monkeypatch
):
    def make_batch(symbols, days, version=0):
        fetched_at = datetime(2020, 1, 1 + version)
        closes = {
            (f"S{s}", day(n)): 9.0 + (n * n + s + version) % 7
            for s in symbols
            for n in days
        }
        rows = [
            (0, *key, 1.0, 99.0, 1.0, close, 5, fetched_at)
            for key, close in closes.items()
        ]
        return table(spark, rows, SCHEMAS["daily_bars"])

    def apply_and_track_partitions(batch):
        read_paths = []
        parquet = DataFrameReader.parquet
        existing = list_partition_folders(tmp_path / "features")
        with monkeypatch.context() as patch:
            patch.setattr(
                DataFrameReader,
                "parquet",
                lambda self, *paths: read_paths.extend(paths) or parquet(self, *paths),
            )
            store.apply(batch)
        read = [path.rpartition("=")[2] for path in read_paths if "/tails/" not in path]
        written = [
            folder.name.partition("=")[2]
            for folder in list_partition_folders(tmp_path / "features") - existing
        ]
        return (
            {tuple(value.split("-", 1)) for value in partition_values}
            for partition_values in (read, written)
        )

    store = FeatureStore(spark, str(tmp_path), buckets=4)
    batches = [
        make_batch(range(12), range(200)),
        make_batch(range(12), [200, 201]),
        make_batch([3], [70], version=1),
    ]
    store.apply(batches[0])

    read, written = apply_and_track_partitions(batches[1])
    assert {month for _, month in read | written} == {"2001-07-01"} and len(
        written
    ) == 4
    read, written = apply_and_track_partitions(batches[2])
    assert (
        len({bucket for bucket, _ in read | written}) == 1
        and min(month for _, month in written) == "2001-03-01"
    )

    expected = with_features(
        build_daily_series(batches[0].union(batches[1]).union(batches[2]))
    )
    assert_same_rows(
        *(df.select(*BAR_KEY, *FEATURES) for df in (store.read(), expected))
    )


def test_initial_load_writes_features_and_tails_without_extra_shuffle(
    spark, landed, tmp_path, monkeypatch
):
    plans, parquet = {}, DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans[path.split("/")[-2]] = get_executed_plan(writer._df)
        parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    FeatureStore(spark, str(tmp_path), buckets=2).apply(
        landed.where(F.col("fetched_at") < DAYS[8])
    )
    assert (
        "Window" in plans["features"]
        and "Exchange" not in plans["features"].partition("Window")[0]
    )
    assert "Exchange hashpartitioning" not in plans["tails"]
    assert not set(read_versioned_table(spark, f"{tmp_path}/tails").columns) & set(
        FEATURES
    )


def test_trade_exit_merge_handles_duplicate_and_out_of_order_batches(
    spark, odd_dir, tmp_path
):
    exits = load_table(spark, odd_dir, "trade_exits")
    for batch_id in (1, 0, 1):
        store = TradeStore.starting_from(
            load_table(spark, odd_dir, "trades"), str(tmp_path)
        )
        store.apply(exits.where(F.col("exit_id") % 2 == batch_id))

    expected = run_sql(load_query_sql("merge_trade_exits"), odd_dir)
    assert_same_rows(with_pnl(store.read()).select(*expected.column_names), expected)
    rejected_sql = """SELECT DISTINCT exit_id FROM trade_exits
        WHERE exit_date IS NULL OR exit_price IS NULL OR trade_id NOT IN (SELECT trade_id FROM trades)"""
    assert_same_rows(
        read_versioned_table(spark, f"{tmp_path}/rejected_exits").select("exit_id"),
        run_sql(rejected_sql, odd_dir),
    )
