"""Appending to a large trade log, and repairing a hand-edited one. The spoiled cells are made up for the tests."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from sparkbars.cli import main
from sparkbars.jobs import trade_logging
from sparkbars.jobs.trade_logging import LogSummaries, TradeLog, repair_log
from sparkbars.operators.trade_log import as_log_rows
from sparkbars.sources.stored_table import StoredTable, read_versioned_table
from sparkbars.sources.tables import SCHEMAS
from tests.builders import table
from tests.comparing import collect_column, counting_rows

LEDGER_FIELDS = "symbol string, seq bigint, bar_date date, action string, price double, shares bigint, pnl double"

EDITED_LOG_ROWS = [
    (1, "A", "2024-01-05", "SELL", 10, 2.5, ""),
    (2, "A", " 05/01/2024 ", " sell", 10, 2.5, "#REF!"),
    (3, "A", "2024-01-05", "Sell", 10, 2.5, " 7.5 "),
    (4, "A", "2024-01-05", "SELL", 10, 2.5, "8"),
    (5, "a", "2024-01-05", "SELL", 10, 2.5, "-1"),
    (6, None, "29/02/2024", "buy", 1, 0.0, None),
    (7, None, "2024-02-29", "BUY", 1, -0.0, None),
    (8, "A", "30/02/2024", "ſell", 10, 2.5, "100"),
    (9, "A", "2024-01-05", "SELL", None, 2.5, "100"),
]


def make_buy_ledger(spark, *trades):
    return table(
        spark,
        [(symbol, 1, day, "BUY", 1.0, 1, None) for symbol, day in trades],
        LEDGER_FIELDS,
    )


@pytest.fixture(scope="module")
def large_log(spark, tmp_path_factory):
    """Build a log of 240,000 buys over six months, written in four appends that each span every month."""
    log = TradeLog(spark, str(tmp_path_factory.mktemp("log")))
    for run in range(4):
        trades_df = spark.range(run, 240_000, 4).selectExpr(
            "concat('S', id) AS symbol",
            "1L AS seq",
            "make_date(2024, 1 + id DIV 40000, 15) AS bar_date",
        )
        defaults = {
            "action": F.lit("BUY"),
            "price": F.lit(1.0),
            "shares": F.col("seq"),
            "pnl": F.lit(None).cast("double"),
        }
        log.append(trades_df.withColumns(defaults))
    return log


def test_small_append_reads_only_candidate_row_groups(spark, large_log):
    new_trades = [("NEW", date(2024, month, 15)) for month in range(1, 7)]
    incoming_df = make_buy_ledger(spark, ("S7", date(2024, 1, 15)), *new_trades)
    before_df = large_log.read()
    with counting_rows(spark) as counts:
        assert (
            collect_column(large_log.append_new(incoming_df), "symbol") == ["NEW"] * 6
        )
    assert counts["read"] < before_df.count() / 20
    assert large_log.append_new(incoming_df).isEmpty()
    added_df = large_log.read().exceptAll(before_df)
    assert (
        added_df.count() == 6
        and min(collect_column(added_df, "log_id"))
        > before_df.agg(F.max("log_id")).first()[0]
    )


def test_append_over_probe_limit_reads_only_matching_months(
    spark, large_log, monkeypatch
):
    monkeypatch.setattr(trade_logging, "MAX_PROBED_TRADES", 2)
    incoming_df = make_buy_ledger(
        spark, *((symbol, date(2024, 1, 15)) for symbol in ("S1", "S2", "S50000"))
    )
    with counting_rows(spark) as counts:
        assert collect_column(large_log.append_new(incoming_df), "symbol") == ["S50000"]
    assert 40_000 <= counts["read"] < 41_000


def test_large_single_day_append_does_not_scan_earlier_days(spark, tmp_path):
    log = TradeLog(spark, str(tmp_path))
    batch_size = 2 * trade_logging.MAX_PROBED_TRADES

    def make_daily_trades(day, num_trades):
        return make_buy_ledger(
            spark, *((f"S{i}", date(2024, 1, day)) for i in range(num_trades))
        )

    for day in (2, 3, 4):
        log.append(make_daily_trades(day, batch_size))
    with counting_rows(spark) as counts:
        match_count = log.possible_matches(
            as_log_rows(make_daily_trades(4, batch_size + 1))
        ).count()
    assert counts["read"] == match_count == batch_size
    assert collect_column(
        log.append_new(make_daily_trades(4, batch_size + 1)), "symbol"
    ) == [f"S{batch_size}"]


def test_retry_after_failure_before_write_does_not_lose_or_duplicate_rows(
    spark, tmp_path, monkeypatch
):
    log = TradeLog.starting_from(
        table(spark, EDITED_LOG_ROWS, SCHEMAS["trade_log"]), str(tmp_path)
    )
    incoming_df = make_buy_ledger(spark, ("A", date(2024, 1, 5)))
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(StoredTable, "append")
        log.append_new(incoming_df)
    assert [log.append_new(incoming_df).count() for _ in range(2)] == [1, 0]
    assert (
        log.read().select("log_id").distinct().count()
        == log.read().count()
        == len(EDITED_LOG_ROWS) + 1
    )


def test_append_deduplicates_against_log_stored_as_plain_table(spark, tmp_path):
    StoredTable(spark, f"{tmp_path}/trade_log").append(
        table(spark, EDITED_LOG_ROWS, SCHEMAS["trade_log"])
    )
    log = TradeLog(spark, str(tmp_path))
    sells_df = make_buy_ledger(
        spark, ("A", date(2024, 1, 5)), ("B", date(2024, 1, 5))
    ).withColumn("action", F.lit("SELL"))
    assert collect_column(log.append_new(sells_df), "symbol") == ["B"]
    assert collect_column(log.read().where("log_id > 9"), "symbol") == ["B"]


def test_repair_log_quarantines_duplicate_and_invalid_rows(spark, tmp_path):
    log_df = table(spark, EDITED_LOG_ROWS[::-1], SCHEMAS["trade_log"])
    for _ in range(2):
        audit_df = repair_log(log_df, str(tmp_path))
    assert collect_column(audit_df, "kept_id", "log_id") == [
        3,
        3,
        3,
        3,
        5,
        6,
        6,
        None,
        None,
    ]
    assert collect_column(audit_df, "pnl", "log_id")[:3] == [0.0, None, 7.5]

    repaired_df = read_versioned_table(spark, f"{tmp_path}/repaired_log")
    assert sorted(repaired_df.select("log_id", "trade_date", "action").collect()) == [
        (3, "2024-01-05", "SELL"),
        (5, "2024-01-05", "SELL"),
        (6, "2024-02-29", "BUY"),
    ]
    reasons = collect_column(
        read_versioned_table(spark, f"{tmp_path}/quarantine"), "reason", "log_id"
    )
    assert reasons == ["repeat"] * 4 + ["bad_trade_date,bad_action", "bad_shares"]
    assert LogSummaries(spark, str(tmp_path)).read().select(
        "total_pnl", "win_ratio"
    ).collect() == [(6.5, 0.5)]
    assert set(
        collect_column(repair_log(repaired_df, f"{tmp_path}/again"), "status")
    ) == {"kept"}


def test_repair_with_no_valid_rows_leaves_summaries_unchanged(spark, tmp_path):
    log = TradeLog.starting_from(
        table(spark, EDITED_LOG_ROWS, SCHEMAS["trade_log"]), f"{tmp_path}/log"
    )
    main(
        [
            "repair-log",
            "--data-dir",
            "unused",
            "--log-folder",
            f"{tmp_path}/log",
            "--output",
            str(tmp_path),
        ]
    )
    repair_log(log.read().where("log_id > 7"), str(tmp_path))
    assert read_versioned_table(spark, f"{tmp_path}/repaired_log").isEmpty()
    assert collect_column(LogSummaries(spark, str(tmp_path)).read(), "log_rows") == [3]
    assert log.read().orderBy("log_id").collect() == EDITED_LOG_ROWS
