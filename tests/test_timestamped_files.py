"""CSV files with times of day and quoted fields. The corrupted text here is made up for the tests."""

from __future__ import annotations

import csv
import io
import random
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from sparkbars.cli import main
from sparkbars.functions.parsing import parse_iso_instant, split_quoted
from sparkbars.jobs.timestamped_backtests import run_timestamped_backtest
from sparkbars.operators.backtests import basic_backtest
from sparkbars.operators.bars import number_bars
from sparkbars.operators.series import INTRADAY
from sparkbars.operators.ticks import interval_bars
from sparkbars.settings import BENCHMARK_SYMBOL, Thresholds, TradingRules
from sparkbars.sources.stored_table import read_versioned_table
from sparkbars.sources.tables import load_table
from tests.builders import table
from tests.comparing import assert_same_rows

VALID_TIMESTAMPS = {
    "2024-02-29": "2024-02-29 00:00",
    "2024-01-02 09:15:00": "2024-01-02 09:15",
    "2024-01-02T09:15:00Z": "2024-01-02 09:15",
    "2024-01-02 03:00:00+05:30": "2024-01-01 21:30",
    "2024-01-02T23:59:59.1234569-01:00": "2024-01-03 00:59:59.123456",
    "1969-12-31 23:59:59.5": "1969-12-31 23:59:59.500",
}
INVALID_TIMESTAMPS = (
    *(
        "2023-02-29",
        "0000-01-01",
        "2024-1-2",
        " 2024-01-02",
        "2024-01-02Z",
        "2024-01-02 ",
        "2024-01-02\n",
        "now",
        None,
    ),
    *(
        f"2024-01-02 {time}"
        for time in (
            "09:15",
            "9:15:00",
            "24:00:00",
            "09:60:00",
            "09:15:60",
            "09:15:00.",
        )
    ),
    *(
        f"2024-01-02 09:15:00{zone}"
        for zone in ("z", " UTC", "+05", "+0530", "+05:60", "+25:00")
    ),
)


def applied(spark, column_fn, texts):
    df = table(spark, list(enumerate(texts)), "number int, text string").orderBy(
        "number"
    )
    return df.select(column_fn(F.col("text"))).toArrow()[0].to_pylist()


def test_timestamps_are_parsed_strictly_to_utc(spark):
    expected = [
        datetime.fromisoformat(text).replace(tzinfo=UTC)
        for text in VALID_TIMESTAMPS.values()
    ]
    assert applied(
        spark, parse_iso_instant, [*VALID_TIMESTAMPS, *INVALID_TIMESTAMPS]
    ) == expected + [None] * len(INVALID_TIMESTAMPS)


def test_split_quoted_round_trips_csv_writer_output(spark):
    rng, buffer = random.Random(1), io.StringIO()
    rows = [
        [
            "".join(rng.choices('a,"" é', k=rng.randrange(5)))
            for _ in range(rng.randint(2, 5))
        ]
        for _ in range(500)
    ]
    rows.append(['long",' * 100_000, "after"])
    for row in rows:
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        ).writerow(row)
    assert applied(spark, split_quoted, buffer.getvalue().splitlines()) == rows


def test_malformed_quotes_are_literal_and_do_not_merge_fields(spark):
    cases = {
        '"open,1,2': ['"open', "1", "2"],
        '5" disk,"a"b,",': ['5" disk', '"a"b', '"', ""],
    }
    assert applied(spark, split_quoted, cases) == list(cases.values())


def test_backtest_of_ingested_intraday_files_matches_source_bars(
    spark, data_dir, tmp_path
):
    folder_args = ["--bar-folder", f"{tmp_path}/bars"]
    main(
        [
            "ingest",
            "--data-dir",
            data_dir,
            *folder_args,
            "--tickers",
            BENCHMARK_SYMBOL,
            "--interval",
            "1m",
        ]
    )
    main(
        [
            "timestamped-backtest",
            *folder_args,
            "--output",
            str(tmp_path),
            "--strategies",
            "basic",
            "--rsi-oversold",
            "45",
        ]
    )

    bars_df = interval_bars(
        load_table(spark, data_dir, "ticks").where(F.col("symbol") == BENCHMARK_SYMBOL)
    )
    expected_df = basic_backtest(
        number_bars(bars_df, INTRADAY), INTRADAY, Thresholds(rsi_oversold=45)
    ).trades()
    columns = ["seq", "ts", "action", "price", "shares", "pnl"]
    ledger_df = read_versioned_table(spark, f"{tmp_path}/ledger").select(columns)
    assert_same_rows(
        ledger_df, expected_df.withColumnRenamed("bar_start", "ts").select(columns)
    )
    assert ledger_df.count() > 10


def test_custom_rule_receives_time_ordered_series_per_file(spark, tmp_path):
    (rules_file := tmp_path / "rules.py").write_text(
        "def first_rise_of_the_day(bars):\n"
        "    days = bars.index.tz_convert('UTC').date\n"
        "    rises = bars['close'] > bars['close'].groupby(days).transform('first')\n"
        "    return rises & (rises.groupby(days).cumsum() == 1)\n"
    )
    (folder := tmp_path / "bars").mkdir()
    timestamps = [
        f"2024-01-0{day}T09:{minute}:00Z"
        for day in (2, 3)
        for minute in (15, 20, 25, 30)
    ]
    for name, closes in {
        "A": [10, 9, 11, 10, 10, 12, 14, 15],
        "B": [9, 8, 7, 6, 5, 4, 3, 6],
    }.items():
        lines = [f'"{ts}",{close},1' for ts, close in zip(timestamps, closes)]
        (folder / f"{name}.csv").write_text(
            "\n".join(["Datetime,Close,Volume", *lines[::-1]])
        )

    custom_rule = f"{rules_file}:first_rise_of_the_day"
    options = [
        "--bar-folder",
        str(folder),
        "--output",
        str(tmp_path),
        "--strategies",
        f"basic,{custom_rule}",
    ]
    main(["timestamped-backtest", *options])
    ledger_df = read_versioned_table(spark, f"{tmp_path}/ledger").orderBy(
        "file_name", "seq"
    )
    assert ledger_df.select(
        "file_name", "strategy", "price", "exit_reason"
    ).collect() == [
        ("A.csv", custom_rule, 11, None),
        ("A.csv", custom_rule, 10, "stop"),
        ("A.csv", custom_rule, 12, None),
        ("A.csv", custom_rule, 14, "take"),
        ("B.csv", custom_rule, 6, None),
    ]
    assert read_versioned_table(spark, f"{tmp_path}/results").count() == 4


def test_reports_files_without_valid_bars_and_backtests_the_rest(spark, tmp_path):
    files = {
        "GOOD.csv": "Datetime,Close,Volume\n2024-01-02 09:15:00,5,1\n",
        "US_DATES.csv": "Date,Close,Volume\n01/02/2024,5,1\n01/03/2024,5,1\n",
        "GROUPED.csv": 'Date,Close,Volume\n2024-01-02,"1,234.5",1\n',
        "EMPTY.csv": "",
        "notes.txt": "no bars",
    }
    (folder := tmp_path / "bars").mkdir()
    for name, text in files.items():
        (folder / name).write_text(text)
    backtest = run_timestamped_backtest(
        spark, str(folder), str(tmp_path), {"multifactor": TradingRules(capital=70)}
    )
    assert backtest.results.select("file_name", "bars", "final_value").collect() == [
        ("GOOD.csv", 1, 70.0)
    ]
    assert sorted(backtest.files_without_bars.collect()) == [
        ("EMPTY.csv", 0, 0, 0, 0),
        ("GROUPED.csv", 0, 0, 1, 0),
        ("US_DATES.csv", 0, 2, 0, 0),
    ]


def test_daily_backtest_warns_when_no_daily_bars_are_found(spark, tmp_path):
    (folder := tmp_path / "bars").mkdir()
    (folder / "A.csv").write_text("Datetime,Close,Volume\n2024-01-02 09:15:00,5,1\n")
    with pytest.warns(UserWarning, match="timestamped-backtest"):
        main(["basic-backtest", "--bar-folder", str(folder), "--output", str(tmp_path)])


def test_unknown_strategy_error_lists_available_strategies(spark, tmp_path):
    with pytest.raises(ValueError, match="basic, multifactor"):
        run_timestamped_backtest(spark, str(tmp_path), str(tmp_path), ["momentum"])
