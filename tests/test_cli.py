"""Check that the CLI passes its options through to the jobs."""

from __future__ import annotations

import pytest

from sparkbars.cli import main
from sparkbars.plans.inputs import restore_bar_folder
from sparkbars.sources.stored_table import read_versioned_table


def test_query_writes_table_and_show_prints_it(spark, odd_dir, tmp_path, capsys):
    main(
        [
            "query",
            "--name",
            "trade_pnl",
            "--data-dir",
            odd_dir,
            "--output",
            str(tmp_path),
        ]
    )
    main(["show", "--table", str(tmp_path)])
    assert capsys.readouterr().out.count("is_long") == 2


def test_backtest_runs_on_ingested_files_with_custom_settings(spark, odd_dir, tmp_path):
    bar_folder_args = ["--bar-folder", f"{tmp_path}/bars"]
    main(
        [
            "ingest",
            "--data-dir",
            odd_dir,
            *bar_folder_args,
            "--tickers",
            "A.X,ONE.X",
            "--period",
            "1y",
        ]
    )
    main(
        [
            "backtest",
            *bar_folder_args,
            "--output",
            str(tmp_path),
            "--capital",
            "5000",
            "--rsi-oversold",
            "45.5",
        ]
    )
    assert (
        read_versioned_table(spark, f"{tmp_path}/portfolio").first().total_invested
        == 10_000
    )


def test_basic_backtest_uses_capital_option(spark, odd_dir, tmp_path):
    bar_folder = restore_bar_folder(spark, odd_dir)
    main(
        [
            "basic-backtest",
            "--bar-folder",
            bar_folder,
            "--output",
            str(tmp_path),
            "--capital",
            "900",
        ]
    )
    first_buys = (
        read_versioned_table(spark, f"{tmp_path}/ledger").where("seq = 1").collect()
    )
    assert [buy.cash + buy.shares * buy.price for buy in first_buys] == pytest.approx(
        [900] * max(len(first_buys), 1)
    )


def test_rejects_unknown_query():
    with pytest.raises(SystemExit):
        main(["query", "--name", "nothing", "--data-dir", "in", "--output", "out"])
