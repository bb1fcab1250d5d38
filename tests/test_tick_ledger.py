"""Tests that the tick ledger matches a single-pass backtest of each series, regardless of how it is sliced."""

from __future__ import annotations

import dataclasses
import math
import random
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from sparkbars.cli import main
from sparkbars.operators.backtests import basic_backtest
from sparkbars.operators.bars import number_bars
from sparkbars.operators.series import Series
from sparkbars.operators.signals import with_basic_signals
from sparkbars.operators.slicing import Slices
from sparkbars.operators.tick_ledger import (
    TICK_LEDGER_COLUMNS,
    decisive_bars,
    decisive_bars_with_price_exits,
    backtest_ticks,
)
from sparkbars.operators.ticks import TICKS, filter_priced_ticks
from sparkbars.settings import BASIC_RULES, DEFAULT_THRESHOLDS, Thresholds
from sparkbars.sources.scratch import checkpoint_reliably
from sparkbars.sources.stored_table import read_versioned_table
from sparkbars.sources.tables import SCHEMAS, load_table
from tests.builders import table
from tests.comparing import collect_column

RULES_WITH_COSTS = dataclasses.replace(
    BASIC_RULES, position_fraction=0.3, fee_rate=0.001, slippage=0.002
)

# Capital is about the price of one share, so many signals are skipped for insufficient cash.
LOW_CAPITAL_RULES = dataclasses.replace(BASIC_RULES, capital=98.0)

RULES_WITH_RISK_EXITS = dataclasses.replace(
    RULES_WITH_COSTS, stop_loss=0.004, take_profit=0.015
)


@pytest.fixture(scope="module")
def ticks(spark):
    """Generate three ticks per second with prices oscillating around 100, duplicating 10% of the rows."""
    rng = random.Random(4)
    start = datetime(2024, 9, 13, tzinfo=UTC)
    rows = []
    for symbol, num_ticks in (("HOT", 12_000), ("WARM", 3_000), ("COLD", 40)):
        for i in range(num_ticks):
            price = round(
                100 + 9 * math.sin(i / 70) + 2 * math.sin(i / 6) + rng.gauss(0, 0.1), 1
            )
            rows.append(
                (len(rows), symbol, start + timedelta(seconds=i // 3), price, 1, start)
            )
    return checkpoint_reliably(
        table(spark, rng.sample(rows, len(rows)) + rows[::10], SCHEMAS["ticks"])
    )


def ticks_to_bars(ticks_df):
    return number_bars(
        filter_priced_ticks(ticks_df).distinct().withColumnRenamed("price", "close"),
        TICKS,
    )


@pytest.mark.parametrize(
    ("partitions", "min_slice_rows", "thresholds", "rules"),
    [
        (8, 100_000, DEFAULT_THRESHOLDS, BASIC_RULES),
        (8, 100, DEFAULT_THRESHOLDS, LOW_CAPITAL_RULES),
        (
            8,
            1000,
            Thresholds(rsi_oversold=45, sma_short=3, sma_long=8),
            RULES_WITH_COSTS,
        ),
        (150, 1, DEFAULT_THRESHOLDS, BASIC_RULES),
        (30, 1, Thresholds(rsi_oversold=45), RULES_WITH_RISK_EXITS),
        (
            8,
            100,
            DEFAULT_THRESHOLDS,
            dataclasses.replace(LOW_CAPITAL_RULES, stop_loss=0.0),
        ),
    ],
)
def test_sliced_backtest_matches_single_pass(
    ticks, set_conf, partitions, min_slice_rows, thresholds, rules
):
    single_pass_df = basic_backtest(
        ticks_to_bars(ticks), TICKS, thresholds, rules
    ).trades()
    expected = single_pass_df.select(*TICK_LEDGER_COLUMNS, "exit_reason").collect()
    set_conf("spark.sql.shuffle.partitions", partitions)
    assert sorted(
        backtest_ticks(ticks, thresholds, rules, min_slice_rows).collect()
    ) == sorted(expected)
    assert len(expected) > 50
    reasons = {trade.exit_reason for trade in expected}
    assert ("stop" in reasons, "take" in reasons) == (
        rules.stop_loss is not None,
        rules.take_profit is not None,
    )


def test_lookback_overlap_spans_multiple_short_slices(spark):
    df = spark.range(1, 201).select(
        F.lit("key").alias("key"), "id", F.col("id").alias("value")
    )
    sliced_df = Slices.plan(
        df, Series(("key",), ("id",)), min_slice_rows=3
    ).assign_with_lead_in(df, "value", 20)
    slices = sliced_df.toArrow().to_pandas().sort_values("bar_no").groupby("slice")
    assert len(slices) > 15
    for _, slice_pdf in slices:
        non_overlap = slice_pdf["value"][~slice_pdf["is_overlap"]]
        assert slice_pdf["value"].tolist() == list(
            range(max(non_overlap.min() - 20, 1), non_overlap.max() + 1)
        )
        assert slice_pdf["bar_no"].tolist() == list(range(1, len(slice_pdf) + 1))


def get_retained_positions(spark, filter_fn, bar_specs):
    """Return the bar indices kept by `filter_fn`. Each spec is b (buy), x (exit) or - (neither) plus a price, e.g. b9."""
    rows = [
        (0, i, float(price), float(kind == "b"), kind == "x")
        for i, (kind, price) in enumerate(bar_specs)
    ]
    signals_df = table(
        spark,
        rows,
        "key int, bar_no int, close double, signal double, exit_flag boolean",
    )
    return collect_column(
        filter_fn(signals_df, Series(("key",), ("bar_no",))), "bar_no", "bar_no"
    )


def test_pruning_keeps_only_first_exits_and_successively_cheaper_signals(spark):
    assert get_retained_positions(
        spark, decisive_bars, "x5 x5 b9 b9 -1 b8 b9 x1 -1 x1 b9".split()
    ) == [0, 2, 5, 7, 10]


def test_pruning_with_price_exits_keeps_all_signals_and_subsequent_new_lows_and_highs(
    spark,
):
    bar_specs = "-5 -5 -4 b5 b5 -5 -6 -4 -5 x5 -1 x9 b3 -3 -2".split()
    assert get_retained_positions(spark, decisive_bars_with_price_exits, bar_specs) == [
        0,
        2,
        3,
        4,
        6,
        7,
        9,
        12,
        14,
    ]


def test_most_sample_ticks_are_pruned_before_sequential_step(spark, data_dir):
    ticks_df = load_table(spark, data_dir, "ticks")
    assert (
        decisive_bars(with_basic_signals(ticks_to_bars(ticks_df), TICKS), TICKS).count()
        < ticks_df.count() / 15
    )


def test_rejects_stop_loss_above_entry_price(ticks):
    with pytest.raises(ValueError, match="stop loss"):
        backtest_ticks(ticks, rules=dataclasses.replace(BASIC_RULES, stop_loss=-0.01))


def test_cli_accepts_capital_and_take_profit(spark, ticks, tmp_path):
    ticks.write.parquet(f"{tmp_path}/ticks.parquet")
    options = ["--capital", "150", "--take-profit", "0.001"]
    main(
        [
            "tick-backtest",
            "--data-dir",
            str(tmp_path),
            "--output",
            str(tmp_path),
            *options,
        ]
    )
    ledger_df = read_versioned_table(spark, f"{tmp_path}/ledger")
    assert collect_column(ledger_df.where("seq = 1"), "shares") == [
        1,
        1,
    ] and "take" in collect_column(ledger_df, "exit_reason")
