"""Tests that series rules receive the expected inputs and that their trades match a reference implementation."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PythonException

from sparkbars.cli import main
from sparkbars.operators import indicators
from sparkbars.operators.backtests import multifactor_backtest, backtest_signal_rule
from sparkbars.operators.ledger import SizingRule
from sparkbars.operators.series import DAILY
from sparkbars.operators.series_rules import (
    SeriesRule,
    detect_lookahead_bias,
    trailing_stop_rule,
    with_series_signals,
)
from sparkbars.operators.signals import with_custom_signals, with_exit_signals
from sparkbars.plans.inputs import load_series
from sparkbars.settings import Thresholds
from sparkbars.sources.stored_table import read_versioned_table
from tests.builders import make_bars, day, make_multi_symbol_bars
from tests.comparing import assert_same_rows, collect_column, get_executed_plan
from tests.odd_tables import random_bars

RULE_FILE_SOURCE = """
def cooled_breakout(bars):
    '''Buy each new high, but never within ten bars of this rule's own last signal.'''
    signals, peak, last = [], 0.0, -10
    for number, close in enumerate(bars["close"]):
        signals.append(close > peak and number - last >= 10)
        peak, last = max(peak, close), number if signals[-1] else last
    return signals


def trending(bars):
    return bars["strong_trend"] & bars["above_band"]
"""


@pytest.fixture(scope="module")
def market(spark):
    rng = random.Random(11)
    lengths = {"A": 400, "B": 250, "C": 13, "D": 1}
    return make_multi_symbol_bars(
        spark,
        {
            symbol: [bar[3] for bar in random_bars(rng, n)]
            for symbol, n in lengths.items()
        },
    )


def reference_trades(bars, signals):
    cash, shares, entry_price = 1e6, 0, 0.0
    for bar, signal in zip(bars.itertuples(), signals):
        if shares and (
            bar.close < entry_price * 0.95
            or bar.close > entry_price * 1.1
            or bar.overbought
            or bar.bearish
        ):
            yield bar.symbol, bar.bar_date, "SELL", shares
            cash, shares = cash + shares * bar.close, 0
        if signal and not shares:
            shares = int(cash * 0.2 / bar.close)
            entry_price = bar.close
            cash -= shares * entry_price
            yield bar.symbol, bar.bar_date, "BUY", shares


def test_stateful_rule_matches_reference_trades(market, set_conf):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    exec(RULE_FILE_SOURCE, rules := {})
    flagged_bars = (
        with_exit_signals(market)
        .toArrow()
        .to_pandas()
        .sort_values(["symbol", "bar_no"])
    )
    expected = [
        trade
        for _, bars in flagged_bars.groupby("symbol")
        for trade in reference_trades(bars, rules["cooled_breakout"](bars))
    ]
    trades = backtest_signal_rule(
        market, SeriesRule(rules["cooled_breakout"], ["close"])
    ).trades()
    assert (
        trades.orderBy("symbol", "seq")
        .select("symbol", "bar_date", "action", "shares")
        .collect()
        == expected
    )
    assert len(expected) > 20


def test_trailing_stop_ratchets_and_reverses_direction(spark):
    closes = [10.0] * 14 + [9.0, 9.5, 12.0, 13.0, 12.5, 11.0]
    bars = pd.DataFrame(
        {
            "close": closes,
            "atr": [0.5] * 19 + [np.nan],
            "strong_trend": [True] * 18 + [False, True],
        }
    )
    result = trailing_stop_rule().signals(bars)
    assert result["line"].tolist()[13:19] == [11.0, 10.0, 10.0, 11.0, 12.0, 12.0]
    assert np.flatnonzero(result["signal"]).tolist() == [16, 17]


def test_rule_receives_all_indicators_with_given_settings_by_default(market):
    settings = Thresholds(
        rsi_oversold=55, sma_short=10, band_length=7, adx_threshold=40
    )

    def echo_inputs(bars):
        echoed_columns = {
            f"seen_{name}": bars[name]
            for name in ("bb_upper", "strong_trend", "sma_10")
        }
        return bars.assign(**echoed_columns, weekday=bars.index.dayofweek)

    outputs = (
        "seen_bb_upper double",
        "seen_strong_trend boolean",
        "seen_sma_10 double",
        "weekday int",
    )
    actual = with_series_signals(
        market, SeriesRule(echo_inputs, outputs=outputs), DAILY, settings
    )
    expected = indicators.with_trend_strength(
        multifactor_backtest(market, DAILY, settings).bars, strong=40
    )
    expected = indicators.add_indicators(
        expected, DAILY, indicators.bollinger(7)
    ).selectExpr(
        "symbol",
        "bar_no",
        "signal",
        *(f"{name} AS seen_{name}" for name in ("bb_upper", "strong_trend", "sma_10")),
        "weekday(bar_date) AS weekday",
    )
    assert_same_rows(actual.select(expected.columns), expected)


def test_rule_outputs_can_be_used_for_position_sizing(spark):
    rule = SeriesRule(
        lambda bars: bars.assign(signal=[np.nan, 1, 0], lot=[1, 7, 9]),
        ["close"],
        ["lot int"],
    )
    sizing = SizingRule(["lot", "atr"], lambda cash, lot, atr: lot + atr)
    assert collect_column(
        backtest_signal_rule(make_bars(spark, [5.0] * 3), rule, sizing=sizing).trades(),
        "shares",
    ) == [7]


@pytest.mark.parametrize(
    ("signals", "complaint"),
    [
        (lambda bars: [1.0], "for each of the 3 bars"),
        (lambda bars: bars.assign(Signal=1.0), "must give"),
        (lambda bars: bars["close"].sort_values(), "in their order"),
    ],
)
def test_rejects_signals_with_wrong_length_columns_or_order(spark, signals, complaint):
    with pytest.raises(PythonException, match=complaint):
        with_series_signals(
            make_bars(spark, [3.0, 1.0, 2.0]), SeriesRule(signals, ["close"])
        ).collect()


def test_detects_lookahead_bias(spark, market):
    lookahead_rule = SeriesRule(
        lambda bars: bars["close"].shift(-1) > bars["close"], ["close"]
    )
    assert detect_lookahead_bias(
        make_bars(spark, [1.0, 2.0, 3.0, 4.0]), lookahead_rule
    ).collect() == [("S", day(1), 1.0, 0.0)]
    assert detect_lookahead_bias(market, trailing_stop_rule()).isEmpty()


def test_rule_can_be_called_as_sql_udtf(spark):
    bars = make_multi_symbol_bars(spark, {"A": [1.0, 3.0, 2.0], "B": [5.0, 4.0]})
    spark.udtf.register(
        "running_peak",
        SeriesRule(lambda bars: bars["close"].cummax()).table_function(bars.schema),
    )
    result = spark.sql(
        "SELECT * FROM running_peak(TABLE({bars}) PARTITION BY symbol ORDER BY bar_date)",
        bars=bars,
    )
    assert collect_column(result, "signal", "symbol", "bar_date") == [1, 3, 3, 5, 5]


def test_indicators_rule_and_ledger_share_one_shuffle_by_symbol(spark, data_dir):
    plan = get_executed_plan(
        backtest_signal_rule(
            load_series(spark, data_dir), trailing_stop_rule()
        ).trades()
    )
    assert plan.count("Exchange") == 2 and "_turnover" not in plan


def test_cli_loads_rule_and_forwards_settings(spark, odd_dir, tmp_path):
    (tmp_path / "rules.py").write_text(RULE_FILE_SOURCE)
    options = [
        "--rule",
        f"{tmp_path}/rules.py:trending",
        "--band-length",
        "9",
        "--adx-threshold",
        "35",
    ]
    main(
        ["series-backtest", "--data-dir", odd_dir, "--output", str(tmp_path), *options]
    )

    exec(RULE_FILE_SOURCE, rules := {})
    settings = Thresholds(band_length=9, adx_threshold=35)
    signals = with_custom_signals(
        load_series(spark, odd_dir), rules["trending"], DAILY, settings
    ).where("signal = 1")
    first_buys = (
        read_versioned_table(spark, f"{tmp_path}/ledger")
        .where("seq = 1")
        .select("symbol", "bar_date")
        .collect()
    )
    assert first_buys and dict(first_buys) == dict(
        signals.groupBy("symbol").agg({"bar_date": "min"}).collect()
    )
