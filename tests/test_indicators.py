"""Tests for indicators against hand-computed values and on series long enough to overflow a naive closed form."""

from __future__ import annotations

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from sparkbars.operators import indicators
from sparkbars.operators.bars import BAR_KEY, build_daily_series
from sparkbars.operators.series import DAILY
from sparkbars.operators.signals import factor_flags, is_long, is_short
from sparkbars.settings import DEFAULT_THRESHOLDS
from sparkbars.sources.tables import load_table
from tests.builders import make_bars, table
from tests.comparing import assert_same_rows, collect_column
from tests.odd_tables import DAYS, random_bars


def compute_indicator_values(bars, indicator, column):
    return collect_column(
        indicators.add_indicators(bars, DAILY, indicator), column, "bar_no"
    )


def test_simple_and_wilder_rsi_differ(spark):
    bars = make_bars(spark, [10, 12, 11, 13])
    assert compute_indicator_values(
        bars, indicators.simple_rsi(3), "rsi"
    ) == pytest.approx([None, None, 200 / 3, 80])
    assert compute_indicator_values(
        bars, indicators.wilder_rsi(3), "rsi"
    ) == pytest.approx([None, None, 400 / 7, 81.25])


def test_rejects_duplicate_indicator_columns(spark):
    with pytest.raises(ValueError, match="rsi"):
        indicators.add_indicators(
            make_bars(spark, [1]),
            DAILY,
            indicators.simple_rsi(),
            indicators.wilder_rsi(),
        )


def test_flat_series_has_null_simple_rsi_and_wilder_rsi_of_100(spark):
    bars = make_bars(spark, [0.1] * 14)
    assert compute_indicator_values(bars, indicators.simple_rsi(), "rsi")[-1] is None
    assert compute_indicator_values(bars, indicators.wilder_rsi(), "rsi")[-2:] == [
        None,
        100,
    ]


def test_ema_is_seeded_with_first_close(spark):
    bars = make_bars(spark, [10, 12, 14, 12])
    assert compute_indicator_values(bars, indicators.ema(3), "ema_3") == pytest.approx(
        [None, None, 12.5, 12.25]
    )


def test_atr_is_seeded_with_mean_true_range_and_propagates_later_nulls(spark):
    bars = make_bars(
        spark,
        [10] * 6,
        highs=[11, 12, 11.5, 13, None, 11],
        lows=[9, 8, 8.5, 7, None, 9],
    )
    assert compute_indicator_values(
        bars, indicators.average_true_range(3), "atr"
    ) == pytest.approx([0, 0, 3, 4, None, None])


def test_bollinger_bands_use_population_stddev_and_have_zero_width_for_equal_closes(
    spark,
):
    bars = make_bars(spark, [10, 14, 1e9, 0.1, 0.1])
    assert compute_indicator_values(bars, indicators.bollinger(2), "bb_upper")[:2] == [
        None,
        16,
    ]
    assert compute_indicator_values(bars, indicators.bollinger(2), "bb_width")[-1] == 0


def test_unchanged_closes_add_to_on_balance_volume(spark):
    bars = make_bars(spark, [10, 10, 9, 11], volumes=[5, 7, 3, 2])
    assert compute_indicator_values(bars, indicators.on_balance_volume(), "obv") == [
        5,
        12,
        9,
        11,
    ]


def test_vwap_is_null_when_window_has_zero_volume_or_null_price(spark):
    bars = make_bars(
        spark, [3, 3, 6, 9, 9], highs=[3, 3, 6, 9, None], volumes=[0, 0, 1, 2, 0]
    )
    assert compute_indicator_values(bars, indicators.vwap(2), "vwap") == [
        None,
        None,
        6,
        8,
        None,
    ]


def test_features_have_expected_warmup_periods(spark):
    features = indicators.with_features(
        make_bars(spark, [100 + i % 7 for i in range(55)])
    )
    first_valid = features.selectExpr(
        *(
            f"min(if({name} IS NULL, NULL, bar_no)) AS {name}"
            for name in indicators.FEATURES
        )
    )
    expected = {
        "rsi": 14,
        "macd": 26,
        "macd_signal": 34,
        "sma_50": 50,
        "ema_12": 12,
        "ema_26": 26,
        "atr": 1,
        "obv": 1,
    }
    expected |= {"return_1d": 2, "return_5d": 6, "volatility_20d": 21}
    assert (
        first_valid.first().asDict()
        == dict.fromkeys(indicators.FEATURES, 20) | expected
    )


def test_recursive_indicators_are_stable_on_long_series_with_long_flat_period(spark):
    random_closes = [bar[3] for bar in random_bars(random.Random(1), 5_000)]
    closes = pd.Series(random_closes + random_closes[-1:] * 5_000 + random_closes)
    change = closes.diff().fillna(0)
    gain, loss = (
        delta.clip(lower=0).ewm(alpha=1 / 14, adjust=False).mean()
        for delta in (change, -change)
    )

    indicator_specs = (indicators.ema(2), indicators.ema(200), indicators.wilder_rsi())
    computed = indicators.add_indicators(
        make_bars(spark, list(closes)), DAILY, *indicator_specs
    )
    actual = computed.orderBy("bar_no").toArrow().to_pandas()

    assert list(actual["rsi"][13:]) == pytest.approx(
        list(100 - 100 / (1 + gain / loss))[13:], rel=1e-9
    )
    for span in (2, 200):
        expected = closes.ewm(span=span, adjust=False).mean()
        assert list(actual[f"ema_{span}"][span:]) == pytest.approx(
            list(expected[span:]), rel=1e-12
        )


def test_features_are_independent_of_future_bars_and_other_symbols(spark, odd_dir):
    def compute_features(raw_bars):
        return indicators.with_features(build_daily_series(raw_bars)).select(
            *BAR_KEY, *indicators.FEATURES
        )

    raw_bars = load_table(spark, odd_dir, "daily_bars")
    in_subset = (F.col("symbol") == "GAPS.X") & (F.col("bar_date") < DAYS[200])
    assert_same_rows(
        compute_features(raw_bars.where(in_subset).repartition(5)),
        compute_features(raw_bars).where(in_subset),
    )


def test_null_vwap_allows_short_signal_but_not_long(spark):
    schema = "rsi double, sma_20 double, sma_50 double, close double, bb_lower double, bb_upper double, vwap double"
    features = table(
        spark, [(25, 2, 1, 1, 0, 2, None), (75, 1, 2, 1, 0, 2, None)], schema
    )
    flags = factor_flags(features, DEFAULT_THRESHOLDS)
    assert features.orderBy("rsi").select(
        is_long(flags), is_short(flags)
    ).collect() == [(False, False), (False, True)]
