"""Incremental versions of `sparkbars.operators.indicators`, updated from per-symbol state as new bars arrive.

Streams do not support row-based windows, so the state holds recent bars and running values. NaN represents null here.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from itertools import accumulate
from typing import Any

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkbars.operators.indicators import (
    ATR_PERIOD,
    BAND_DEVIATIONS,
    FEATURE_INPUTS,
    FEATURE_LOOKBACK,
    FEATURES,
    RSI_PERIOD,
    with_features,
)
from sparkbars.operators.series import DAILY
from sparkbars.settings import BARS_PER_YEAR, EQUALITY_TOLERANCE, Thresholds
from sparkbars.streaming.keyed_state import Records

IndicatorValues = dict[str, np.ndarray]

STATE_FIELDS = (
    "bars bigint, high array<double>, low array<double>, close array<double>, volume array<double>, "
    "running map<string, double>"
)

# Maps each running value in the state to the equivalent `with_features` column.
_RUNNING_COLUMNS = {
    "gain": "mean_gain",
    "loss": "mean_loss",
    "ema_12": "running_ema_12",
    "ema_26": "running_ema_26",
    "macd_signal": "running_macd_signal",
    "atr": "atr",
    "obv": "obv",
}


def compute_final_states(
    history: DataFrame, thresholds: Thresholds, indicators: Collection[str] = FEATURES
) -> DataFrame:
    """Return each symbol's `last_day` and the fields `IndicatorState.resuming` needs, given numbered daily bars.

    Runs in the JVM and keeps only each symbol's latest bars. Running values are computed only if `indicators` needs them.
    """
    is_basic_only = set(indicators) <= {
        "close",
        "simple_rsi",
        *(f"sma_{length}" for length in _sma_lengths(thresholds)),
    }
    running_columns = {} if is_basic_only else _RUNNING_COLUMNS
    bars = (history if is_basic_only else with_features(history)).withColumn(
        "bars", F.max("bar_no").over(DAILY.whole)
    )
    inputs = F.struct(
        "bar_no", *(F.col(name).cast("double").alias(name) for name in FEATURE_INPUTS)
    )
    recent_bars = bars.where(
        F.col("bars") - F.col("bar_no") < _required_lookback(thresholds)
    ).groupBy("symbol", "bars")
    states = recent_bars.agg(
        F.unix_date(F.max("bar_date")).alias("last_day"),
        F.sort_array(F.collect_list(inputs)).alias("inputs"),
        *(
            F.max_by(column, "bar_no").alias(name)
            for name, column in running_columns.items()
        ),
    )
    return states.withColumns(
        {name: F.col("inputs")[name] for name in FEATURE_INPUTS}
    ).drop("inputs")


@dataclass
class IndicatorState:
    """Per-symbol state: the bar count, the most recent bars and the running value of each recursive indicator."""

    bars: int = 0
    high: list[float] = field(default_factory=list)
    low: list[float] = field(default_factory=list)
    close: list[float] = field(default_factory=list)
    volume: list[float] = field(default_factory=list)
    running: dict[str, float] = field(default_factory=dict)

    @classmethod
    def resuming(cls, state_row: Mapping[str, Any]) -> IndicatorState:
        """Restore the state from a `compute_final_states` row, as if its history had been processed incrementally."""
        inputs = (
            np.asarray(state_row[name], float).tolist() for name in FEATURE_INPUTS
        )
        running = {
            name: float(state_row[name])
            for name in _RUNNING_COLUMNS
            if name in state_row
        }
        return cls(int(state_row["bars"]), *inputs, running)

    def advance(
        self,
        new_bars: Records,
        thresholds: Thresholds,
        indicators: Collection[str] = FEATURES,
    ) -> IndicatorValues:
        """Update the state with new bars and return their close, `simple_rsi`, SMAs and, if any is requested, features.

        Every call for a symbol must request the same `indicators`, since running values update only when requested.
        """
        count = len(new_bars["close"])
        lookback = _required_lookback(thresholds)
        windows = {}
        for name in FEATURE_INPUTS:
            padded = np.concatenate(
                (np.full(lookback, np.nan), getattr(self, name), new_bars[name])
            )
            windows[name] = sliding_window_view(padded, lookback)[-count:]
            setattr(self, name, padded[-lookback:].tolist())
        bar_no = np.arange(self.bars, self.bars + count) + 1
        self.bars += count

        lengths = _sma_lengths(thresholds)
        averages = {
            f"sma_{length}": windows["close"][:, -length:].mean(axis=1)
            for length in lengths
        }
        values = averages | {
            "close": new_bars["close"],
            "simple_rsi": _simple_rsi(bar_no, windows["close"]),
        }
        if values.keys() >= set(indicators):
            return values
        return (
            values
            | _rolling_indicators(thresholds.band_length, **windows)
            | self._recursive(bar_no, **windows)
        )

    def _recursive(
        self,
        bar_no: np.ndarray,
        high: np.ndarray,
        low: np.ndarray,
        close: np.ndarray,
        volume: np.ndarray,
    ) -> IndicatorValues:
        change = close[:, -1] - close[:, -2]
        gain = self._smooth("gain", np.fmax(change, 0) / RSI_PERIOD, 1 - 1 / RSI_PERIOD)
        loss = self._smooth(
            "loss", np.fmax(-change, 0) / RSI_PERIOD, 1 - 1 / RSI_PERIOD
        )
        fast_ema, slow_ema = (
            self._average(f"ema_{span}", close[:, -1], span, bar_no)
            for span in (12, 26)
        )

        high = high[:, -ATR_PERIOD:]
        low = low[:, -ATR_PERIOD:]
        prev_close = close[:, -ATR_PERIOD - 1 : -1]
        true_ranges = np.fmax(
            high - low, np.fmax(abs(high - prev_close), abs(low - prev_close))
        )
        seed = _safe_divide(
            np.nansum(true_ranges, axis=1), np.isfinite(true_ranges).sum(axis=1)
        )
        atr_terms = np.where(
            bar_no > ATR_PERIOD,
            true_ranges[:, -1] / ATR_PERIOD,
            np.where(bar_no == ATR_PERIOD, seed, 0),
        )
        return {
            "rsi": np.where(
                bar_no >= RSI_PERIOD, _rsi_from_gain_loss(gain, loss), np.nan
            ),
            "ema_12": fast_ema,
            "ema_26": slow_ema,
            "macd": fast_ema - slow_ema,
            "macd_signal": self._average(
                "macd_signal", fast_ema - slow_ema, 9, bar_no, first_bar=26
            ),
            "atr": self._smooth("atr", atr_terms, 1 - 1 / ATR_PERIOD),
            "obv": self._smooth(
                "obv", np.where(change < 0, -volume[:, -1], volume[:, -1]), 1.0
            ),
        }

    def _average(
        self,
        name: str,
        values: np.ndarray,
        span: int,
        bar_no: np.ndarray,
        first_bar: int = 1,
    ) -> np.ndarray:
        alpha = 2 / (span + 1)
        terms = np.where(
            bar_no > first_bar, values * alpha, np.where(bar_no == first_bar, values, 0)
        )
        return np.where(
            bar_no >= first_bar + span - 1, self._smooth(name, terms, 1 - alpha), np.nan
        )

    def _smooth(self, name: str, terms: np.ndarray, decay: float) -> np.ndarray:
        steps = accumulate(
            terms.tolist(),
            lambda acc, term: decay * acc + term,
            initial=self.running.get(name, 0.0),
        )
        values = np.fromiter(steps, float)[1:]
        self.running[name] = float(values[-1])
        return values


def is_below(left: np.ndarray | float, right: np.ndarray | float) -> np.ndarray:
    """NumPy equivalent of `sparkbars.functions.numeric.is_below`."""
    return right - left > np.maximum(abs(left), abs(right)) * EQUALITY_TOLERANCE


def _required_lookback(thresholds: Thresholds) -> int:
    return max(FEATURE_LOOKBACK, thresholds.sma_long, thresholds.band_length)


def _sma_lengths(thresholds: Thresholds) -> set[int]:
    return {20, 50, thresholds.sma_short, thresholds.sma_long}


def _simple_rsi(bar_no: np.ndarray, close: np.ndarray) -> np.ndarray:
    changes = np.diff(close[:, -RSI_PERIOD - 1 :])
    gains = np.fmax(changes, 0).sum(axis=1)
    losses = np.fmax(-changes, 0).sum(axis=1)
    return np.where(
        (bar_no >= RSI_PERIOD) & (gains + losses > 0),
        _rsi_from_gain_loss(gains, losses),
        np.nan,
    )


def _rolling_indicators(
    band_length: int,
    high: np.ndarray,
    low: np.ndarray,
    close: np.ndarray,
    volume: np.ndarray,
) -> IndicatorValues:
    """Compute rolling-window indicators. Each array has one row per new bar, holding the window ending at that bar."""
    last_close = close[:, -1]
    closes = close[:, -20:]
    volumes = volume[:, -20:]
    band_closes = close[:, -band_length:]
    middle_band = band_closes.mean(axis=1)
    half_width = (band_closes - last_close[:, None]).std(axis=1) * BAND_DEVIATIONS
    returns = _safe_divide(closes, close[:, -21:-1]) - 1
    turnover = (high[:, -20:] + low[:, -20:] + closes) / 3 * volumes
    return {
        "bb_upper": middle_band + half_width,
        "bb_lower": middle_band - half_width,
        "bb_width": _safe_divide(half_width * 2, last_close),
        "vwap": _safe_divide(turnover.sum(axis=1), volumes.sum(axis=1)),
        "vol_ratio": _safe_divide(volumes[:, -1], volumes.mean(axis=1)),
        "return_1d": returns[:, -1],
        "return_5d": _safe_divide(last_close, close[:, -6]) - 1,
        "volatility_20d": returns.std(axis=1, ddof=1) * math.sqrt(BARS_PER_YEAR),
    }


def _rsi_from_gain_loss(gain: np.ndarray, loss: np.ndarray) -> np.ndarray:
    return np.where(loss > 0, 100 - 100 / (1 + _safe_divide(gain, loss)), 100.0)


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.where(denominator == 0, np.nan, denominator)
