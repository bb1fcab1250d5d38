"""Technical indicators over numbered bars, as window expressions.

Each function defines one indicator, and `add_indicators` computes any number of them together on one partitioning
of the bars. Window lengths are in bars, not days. A value is null during its indicator's warm-up period.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkbars.functions.numeric import nan_as_null, relative_change
from sparkbars.operators.series import (
    DAILY,
    Series,
    Smoothing,
    Windowed,
    cumulative,
    rolling,
    with_smoothed,
)
from sparkbars.settings import BARS_PER_YEAR

# Input features of the direction models, in column order.
FEATURES = (
    "rsi",
    "macd",
    "macd_signal",
    "sma_20",
    "sma_50",
    "ema_12",
    "ema_26",
    "atr",
    "bb_upper",
    "bb_lower",
    "bb_width",
    "vwap",
    "obv",
    "vol_ratio",
    "return_1d",
    "return_5d",
    "volatility_20d",
)

# Computing features incrementally needs only the input columns of the lookback bars and the running state.
FEATURE_INPUTS = ("high", "low", "close", "volume")
FEATURE_LOOKBACK = 50
FEATURE_STATE = (
    "mean_gain",
    "mean_loss",
    "running_ema_12",
    "running_ema_26",
    "running_macd_signal",
    "later_ranges",
    "seed_range_sum",
    "seed_range_count",
    "range_gaps",
    "obv",
)

# Optional struct column. Where it is not null, its fields replace the bar's contribution to the running state.
INITIAL_STATE_COLUMN = "carried"

RSI_PERIOD = 14
ATR_PERIOD = 14
ADX_PERIOD = 14
BAND_DEVIATIONS = 2.0
STRONG_TREND_THRESHOLD = 25.0


@dataclass(frozen=True)
class Indicator:
    """An indicator's output `columns` and the intermediate window columns they depend on.

    `windows` are temporary columns that are dropped afterwards. `totals` are terms of cumulative sums and `smoothings`
    are recursive averages; both stay in the result. Intermediate columns with the same name are computed only once.
    """

    windows: dict[str, Windowed] = field(default_factory=dict)
    totals: dict[str, Column] = field(default_factory=dict)
    smoothings: dict[str, Smoothing] = field(default_factory=dict)
    columns: dict[str, Column] = field(default_factory=dict)


def add_indicators(
    bars: DataFrame, series: Series, *indicators: Indicator
) -> DataFrame:
    """Add `prev_close` and the columns of `indicators` to bars that have `bar_no`."""
    has_initial_state = INITIAL_STATE_COLUMN in bars.columns

    def apply_initial_state(name: str, term: Column) -> Column:
        return (
            F.when(F.isnull(INITIAL_STATE_COLUMN), term).otherwise(
                F.col(INITIAL_STATE_COLUMN)[name]
            )
            if has_initial_state
            else term
        )

    windows, totals, smoothings, columns = {}, {}, {}, {}
    for indicator in indicators:
        if duplicate_names := columns.keys() & indicator.columns.keys():
            raise ValueError(
                f"more than one indicator would be named {sorted(duplicate_names)}"
            )
        windows |= indicator.windows
        columns |= indicator.columns
        for name, term in indicator.totals.items():
            totals[name] = cumulative(F.sum(apply_initial_state(name, term)))
        for name, (term, decay) in indicator.smoothings.items():
            smoothings[name] = Smoothing(apply_initial_state(name, term), decay)

    if "prev_close" not in bars.columns:
        bars = bars.withColumn("prev_close", series.previous("close"))
    if smoothings:
        bars = with_smoothed(bars, series, "bar_no", smoothings, windows | totals)
    else:
        bars = bars.withColumns(
            {name: window_fn(series) for name, window_fn in (windows | totals).items()}
        )
    return bars.withColumns(columns).drop(*windows)


def price_changes() -> Indicator:
    """Define `delta`, the change in close, and its non-negative `gain` and `loss`, which are 0 on the first bar."""
    return Indicator(
        columns={
            "delta": _delta(),
            "gain": gain_of(_delta()),
            "loss": loss_of(_delta()),
        }
    )


def returns(periods: int) -> Indicator:
    """Define `return_<periods>d`, the relative change in close over `periods` bars."""
    lag_col = f"_close_{periods}_back"
    return Indicator(
        windows={lag_col: lambda series: series.previous("close", periods)},
        columns={f"return_{periods}d": relative_change("close", lag_col)},
    )


def sma(length: int) -> Indicator:
    """Define `sma_<length>`, the simple moving average of the close."""
    mean_col = f"_mean_close_{length}"
    return Indicator(
        windows={mean_col: rolling(F.avg("close"), length)},
        columns={f"sma_{length}": _mask_before_bar(length, F.col(mean_col))},
    )


def simple_rsi(period: int = RSI_PERIOD) -> Indicator:
    """Define `rsi` from simple moving averages of gains and losses; null if the close is flat over the window."""
    gains, losses = F.col("_gains"), F.col("_losses")
    return Indicator(
        windows={
            "_gains": rolling(F.sum(gain_of(_delta())), period),
            "_losses": rolling(F.sum(loss_of(_delta())), period),
        },
        columns={
            "rsi": _mask_before_bar(
                period, F.when(gains + losses > 0, strength_index(gains, losses))
            )
        },
    )


def bollinger(length: int = 20, num_std: float = BAND_DEVIATIONS) -> Indicator:
    """Define `bb_middle`, `bb_upper` and `bb_lower` (population stddev), and `bb_width` relative to the close."""
    middle = _mask_before_bar(length, F.col(f"_mean_close_{length}"))
    half_width = _mask_before_bar(length, F.col("_close_deviation") * num_std)
    return Indicator(
        windows={
            f"_mean_close_{length}": rolling(F.avg("close"), length),
            "_close_deviation": rolling(F.stddev_pop("close"), length),
        },
        columns={
            "bb_middle": middle,
            "bb_upper": middle + half_width,
            "bb_lower": middle - half_width,
            "bb_width": F.try_divide(half_width * 2, "close"),
        },
    )


def vwap(length: int = 20) -> Indicator:
    """Define `typical_price` and its rolling `vwap`, which is null if the window has a missing price or no volume."""
    typical_price = (F.col("high") + F.col("low") + F.col("close")) / 3
    turnover = rolling(F.sum(_null_to_nan(typical_price * F.col("volume"))), length)
    weighted_avg = F.try_divide(nan_as_null("_turnover"), f"_volume_{length}")
    return Indicator(
        windows={"_turnover": turnover, **_trailing_volume(length)},
        columns={
            "typical_price": typical_price,
            "vwap": _mask_before_bar(length, weighted_avg),
        },
    )


def volume_ratio(length: int = 20) -> Indicator:
    """Define `vol_ratio`, the volume divided by its rolling mean, which includes the current bar."""
    ratio = F.try_divide("volume", F.col(f"_volume_{length}") / length)
    return Indicator(
        windows=_trailing_volume(length),
        columns={"vol_ratio": _mask_before_bar(length, ratio)},
    )


def on_balance_volume() -> Indicator:
    """Define `obv`, the cumulative sum of volume, which counts as negative on bars whose close fell."""
    return Indicator(totals={"obv": signed_volume(_delta())})


def volatility(length: int = 20) -> Indicator:
    """Define `volatility_<length>d`, the annualized rolling sample stddev of returns; null if any of them is null."""
    rolling_stddev = rolling(
        F.stddev_samp(_null_to_nan(relative_change("close", "prev_close"))), length
    )
    return Indicator(
        windows={f"_return_deviation_{length}": rolling_stddev},
        columns={
            f"volatility_{length}d": nan_as_null(f"_return_deviation_{length}")
            * math.sqrt(BARS_PER_YEAR)
        },
    )


def ema(span: int) -> Indicator:
    """Define `ema_<span>`, the exponential moving average of the close, seeded with the first close."""
    return _exponential_average(f"ema_{span}", F.col("close"), span, first_bar=1)


def macd(fast: int = 12, slow: int = 26, signal: int = 9) -> Indicator:
    """Define `macd` and `macd_signal`. The bars must already have the `ema(fast)` and `ema(slow)` columns."""
    macd_line = F.col(f"ema_{fast}") - F.col(f"ema_{slow}")
    signal_ema = _exponential_average("macd_signal", macd_line, signal, first_bar=slow)
    return Indicator(
        smoothings=signal_ema.smoothings,
        columns={"macd": macd_line, **signal_ema.columns},
    )


def wilder_rsi(period: int = RSI_PERIOD) -> Indicator:
    """Define `rsi` from Wilder-smoothed gains and losses over the full history; 100 until the first loss."""
    return Indicator(
        smoothings={
            "mean_gain": wilder_smoothing(gain_of(_delta()), period),
            "mean_loss": wilder_smoothing(loss_of(_delta()), period),
        },
        columns={
            "rsi": _mask_before_bar(
                period, strength_index(F.col("mean_gain"), F.col("mean_loss"))
            )
        },
    )


def average_true_range(period: int = ATR_PERIOD) -> Indicator:
    """Define `true_range` and `atr`, which is 0 during warm-up, then seeded with the mean range and Wilder-smoothed.

    A null true range after the warm-up makes `atr` null for the rest of the series.
    """
    true_range = _true_range()
    bar_no = F.col("bar_no")
    is_seed = (bar_no <= period) & true_range.isNotNull()
    range_smoothing = wilder_smoothing(
        F.when(bar_no > period, true_range).otherwise(0.0), period
    )
    decayed_seed = F.try_divide("seed_range_sum", "seed_range_count") * F.pow(
        range_smoothing.decay, bar_no - period
    )
    atr = F.when(bar_no < period, 0.0).when(
        F.col("range_gaps") == 0, decayed_seed + F.col("later_ranges")
    )
    return Indicator(
        totals={
            "seed_range_sum": F.when(is_seed, true_range).otherwise(0.0),
            "seed_range_count": is_seed.cast("double"),
            "range_gaps": ((bar_no > period) & true_range.isNull()).cast("double"),
        },
        smoothings={"later_ranges": range_smoothing},
        columns={"true_range": true_range, "atr": atr},
    )


def with_trend_strength(
    bars: DataFrame,
    series: Series = DAILY,
    period: int = ADX_PERIOD,
    strong: float = STRONG_TREND_THRESHOLD,
) -> DataFrame:
    """Add `plus_di`, `minus_di`, the average directional index `adx`, and a `strong_trend` flag for `adx > strong`.

    A bar's directional movement is the larger of the rise in its high and the drop in its low. A missing price counts
    as zero movement and zero range. Each smoothed average is seeded with the simple mean of its first `period` inputs.
    """

    def seeded_smoothing(value: Column, first_bar: int) -> Smoothing:
        term, decay = wilder_smoothing(
            F.coalesce(_mask_before_bar(first_bar, value), F.lit(0.0)), period
        )
        # Scale up the warm-up inputs to offset their later decay, so they have equal weight in the seed mean.
        return Smoothing(
            term
            * F.pow(
                decay, F.least(F.col("bar_no") - (first_bar + period - 1), F.lit(0))
            ),
            decay,
        )

    def percent(numerator: Column, denominator: Column) -> Column:
        return F.when(denominator > 0, 100 * numerator / denominator).otherwise(0.0)

    high, low = F.col("high"), F.col("low")
    moves_df = bars.withColumns(
        {"_up": high - series.previous(high), "_down": series.previous(low) - low}
    )
    up, down, plus_di, minus_di = (
        F.col(name) for name in ("_up", "_down", "plus_di", "minus_di")
    )
    moves = {
        "_plus": F.when((up > down) & (up > 0), up),
        "_minus": F.when((down > up) & (down > 0), down),
    }
    di_indicator = Indicator(
        smoothings={
            name: seeded_smoothing(value, 2)
            for name, value in (moves | {"_range": _true_range()}).items()
        },
        columns={
            f"{name[1:]}_di": _mask_before_bar(
                period + 1, percent(F.col(name), F.col("_range"))
            )
            for name in moves
        },
    )
    adx = _mask_before_bar(2 * period, F.col("_spread"))
    adx_indicator = Indicator(
        smoothings={
            "_spread": seeded_smoothing(
                percent(F.abs(plus_di - minus_di), plus_di + minus_di), period + 1
            )
        },
        columns={"adx": adx, "strong_trend": (adx > strong).eqNullSafe(True)},
    )
    result_df = add_indicators(
        add_indicators(moves_df, series, di_indicator), series, adx_indicator
    )
    return result_df.drop(
        "_up", "_down", *di_indicator.smoothings, *adx_indicator.smoothings
    )


def with_features(bars: DataFrame, series: Series = DAILY) -> DataFrame:
    """Add all `FEATURES` as doubles, along with the `FEATURE_STATE` columns."""
    ema_df = add_indicators(
        bars.withColumn("volume", F.col("volume").cast("double")),
        series,
        ema(12),
        ema(26),
    )
    momentum_indicators = (
        wilder_rsi(),
        macd(),
        sma(20),
        sma(50),
        returns(1),
        returns(5),
    )
    volatility_indicators = (average_true_range(), bollinger(), volatility())
    volume_indicators = (vwap(), on_balance_volume(), volume_ratio())
    return add_indicators(
        ema_df, series, *momentum_indicators, *volatility_indicators, *volume_indicators
    )


def gain_of(change: Column) -> Column:
    """Return a positive change, or 0 if the change is negative or null."""
    return F.greatest(F.lit(0.0), change)


def loss_of(change: Column) -> Column:
    """Return the magnitude of a negative change, or 0 if the change is positive or null."""
    return F.greatest(F.lit(0.0), -change)


def signed_volume(change: Column) -> Column:
    """Return the volume, negated only if the price fell."""
    return F.when(change < 0, -F.col("volume")).otherwise(F.col("volume"))


def strength_index(gain: Column, loss: Column) -> Column:
    """Return the relative strength index, from 0 to 100; 100 when `loss` is 0."""
    return F.when(loss > 0, 100 - 100 / (1 + gain / loss)).otherwise(100.0)


def wilder_smoothing(value: Column, period: int) -> Smoothing:
    """Define Wilder's smoothing: `y[t] = ((period - 1) * y[t-1] + value[t]) / period`."""
    return Smoothing(value / period, (period - 1) / period)


def exponential_smoothing(value: Column, span: int, is_first: Column) -> Smoothing:
    """Define an exponential moving average with `alpha = 2 / (span + 1)`, seeded with its first value."""
    alpha = 2 / (span + 1)
    return Smoothing(
        F.coalesce(F.when(is_first, value), value * alpha, F.lit(0.0)), 1 - alpha
    )


def _exponential_average(
    name: str, value: Column, span: int, first_bar: int
) -> Indicator:
    return Indicator(
        smoothings={
            f"running_{name}": exponential_smoothing(
                value, span, F.col("bar_no") == first_bar
            )
        },
        columns={
            name: _mask_before_bar(first_bar + span - 1, F.col(f"running_{name}"))
        },
    )


def _trailing_volume(length: int) -> dict[str, Column]:
    return {f"_volume_{length}": rolling(F.sum(F.col("volume").cast("double")), length)}


def _true_range() -> Column:
    high = F.col("high")
    low = F.col("low")
    prev_close = F.col("prev_close")
    return F.greatest(high - low, F.abs(high - prev_close), F.abs(low - prev_close))


def _delta() -> Column:
    return F.col("close") - F.col("prev_close")


def _mask_before_bar(first_bar: int, value: Column) -> Column:
    return F.when(F.col("bar_no") >= first_bar, value)


def _null_to_nan(value: Column) -> Column:
    """Replace null with NaN, which aggregates do not skip, so it propagates to every window that contains it."""
    return F.coalesce(value, F.lit(math.nan))
