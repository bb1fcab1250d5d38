"""Entry and exit rules for the basic and multi-factor strategies.

The basic strategy buys oversold symbols in an uptrend. The multi-factor strategy requires the mean reversion, trend
and volume factors to agree. All rules test levels rather than crossovers, and are false during indicator warm-up.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping
from typing import Any, TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkbars.functions.formatting import format_buy_alert
from sparkbars.functions.numeric import is_below
from sparkbars.operators import indicators
from sparkbars.operators.series import DAILY, Series
from sparkbars.settings import DEFAULT_THRESHOLDS, Thresholds, TradingRules

Flag = TypeVar("Flag")

FACTOR_FLAGS = (
    "oversold",
    "overbought",
    "below_band",
    "above_band",
    "bullish",
    "bearish",
    "above_vwap",
)

# Maps each flag that closes a long position to its logged exit reason, in order of precedence.
EXIT_REASONS = {"overbought": "rsi", "bearish": "trend"}

# Indicators and flags available to custom rules, in addition to both moving averages and the built-in `signal`.
RULE_INPUTS = (
    *(name for name in indicators.FEATURES if not name.startswith("sma_")),
    *FACTOR_FLAGS,
    "plus_di",
    "minus_di",
    "adx",
    "strong_trend",
)


def momentum_flags(
    values: Any, thresholds: Thresholds, less_than: Callable[..., Flag] = is_below
) -> dict[str, Flag]:
    """Return the RSI and trend flags. `values` is a DataFrame or any indicator table that `less_than` supports."""
    rsi = values["rsi"]
    short_sma = values[f"sma_{thresholds.sma_short}"]
    long_sma = values[f"sma_{thresholds.sma_long}"]
    return {
        "oversold": less_than(rsi, thresholds.rsi_oversold),
        "overbought": less_than(thresholds.rsi_overbought, rsi),
        "bullish": less_than(long_sma, short_sma),
        "bearish": less_than(short_sma, long_sma),
    }


def factor_flags(
    values: Any, thresholds: Thresholds, less_than: Callable[..., Flag] = is_below
) -> dict[str, Flag]:
    """Return all `FACTOR_FLAGS`: the `momentum_flags` plus the close compared with the Bollinger Bands and VWAP."""
    close = values["close"]
    return momentum_flags(values, thresholds, less_than) | {
        "below_band": less_than(close, values["bb_lower"]),
        "above_band": less_than(values["bb_upper"], close),
        "above_vwap": less_than(values["vwap"], close),
    }


def long_factors(flags: Mapping[str, Flag] | DataFrame) -> dict[str, Flag]:
    """Return the long entry condition for each of the three factors."""
    return {
        "mean_reversion": flags["oversold"] | flags["below_band"],
        "trend": flags["bullish"],
        "volume": flags["above_vwap"],
    }


def is_long(flags: Mapping[str, Flag] | DataFrame) -> Flag:
    """Return whether all three factors signal a long position."""
    mean_reversion, trend, volume = long_factors(flags).values()
    return mean_reversion & trend & volume


def is_short(flags: Mapping[str, Flag] | DataFrame) -> Flag:
    """Return whether the price is overbought or above the upper band, in a downtrend, and not above VWAP.

    A missing VWAP counts as not above VWAP.
    """
    return (
        (flags["overbought"] | flags["above_band"])
        & flags["bearish"]
        & ~flags["above_vwap"]
    )


def indicator_exit(flags: Mapping[str, Column] | DataFrame) -> Column:
    """Return the indicator-based exit reason for a long position on this bar, or null if there is none."""
    return F.coalesce(
        *(F.when(flags[flag], reason) for flag, reason in EXIT_REASONS.items())
    )


def exit_levels(entry_price: Column, rules: TradingRules) -> dict[str, Column]:
    """Return the stop-loss ('stop') and take-profit ('take') prices for a long position; null if disabled."""
    stop_loss = F.lit(rules.stop_loss).cast("double")
    take_profit = F.lit(rules.take_profit).cast("double")
    return {
        "stop": entry_price * (1 - stop_loss),
        "take": entry_price * (1 + take_profit),
    }


def price_exits(
    price: Column, entry_price: Column, rules: TradingRules
) -> dict[str, Column]:
    """Return whether `price` strictly breaches each of the `exit_levels`, in order of precedence; never null."""
    levels = exit_levels(entry_price, rules)
    return {
        "stop": (price < levels["stop"]).eqNullSafe(True),
        "take": (price > levels["take"]).eqNullSafe(True),
    }


def with_basic_signals(
    bars: DataFrame, series: Series = DAILY, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add the simple `rsi`, both moving averages and the columns from `apply_basic_rule`."""
    bars = indicators.add_indicators(
        bars, series, indicators.simple_rsi(), *_moving_averages(series, [thresholds])
    )
    return apply_basic_rule(bars, thresholds)


def apply_basic_rule(
    bars: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add the `momentum_flags`, `signal` (1 or 0) and `exit_flag`. Requires `rsi` and both moving averages."""
    bars = bars.withColumns(momentum_flags(bars, thresholds))
    signal = (bars["oversold"] & bars["bullish"]).cast("double")
    return bars.withColumns(
        {"signal": signal, "exit_flag": indicator_exit(bars).isNotNull()}
    )


def with_factor_indicators(
    bars: DataFrame,
    series: Series,
    candidates: Collection[Thresholds],
    *extra_indicators: indicators.Indicator,
) -> DataFrame:
    """Add the indicators that `factor_flags` needs for all `candidates`, plus `extra_indicators` in the same pass."""
    band_lengths = {thresholds.band_length for thresholds in candidates}
    if len(band_lengths) > 1:
        raise ValueError(
            "thresholds that are tested together must have the same band_length"
        )
    required = (
        indicators.wilder_rsi(),
        indicators.bollinger(*band_lengths),
        indicators.vwap(),
    )
    return indicators.add_indicators(
        bars,
        series,
        *required,
        *_moving_averages(series, candidates),
        *extra_indicators,
    )


def with_multifactor_signals(
    bars: DataFrame,
    series: Series = DAILY,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    with_risk_indicators: bool = False,
) -> DataFrame:
    """Add the strategy's indicators, the `FACTOR_FLAGS` and `signal` (1 long, -1 short, else 0).

    The signal does not use ATR or volatility; set `with_risk_indicators` to add them for stops and position sizing.
    """
    risk_indicators = (
        (indicators.average_true_range(), indicators.volatility())
        if with_risk_indicators
        else ()
    )
    bars = with_factor_indicators(bars, series, [thresholds], *risk_indicators)
    bars = bars.withColumns(factor_flags(bars, thresholds))
    return bars.withColumn(
        "signal", F.when(is_long(bars), 1.0).when(is_short(bars), -1.0).otherwise(0.0)
    )


def with_custom_signals(
    bars: DataFrame,
    rule: Callable[[DataFrame], Column],
    series: Series = DAILY,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Add `signal` from a custom `rule`, which builds a column expression over the output of `with_rule_inputs`."""
    inputs = with_rule_inputs(bars, series, thresholds)
    return inputs.withColumn("signal", rule(inputs).cast("double"))


def with_rule_inputs(
    bars: DataFrame, series: Series = DAILY, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add the `RULE_INPUTS`, both moving averages and the multi-factor `signal`. Spark prunes unused columns."""
    with_trend = indicators.with_trend_strength(
        bars, series, strong=thresholds.adx_threshold
    )
    with_emas = indicators.add_indicators(
        with_trend, series, indicators.ema(12), indicators.ema(26)
    )
    extra_indicators = (
        indicators.macd(),
        indicators.on_balance_volume(),
        indicators.volume_ratio(),
    )
    inputs = indicators.add_indicators(
        with_emas,
        series,
        *extra_indicators,
        indicators.returns(1),
        indicators.returns(5),
    )
    return with_multifactor_signals(
        inputs, series, thresholds, with_risk_indicators=True
    )


def with_exit_signals(
    bars: DataFrame, series: Series = DAILY, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add only the exit signals of the multi-factor strategy: the `momentum_flags` and `indicator_exit`."""
    bars = indicators.add_indicators(
        bars, series, indicators.wilder_rsi(), *_moving_averages(series, [thresholds])
    )
    bars = bars.withColumns(momentum_flags(bars, thresholds))
    return bars.withColumn("indicator_exit", indicator_exit(bars))


def buy_alerts(signals: DataFrame) -> DataFrame:
    """Return one alert message for each bar whose `signal` is 1."""
    message = format_buy_alert(F.col("symbol"), F.col("close"))
    return signals.where("signal = 1").select(
        "symbol", "bar_date", "close", message.alias("message")
    )


def last_bar_alerts(
    bars: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return `buy_alerts` for each symbol's latest daily bar, evaluating only bars within the indicator lookback."""
    lookback = max(thresholds.sma_long, indicators.RSI_PERIOD + 1)
    ranked = bars.withColumn(
        "bars_after", F.count("*").over(DAILY.whole) - F.col("bar_no")
    )
    recent = with_basic_signals(
        ranked.where(F.col("bars_after") < lookback), DAILY, thresholds
    )
    return buy_alerts(recent.where("bars_after = 0"))


def find_crossovers(
    bars: DataFrame, series: Series = DAILY, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the bars where the short moving average crosses the long one, with `direction` 'up' or 'down'."""
    short_sma = F.col(f"sma_{thresholds.sma_short}")
    long_sma = F.col(f"sma_{thresholds.sma_long}")
    return (
        indicators.add_indicators(bars, series, *_moving_averages(series, [thresholds]))
        .withColumn(
            "direction",
            F.when(is_below(long_sma, short_sma), "up").when(
                is_below(short_sma, long_sma), "down"
            ),
        )
        .withColumn(
            "_before", F.last("direction", ignorenulls=True).over(series.earlier)
        )
        .where("direction <> _before")
        .drop("_before")
    )


def _moving_averages(
    series: Series, candidates: Iterable[Thresholds]
) -> list[indicators.Indicator]:
    lengths = {
        length
        for thresholds in candidates
        for length in (thresholds.sma_short, thresholds.sma_long)
    }
    return [indicators.sma(length) for length in sorted(lengths)]
