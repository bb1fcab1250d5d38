"""Position sizing by signal strength and volatility, or by the Kelly criterion."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkbars.functions.numeric import relative_change, truncate_to_long
from sparkbars.operators import indicators
from sparkbars.operators.joins import lookup_side
from sparkbars.operators.series import DAILY, get_latest_rows
from sparkbars.operators.trades import direction, is_completed
from sparkbars.session import get_shuffle_partitions
from sparkbars.settings import DEFAULT_SIZING, MAX_POSITION_FRACTION, VolatilitySizing
from sparkbars.sources.scratch import checkpoint_reliably

_BINS_PER_LOG_UNIT = 1_000
_BISECTION_ITERATIONS = 60


def volatility_fraction(
    signal: Column,
    volatility: Column,
    max_fraction: Column,
    sizing: VolatilitySizing = DEFAULT_SIZING,
) -> Column:
    """Return the account fraction to allocate to a long or short signal. Null volatility does not reduce it."""
    strength = F.abs(signal)
    scale_factor = F.when(
        volatility.isNotNull(),
        sizing.target / F.greatest(volatility, F.lit(sizing.floor)),
    )
    return F.when(strength < sizing.dead_band, 0.0).otherwise(
        max_fraction * strength * F.least(scale_factor, F.lit(1.0))
    )


def size_orders(
    custom_signals: DataFrame,
    bars: DataFrame,
    accounts: DataFrame,
    sizing: VolatilitySizing = DEFAULT_SIZING,
    rule: Callable[
        [Column, Column, Column, VolatilitySizing], Column
    ] = volatility_fraction,
) -> DataFrame:
    """Compute the position fraction and share count, after fees, for the latest signal per account, symbol and date.

    Orders are sized independently. `accounts` must have account_id, max_position_size and account_value. A custom
    `rule` for the fraction takes the same arguments as `volatility_fraction`.
    """
    latest_signals = get_latest_rows(
        custom_signals, ("account_id", "symbol", "bar_date"), ["signal_id"]
    )
    market_data = indicators.add_indicators(
        bars, DAILY, indicators.volatility()
    ).select(
        "symbol",
        "bar_date",
        F.col("close").alias("price"),
        F.col("volatility_20d").alias("volatility"),
    )
    account_lookup = lookup_side(
        accounts.select("account_id", "max_position_size", "account_value")
    )
    orders = (
        latest_signals.dropna(subset="signal")
        .join(market_data, ["symbol", "bar_date"])
        .join(account_lookup, "account_id")
    )
    fraction = rule(
        F.col("signal"), F.col("volatility"), F.col("max_position_size"), sizing
    )
    affordable_shares = F.try_divide(
        F.col("account_value") * F.col("fraction"),
        F.col("price") * (1 + sizing.fee_rate),
    )
    shares = F.when(F.col("fraction") == 0, 0).otherwise(
        truncate_to_long(affordable_shares)
    )
    return orders.withColumn("fraction", fraction).select(
        "account_id",
        "symbol",
        "bar_date",
        "price",
        "volatility",
        "fraction",
        shares.alias("shares"),
    )


def kelly_stakes(
    trades: DataFrame, max_fraction: float = MAX_POSITION_FRACTION
) -> DataFrame:
    """Compute each account's Kelly fraction, uncapped (`kelly`) and capped at `max_fraction` (`position_fraction`).

    `kelly` maximizes log growth over the account's completed trades. It is 0 if the account has no edge, and null if
    it has an edge and no losing trades, because growth is then unbounded.
    """
    returns = trades.where(is_completed() & (F.col("entry_price") > 0)).select(
        "account_id",
        (direction() * relative_change("exit_price", "entry_price")).alias("ret"),
    )
    account_stats = returns.groupBy("account_id").agg(
        F.count("*").alias("completed"),
        (F.sum("ret") > 0).alias("has_edge"),
        F.when(F.min("ret") < 0, -1 / F.min("ret")).alias("ruin"),
    )
    account_stats = checkpoint_reliably(account_stats)
    solvable_accounts = lookup_side(
        account_stats.where("has_edge AND ruin IS NOT NULL")
    )
    solvable_returns = returns.where("ret <> 0").join(solvable_accounts, "account_id")
    optimal_fractions = _bin_poles(solvable_returns).select(
        "account_id", _solve_kelly_fraction().alias("optimum")
    )
    kelly = F.when(F.col("has_edge"), F.col("optimum")).otherwise(0.0)
    return account_stats.join(optimal_fractions, "account_id", "left").select(
        "account_id",
        "completed",
        kelly.alias("kelly"),
        F.least(kelly, F.lit(max_fraction)).alias("position_fraction"),
    )


def _bin_poles(returns: DataFrame) -> DataFrame:
    """Aggregate each account's trades into bins, whose number depends on the range of returns, not the trade count.

    At fraction f, a trade adds 1 / (f - pole) to the derivative of log growth, where pole = -1 / ret lies outside the
    valid range from 0 to `ruin`. Poles whose distances from that range agree to within 0.1% share a bin. The count,
    mean and variance of each bin reproduce its sum to about ten digits at every valid fraction.
    """
    pole = F.try_divide(F.lit(-1.0), "ret")
    distance = F.greatest(-pole, pole - F.col("ruin"))
    return (
        returns.groupBy(
            "account_id",
            "ruin",
            pole < 0,
            F.floor(F.log(distance) * _BINS_PER_LOG_UNIT),
        )
        .agg(
            F.count("*").alias("trades"),
            F.avg(pole).alias("mean"),
            F.var_pop(pole).alias("variance"),
        )
        .repartition(get_shuffle_partitions(returns.sparkSession), "account_id")
        .groupBy("account_id", "ruin")
        .agg(
            F.sort_array(F.collect_list(F.struct("mean", "variance", "trades"))).alias(
                "pools"
            )
        )
    )


def _solve_kelly_fraction() -> Column:
    """Find the root of the log growth derivative by bisection.

    The derivative decreases from a positive value at 0 to negative infinity at `ruin`.
    """

    def derivative(fraction: Column) -> Column:
        def add_bin(acc: Column, pole_bin: Column) -> Column:
            delta = fraction - pole_bin["mean"]
            return acc + F.try_divide(
                pole_bin["trades"] * delta, delta * delta - pole_bin["variance"]
            )

        return F.aggregate("pools", F.lit(0.0), add_bin)

    def update_lower_bound(lower_bound: Column, step: Column) -> Column:
        return F.when(derivative(lower_bound + step) > 0, lower_bound + step).otherwise(
            lower_bound
        )

    steps = F.transform(
        F.sequence(F.lit(1), F.lit(_BISECTION_ITERATIONS)),
        lambda i: F.col("ruin") * F.pow(0.5, i),
    )
    return F.aggregate(steps, F.lit(0.0), update_lower_bound)
