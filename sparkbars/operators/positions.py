"""Mark-to-market valuation and exit checks for open holdings and their accounts.

Prices are reduced to one row per symbol before joining to holdings, so a widely held symbol causes no join fan-out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkbars.functions.numeric import sum_or_zero
from sparkbars.operators.bars import get_latest_bars
from sparkbars.operators.joins import lookup_side
from sparkbars.operators.series import DAILY, Series
from sparkbars.operators.signals import (
    EXIT_REASONS,
    exit_levels,
    price_exits,
    with_exit_signals,
)
from sparkbars.operators.slicing import (
    MIN_SLICE_ROWS,
    running_min,
    with_preceding_aggregates,
)
from sparkbars.operators.ticks import filter_priced_ticks, tick_sort_struct
from sparkbars.settings import DEFAULT_THRESHOLDS, RISK_RULES, Thresholds, TradingRules


def get_latest_closes(bars: DataFrame) -> DataFrame:
    """Return each symbol's latest close as `price`, with its `price_date`."""
    price = F.max_by("close", "bar_date").alias("price")
    return bars.groupBy("symbol").agg(F.max("bar_date").alias("price_date"), price)


def mark_holdings(holdings: DataFrame, prices: DataFrame) -> DataFrame:
    """Left-join `prices` and add `market_value` and `unrealized_pnl`. Both are 0 for a holding without a `price`."""
    price = F.col("price")
    quantity = F.col("quantity")
    valuations = {
        "market_value": quantity * price,
        "unrealized_pnl": (price - F.col("avg_price")) * quantity,
    }
    valuation_cols = {
        name: F.when(price.isNull(), 0.0).otherwise(value)
        for name, value in valuations.items()
    }
    return holdings.join(lookup_side(prices), "symbol", "left").withColumns(
        valuation_cols
    )


def value_accounts(accounts: DataFrame, marked_holdings: DataFrame) -> DataFrame:
    """Add each account's `positions` and `unpriced` counts, total `market_value` and `account_value`."""
    totals_df = marked_holdings.groupBy("account_id").agg(
        F.count("*").alias("positions"),
        F.count_if(F.isnull("price")).alias("unpriced"),
        F.sum("market_value").alias("market_value"),
    )
    joined_df = accounts.join(totals_df, "account_id", "left").fillna(
        0, ["positions", "unpriced", "market_value"]
    )
    return joined_df.withColumn("account_value", F.col("cash") + F.col("market_value"))


def priced_account_values(holdings: DataFrame, prices: DataFrame) -> DataFrame:
    """Return per-account totals for the holdings that have a price in `prices` (symbol, ts, price)."""
    priced_df = mark_holdings(holdings, prices).where(F.isnotnull("price"))
    return priced_df.groupBy("account_id").agg(
        F.count("*").alias("priced_positions"),
        *(sum_or_zero(name).alias(name) for name in ("market_value", "unrealized_pnl")),
        F.max("ts").alias("last_tick_ts"),
    )


def check_exits(
    holdings: DataFrame,
    bars: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    rules: TradingRules = RISK_RULES,
) -> DataFrame:
    """Check each long holding against the four risk exit conditions on its symbol's latest bar."""
    price_conditions = price_exits(F.col("close"), F.col("avg_price"), rules)
    exit_flags = {f"{name}_hit": is_hit for name, is_hit in price_conditions.items()}
    exit_flags |= {
        f"{reason}_exit": F.col(flag) for flag, reason in EXIT_REASONS.items()
    }
    latest_df = get_latest_bars(with_exit_signals(bars, DAILY, thresholds)).select(
        "symbol", "bar_date", "close", *EXIT_REASONS
    )
    longs_df = holdings.where("quantity > 0").join(lookup_side(latest_df), "symbol")
    return longs_df.withColumns(exit_flags).select(
        "account_id",
        "symbol",
        "bar_date",
        "close",
        *exit_flags,
        F.greatest(*exit_flags).alias("should_exit"),
    )


def find_first_level_breaches(
    holdings: DataFrame,
    ticks: DataFrame,
    rules: TradingRules = RISK_RULES,
    min_slice_rows: int = MIN_SLICE_ROWS,
) -> DataFrame:
    """Return the first tick that breaches each long holding's stop-loss or take-profit level, or nulls if none does.

    To avoid joining holdings to ticks, exit levels and traded prices are unioned and sorted by price per symbol. The
    first tick below a level is then the earliest tick among the preceding rows. Negating prices and levels lets the
    same running minimum find the first tick above the take-profit level.
    """

    def stack_levels(stop: Column, take: Column) -> Column:
        return F.stack(F.lit(2), F.lit("stop"), stop, F.lit("take"), -take).alias(
            "reason", "level"
        )

    longs_df = holdings.where("quantity > 0 AND avg_price IS NOT NULL")
    levels_df = longs_df.select(
        "*",
        stack_levels(**exit_levels(F.col("avg_price"), rules)),
        F.lit(False).alias("is_print"),
    )
    first_ticks_df = (
        filter_priced_ticks(ticks)
        .groupBy("symbol", "price")
        .agg(F.min(tick_sort_struct()).alias("tick"))
    )
    prices_df = first_ticks_df.select(
        "symbol",
        "tick",
        stack_levels(F.col("price"), F.col("price")),
        F.lit(True).alias("is_print"),
    )

    # A tick exactly at a level sorts after the holding, so it does not count as a breach.
    level_series = Series(("symbol", "reason"), ("level", "is_print", "account_id"))
    union_df = levels_df.unionByName(prices_df, allowMissingColumns=True)
    breaches_df = with_preceding_aggregates(
        union_df,
        level_series,
        {"first_break": running_min(F.col("tick"))},
        min_slice_rows,
    )
    first_breach = F.min(
        F.when(F.isnotnull("first_break"), F.struct("first_break.*", "reason"))
    ).alias("hit")
    hits_df = (
        breaches_df.where("NOT is_print")
        .groupBy("account_id", "symbol", "quantity", "avg_price")
        .agg(first_breach)
    )
    pnl = (F.col("hit.price") - F.col("avg_price")) * F.col("quantity")
    return hits_df.select(
        "account_id",
        "symbol",
        "hit.reason",
        "hit.tick_id",
        "hit.ts",
        "hit.price",
        pnl.alias("pnl"),
    )
