"""PnL, exits and daily exposure for recorded trades, long or short, open or closed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkbars.functions.clock import to_utc_date
from sparkbars.functions.numeric import ratio_or_zero, sum_or_zero
from sparkbars.operators.joins import lookup_side, salted_join
from sparkbars.operators.series import DAILY, get_latest_rows
from sparkbars.operators.signals import price_exits, with_exit_signals
from sparkbars.settings import DEFAULT_THRESHOLDS, RISK_RULES, Thresholds, TradingRules
from sparkbars.sources.scratch import checkpoint_reliably

# Number of positions per symbol and month that one task handles before the join key is salted further.
_POSITIONS_PER_SALT = 20_000


def is_long_trade() -> Column:
    """Return true only if the side is exactly 'long'. Any other side, including null, is treated as short."""
    return F.col("side").eqNullSafe("long")


def direction() -> Column:
    """Return 1 for a long trade and -1 for a short trade."""
    return F.when(is_long_trade(), 1).otherwise(-1)


def is_completed() -> Column:
    """Return true if both the exit date and the exit price are non-null."""
    return F.isnotnull("exit_date") & F.isnotnull("exit_price")


def realized_pnl() -> Column:
    """Return the PnL before costs for a completed trade, and null otherwise."""
    entry_price = F.col("entry_price")
    exit_price = F.col("exit_price")
    pnl_per_share = F.when(is_long_trade(), exit_price - entry_price).otherwise(
        entry_price - exit_price
    )
    return F.when(is_completed(), pnl_per_share * F.col("quantity"))


def with_pnl(trades: DataFrame) -> DataFrame:
    """Add `is_long`, `is_open` and `pnl`."""
    return trades.withColumns(
        {
            "is_long": is_long_trade(),
            "is_open": F.isnull("exit_date"),
            "pnl": realized_pnl(),
        }
    )


def win_rates(trades: DataFrame) -> DataFrame:
    """Compute trade counts, PnL and profit factor per account. Break-even trades lower `win_rate` but not `win_ratio`."""
    pnl = F.col("pnl")
    wins = F.count_if(pnl > 0)
    losses = F.count_if(pnl < 0)
    return (
        with_pnl(trades)
        .groupBy("account_id")
        .agg(
            F.count("*").alias("all_trades"),
            F.count(pnl).alias("completed"),
            wins.alias("wins"),
            losses.alias("losses"),
            sum_or_zero(pnl).alias("total_pnl"),
            ratio_or_zero(wins, F.count(pnl)).alias("win_rate"),
            ratio_or_zero(wins, wins + losses).alias("win_ratio"),
            F.try_divide(
                sum_or_zero(F.when(pnl > 0, pnl)), -F.sum(F.when(pnl < 0, pnl))
            ).alias("profit_factor"),
        )
    )


def with_merge_columns(trades: DataFrame) -> DataFrame:
    """Add `exit_id` and `outcome`, which `build_exit_updates` uses to record the applied exit and its effect."""
    return trades.withColumns(
        {"exit_id": F.lit(None).cast("long"), "outcome": F.lit("unchanged")}
    )


def build_exit_updates(stored_trades: DataFrame, exits: DataFrame) -> DataFrame:
    """Return updated rows for the stored trades that have a complete exit newer than the last one applied."""
    latest_exits = get_latest_rows(
        exits.where(is_completed()), ["trade_id"], ["exit_id"]
    )
    update_columns = ("exit_id", "exit_date", "exit_price")
    exit_reports = latest_exits.select(
        "trade_id", F.struct(*update_columns).alias("report")
    )
    first_outcome = F.when(F.isnull("exit_date"), "closed").otherwise("corrected")
    return (
        stored_trades.join(exit_reports, "trade_id")
        .where("exit_id IS NULL OR exit_id < report.exit_id")
        .withColumn(
            "outcome",
            F.when(F.isnull("exit_id"), first_outcome).otherwise(F.col("outcome")),
        )
        .withColumns({name: F.col(f"report.{name}") for name in update_columns})
        .drop("report")
    )


def find_rejected_exits(trades: DataFrame, exits: DataFrame) -> DataFrame:
    """Return the distinct exits that cannot be applied, each with a rejection `reason`."""
    reason = (
        F.when(F.isnull("exit_date"), "no_exit_date")
        .when(F.isnull("exit_price"), "no_exit_price")
        .when(F.isnull("is_known"), "unknown_trade")
    )
    joined = exits.distinct().join(
        trades.select("trade_id", F.lit(True).alias("is_known")), "trade_id", "left"
    )
    return joined.select(*exits.columns, reason.alias("reason")).dropna(subset="reason")


def replay_exits(
    trades: DataFrame,
    bars: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    rules: TradingRules = RISK_RULES,
) -> DataFrame:
    """For each long trade, find the first bar after its entry day that triggers a risk exit, and why; nulls if none.

    A position always closes by the next indicator exit, so those exits split each series into segments. A trade is
    checked only against the segment that follows its entry day, found by joining on symbol and month.
    """
    exit_date = F.when(F.isnotnull("indicator_exit"), F.col("bar_date"))
    segments = checkpoint_reliably(
        with_exit_signals(bars, DAILY, thresholds)
        .withColumn("last_exit", F.max(exit_date).over(DAILY.earlier))
        .groupBy("symbol", "last_exit")
        .agg(
            F.coalesce("last_exit", F.date_sub(F.min("bar_date"), 1)).alias("since"),
            F.max("bar_date").alias("until"),
            F.sort_array(
                F.collect_list(F.struct("bar_date", "close", "indicator_exit"))
            ).alias("bars"),
        )
    )
    first_days = segments.where(F.isnull("last_exit")).select(
        "symbol", F.col("since").alias("first_day")
    )
    entries = trades.where(is_long_trade()).join(
        lookup_side(first_days), "symbol", "left"
    )
    entries = entries.withColumn(
        "day", F.greatest(to_utc_date("entry_date"), "first_day")
    )
    entries = entries.withColumn("month", F.trunc("day", "month"))
    monthly_segments = segments.withColumn(
        "month", _explode_months("since", "until")
    ).groupBy("symbol", "month")
    monthly_segments = monthly_segments.agg(
        F.collect_list(F.struct("since", "until", "bars")).alias("stretches")
    )
    matching_segments = F.filter(
        "stretches",
        lambda seg: (seg["since"] <= F.col("day")) & (F.col("day") < seg["until"]),
    )

    def exit_reason(bar: Column) -> Column:
        conditions = price_exits(bar["close"], F.col("entry_price"), rules)
        return F.coalesce(
            *(F.when(condition, name) for name, condition in conditions.items()),
            bar["indicator_exit"],
        )

    first_exit_index = F.array_position(
        F.transform("bars", lambda bar: exit_reason(bar).isNotNull()), True
    )
    replayed_trades = (
        salted_join(
            entries, monthly_segments, ["symbol", "month"], ["trade_id"], how="left"
        )
        .withColumn(
            "bars",
            F.filter(
                F.get(matching_segments, 0)["bars"],
                lambda bar: bar["bar_date"] > F.col("day"),
            ),
        )
        .withColumn("bars_held", first_exit_index)
        .withColumn("exit_bar", F.get("bars", F.col("bars_held").cast("int") - 1))
    )
    return replayed_trades.select(
        "trade_id",
        exit_reason(F.col("exit_bar")).alias("reason"),
        F.col("exit_bar.bar_date").alias("rule_date"),
        F.col("exit_bar.close").alias("rule_price"),
        F.nullif("bars_held", F.lit(0)).alias("bars_held"),
        ((F.col("exit_bar.close") - F.col("entry_price")) * F.col("quantity")).alias(
            "rule_pnl"
        ),
    )


def open_exposure(trades: DataFrame, bars: DataFrame) -> DataFrame:
    """Mark open trades to market at each day's close, per account and date. A trade's exit day is excluded.

    Trades are split at month boundaries, pre-aggregated per account and date range, and joined only to that month's
    bars for their symbol. The cost therefore scales with the days that positions are open, not with the full history.
    """
    monthly_bars = checkpoint_reliably(
        bars.groupBy("symbol", F.trunc("bar_date", "month").alias("month")).agg(
            F.collect_list(F.struct("bar_date", "close")).alias("bars")
        )
    )
    listing_ranges = monthly_bars.groupBy("symbol").agg(
        F.min("month").alias("listed_from"),
        F.last_day(F.max("month")).alias("listed_to"),
    )
    holding_periods = trades.join(lookup_side(listing_ranges), "symbol").withColumns(
        {
            "first_day": F.greatest(to_utc_date("entry_date"), "listed_from"),
            "last_day": F.least(F.date_sub(to_utc_date("exit_date"), 1), "listed_to"),
        }
    )
    quantity = F.col("quantity").cast("double")
    monthly_positions = (
        holding_periods.where("first_day <= last_day")
        .withColumn("month", _explode_months("first_day", "last_day"))
        .withColumn("first_day", F.greatest("first_day", "month"))
        .withColumn("last_day", F.least("last_day", F.last_day("month")))
        .groupBy("account_id", "symbol", "month", "first_day", "last_day")
        .agg(
            F.count("*").alias("trades"),
            sum_or_zero(F.when(is_long_trade(), quantity)).alias("long_shares"),
            sum_or_zero(F.when(~is_long_trade(), quantity)).alias("short_shares"),
            F.sum(direction() * quantity * F.col("entry_price")).alias("net_cost"),
        )
    )
    long_value = F.col("long_shares") * F.col("close")
    short_value = F.col("short_shares") * F.col("close")
    return (
        salted_join(
            checkpoint_reliably(monthly_positions),
            monthly_bars,
            ["symbol", "month"],
            ["account_id"],
            _POSITIONS_PER_SALT,
        )
        .select("*", F.inline("bars"))
        .where("bar_date BETWEEN first_day AND last_day")
        .groupBy("account_id", "bar_date")
        .agg(
            F.sum("trades").alias("open_trades"),
            F.sum(long_value).alias("long_value"),
            F.sum(short_value).alias("short_value"),
            F.sum(long_value - short_value - F.col("net_cost")).alias("unrealized_pnl"),
        )
    )


def _explode_months(start_col: str, end_col: str) -> Column:
    """Explode into one row per calendar month from `start_col` to `end_col`, given as the first day of the month."""
    return F.explode(
        F.sequence(
            F.trunc(start_col, "month"),
            F.trunc(end_col, "month"),
            F.expr("INTERVAL 1 MONTH"),
        )
    )
