"""Formatting, cleaning and summaries for the trade log, a loosely typed table that may be edited manually."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkbars.functions.formatting import (
    round_half_even,
    rounded_ratio,
    format_trade_line,
)
from sparkbars.functions.numeric import sum_or_zero
from sparkbars.functions.parsing import (
    parse_logged_date,
    parse_logged_profit,
    parse_number,
)
from sparkbars.operators.joins import salted_join

LOG_FIELDS = ("symbol", "trade_date", "action", "shares", "price", "pnl")
TRADE_KEY = ("symbol", "trade_date", "action")


def as_log_rows(ledger: DataFrame) -> DataFrame:
    """Format ledger rows as `LOG_FIELDS`, with a rounded price and a string pnl, and add a human-readable `line`."""
    return ledger.withColumns(
        {
            "line": format_trade_line(),
            "trade_date": F.col("bar_date").cast("string"),
            "price": round_half_even(F.col("price"), 2),
            "pnl": F.coalesce(F.col("pnl").cast("string"), F.lit("")),
        }
    )


def filter_unlogged_rows(log_rows: DataFrame, log: DataFrame) -> DataFrame:
    """Return the rows with no exact match in `log` on `TRADE_KEY`."""
    return log_rows.join(
        log.select(*TRADE_KEY).distinct(), list(TRADE_KEY), "left_anti"
    )


def with_repairs(log: DataFrame) -> DataFrame:
    """Add each row's `status` (kept, repeat or rejected), its trade's `kept_id` and its normalized fields (`repaired`).

    A row is rejected if its date or action cannot be parsed or its shares or price is null; `faults` lists the errors.
    Valid rows are duplicates if they match on those four fields and the symbol. The first row of each trade is kept,
    with rows that have a numeric pnl taking priority.
    """
    normalized_action = F.translate(F.trim("action"), "buysel", "BUYSEL")
    fields = {
        "trade_date": parse_logged_date(F.col("trade_date")),
        "action": F.when(normalized_action.isin("BUY", "SELL"), normalized_action),
        "shares": F.col("shares"),
        "price": F.col("price") + 0.0,
    }
    parsed = log.withColumn(
        "repaired",
        F.struct("symbol", *(field.alias(name) for name, field in fields.items())),
    )
    errors = F.array_compact(
        F.array(
            *(F.when(F.isnull(f"repaired.{name}"), f"bad_{name}") for name in fields)
        )
    )
    parsed = parsed.withColumn("faults", errors)
    is_valid = F.array_size("faults") == 0

    dedup_order = F.struct(F.isnull(parse_number(F.col("pnl"))), "log_id")
    kept_ids = (
        parsed.where(is_valid)
        .groupBy("repaired")
        .agg(F.min(dedup_order)["log_id"].alias("kept_id"))
    )
    valid_rows = salted_join(parsed.where(is_valid), kept_ids, ["repaired"], ["log_id"])
    status = (
        F.when(~is_valid, "rejected")
        .when(F.col("log_id") == F.col("kept_id"), "kept")
        .otherwise("repeat")
    )
    return valid_rows.unionByName(
        parsed.where(~is_valid), allowMissingColumns=True
    ).withColumn("status", status)


def with_profit(log: DataFrame) -> DataFrame:
    """Add `profit`, the pnl string parsed as a number: 0 if blank and null if unparseable."""
    return log.withColumn("profit", parse_logged_profit(F.col("pnl")))


def overall_summary(log: DataFrame) -> DataFrame:
    """Compute row counts, profit, wins, losses and win ratio for a batch or streaming log. An empty log yields no row."""
    return with_profit(log).agg(*_summary_aggregates()).where("log_rows > 0")


def summary_by_symbol(log: DataFrame) -> DataFrame:
    """Summarize the log per symbol (scope 'symbol') and overall (scope 'all') in one pass. Null symbols become ''."""
    filled_log = with_profit(log).fillna("", "symbol")
    scope = F.when(F.grouping("symbol") == 1, "all").otherwise("symbol")
    summary = (
        filled_log.rollup("symbol")
        .agg(scope.alias("scope"), *_summary_aggregates())
        .fillna("", "symbol")
    )
    return summary.select(
        "scope", *(name for name in summary.columns if name != "scope")
    )


def _summary_aggregates() -> list[Column]:
    profit = F.col("profit")
    wins = F.count_if(profit > 0)
    losses = F.count_if(profit < 0)
    return [
        F.count("*").alias("log_rows"),
        F.count_if(profit.isNull()).alias("unreadable"),
        round_half_even(sum_or_zero(profit), 2).alias("total_pnl"),
        wins.alias("wins"),
        losses.alias("losses"),
        rounded_ratio(wins, wins + losses, 4).alias("win_ratio"),
    ]
