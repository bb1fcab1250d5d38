"""Backtests of CSV files at any bar interval, such as intraday downloads and exports with quoted fields."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbars.operators import backtests, cleaning
from sparkbars.operators.series import PER_FILE
from sparkbars.settings import (
    BASIC_RULES,
    DEFAULT_THRESHOLDS,
    RISK_RULES,
    Thresholds,
    TradingRules,
)
from sparkbars.sources.bar_folder import CSV_EXTENSION, list_files, read_files
from sparkbars.sources.scratch import checkpoint_reliably, write_scratch_table
from sparkbars.sources.stored_table import overwrite_table

STRATEGY_RULES = {"basic": BASIC_RULES, "multifactor": RISK_RULES}
_BACKTESTS = {
    "basic": backtests.basic_backtest,
    "multifactor": backtests.multifactor_backtest,
}

_LEDGER_COLUMNS = (
    "file_name",
    "strategy",
    "seq",
    "ts",
    "action",
    "price",
    "shares",
    "pnl",
    "exit_reason",
    "cash",
)


class TimestampedBacktest(NamedTuple):
    """The output tables of a run. Each field is named after its stored table."""

    results: DataFrame
    ledger: DataFrame
    files_without_bars: DataFrame


def run_timestamped_backtest(
    spark: SparkSession,
    bar_folder: str,
    output: str,
    strategies: Sequence[str] | Mapping[str, TradingRules] = tuple(STRATEGY_RULES),
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    files: DataFrame | None = None,
    own_rules: Mapping[str, backtests.SignalRule] | None = None,
) -> TimestampedBacktest:
    """Backtest each '.csv' file independently with each of `strategies`, given as names or a name-to-rules mapping.

    Files are parsed by `cleaning.scan_timestamped_lines`. Writes three tables under `output`: `ledger` (timestamped
    trades), `results` (one row per file and strategy) and `files_without_bars` (dropped line counts by reason).
    Pass `files`, a DataFrame of the folder's file names, to avoid listing the folder again.

    `own_rules` registers custom strategies that `strategies` can select by name. Each uses its signal rule for entries
    and the multi-factor rules for exits. The signal rule may operate on a file's whole series.
    """
    own_rules = own_rules or {}
    available = STRATEGY_RULES | dict.fromkeys(own_rules, RISK_RULES)
    if not strategies or not available.keys() >= set(strategies):
        raise ValueError(f"choose one or more of the strategies {', '.join(available)}")
    if not isinstance(strategies, Mapping):
        strategies = {name: available[name] for name in strategies}

    lines = write_scratch_table(
        cleaning.scan_timestamped_lines(read_files(spark, bar_folder)), "lines"
    )
    bars = cleaning.timestamped_bars(lines)
    file_stats = checkpoint_reliably(_summarize_files(lines))
    csv_files = (list_files(spark, bar_folder) if files is None else files).where(
        F.col("file_name").endswith(CSV_EXTENSION)
    )
    files_without_bars = (
        csv_files.join(file_stats, "file_name", "left").fillna(0).where("bars = 0")
    )
    files_without_bars = overwrite_table(
        files_without_bars.select("file_name", *cleaning.DROP_REASONS),
        f"{output}/files_without_bars",
    )

    def run_strategy(name: str) -> DataFrame:
        settings = PER_FILE, thresholds, strategies[name]
        if name in own_rules:
            return backtests.backtest_signal_rule(
                bars, own_rules[name], *settings
            ).trades("ts")
        return _BACKTESTS[name](bars, *settings).trades("ts")

    trades = (
        run_strategy(name).withColumn("strategy", F.lit(name)) for name in strategies
    )
    ledger = overwrite_table(
        reduce(DataFrame.unionByName, trades).select(*_LEDGER_COLUMNS),
        f"{output}/ledger",
    )
    results = overwrite_table(
        _summarize_results(file_stats.where("bars > 0"), ledger, strategies),
        f"{output}/results",
    )
    return TimestampedBacktest(results, ledger, files_without_bars)


def _summarize_files(lines: DataFrame) -> DataFrame:
    """Return each file's bar count, first timestamp, last timestamp and close, and dropped line counts by reason."""
    is_bar = F.isnull("reason")
    return lines.groupBy("file_name").agg(
        F.count_if(is_bar).alias("bars"),
        F.min(F.when(is_bar, F.col("ts"))).alias("first_ts"),
        F.max(F.when(is_bar, F.struct("ts", "close"))).alias("last_bar"),
        *(
            F.count_if(F.col("reason") == reason).alias(reason)
            for reason in cleaning.DROP_REASONS
        ),
    )


def _summarize_results(
    file_stats: DataFrame, ledger: DataFrame, strategies: Mapping[str, TradingRules]
) -> DataFrame:
    is_buy = F.col("action") == "BUY"
    trade_stats = ledger.groupBy("file_name", "strategy").agg(
        F.count_if(is_buy).alias("buys"),
        F.count_if(~is_buy).alias("sells"),
        F.max_by("cash", "seq").alias("cash"),
        F.max_by(F.when(is_buy, F.col("shares")), "seq").alias("held"),
    )
    initial_capital = [
        F.struct(F.lit(name), F.lit(float(rules.capital)))
        for name, rules in strategies.items()
    ]
    runs = file_stats.select(
        "*", F.inline(F.array(*initial_capital)).alias("strategy", "capital")
    )
    return (
        runs.join(trade_stats, ["file_name", "strategy"], "left")
        .fillna(0, ["buys", "sells", "held"])
        .withColumn(
            "final_value",
            F.coalesce("cash", "capital") + F.col("held") * F.col("last_bar.close"),
        )
        .withColumn("last_ts", F.col("last_bar.ts"))
        .select(
            "file_name",
            "strategy",
            "bars",
            "first_ts",
            "last_ts",
            "buys",
            "sells",
            "final_value",
        )
    )
