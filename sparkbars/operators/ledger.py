"""Backtest signals into trades, equity curves and summary results, with one independent account per series.

Spark computes the entry and exit conditions and sorts the bars. They then stream through Python in Arrow batches, with
only the current account state kept between batches, so no series has to fit in memory.
"""

from __future__ import annotations

import dataclasses
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from sparkbars.functions.numeric import ratio_or_zero, sum_or_zero
from sparkbars.operators.account import Account, Trade
from sparkbars.operators.series import Series
from sparkbars.operators.signals import indicator_exit
from sparkbars.settings import BARS_PER_YEAR, TradingRules

ENTRY_SIGNAL = 0.5

TRADE_SCHEMA = "seq bigint, action string, price double, shares bigint, pnl double, exit_reason string"
EQUITY_SCHEMA = "cash double, shares bigint, equity double, ret double, drawdown double, bought boolean, pnl double, fees double"

# The `Account.trade` keyword arguments that correspond to a trigger's fields, in order.
_CONDITIONS = ("entries", "exit_reasons", "trailing_stops")

Report = dict[str, np.ndarray]


@dataclass(frozen=True)
class Trigger:
    """An entry condition, a reason to exit regardless of price (null to hold), and an optional trailing stop level."""

    enter: Column
    exit_reason: Column
    trailing_stop: Column | None = None

    @classmethod
    def on_signal(cls, signals_df: DataFrame) -> Trigger:
        """Create a trigger that buys on a `signal` above `ENTRY_SIGNAL` and sells when overbought or bearish."""
        return cls(
            (signals_df["signal"] > ENTRY_SIGNAL) & ~F.isnan("signal"),
            indicator_exit(signals_df),
        )


@dataclass(frozen=True)
class SizingRule:
    """Position sizing: `shares(cash, *values)` receives the available cash and the bar's `columns` (None for null).

    The share count is truncated, and nothing is bought unless it is positive. It is not capped by the available cash.
    """

    columns: Sequence[str]
    shares: Callable[..., float | None]


@dataclass(frozen=True)
class Backtest:
    """Backtests each series of numbered `bars` under every combination of `triggers` and `rules`, in one pass.

    `trigger_no` and `rules_no` identify the combination in the output. `rule_columns` are columns, constant within a
    series, that override the `TradingRules` fields of the same name. Set `is_arranged` to skip the sort when each
    series is already in one partition, ordered from bar 1. `is_idle` flags interior bars on which no position can be
    open or opened; only the equity curve needs them. `sizing` overrides the rules' position fraction.
    `opening` names an `ACCOUNT_SCHEMA` struct column with each series' initial state; null starts a new account.
    """

    bars: DataFrame
    series: Series
    triggers: Sequence[Trigger]
    rules: Sequence[TradingRules]
    rule_columns: Sequence[str] = ()
    is_arranged: bool = False
    is_idle: Column | None = None
    sizing: SizingRule | None = None
    opening: str | None = None

    @classmethod
    def of_signals(
        cls,
        signals_df: DataFrame,
        series: Series,
        rules: TradingRules,
        sizing: SizingRule | None = None,
    ) -> Backtest:
        """Create a backtest from bars that have a strategy's `signal` and flag columns."""
        return cls(
            signals_df, series, [Trigger.on_signal(signals_df)], [rules], sizing=sizing
        )

    def trades(self, *extra_cols: str) -> DataFrame:
        """Return one row per trade: seq, action, price, shares, remaining cash and, for sells, exit_reason and gross pnl."""
        return self._scan(
            self._active_bars(),
            _AccountSimulator.trades,
            f"{TRADE_SCHEMA}, cash double",
            extra_cols,
        )

    def equity(self, *extra_cols: str) -> DataFrame:
        """Return one row per bar, after its trades: cash, shares, equity, ret, drawdown, bought, pnl and fees."""
        return self._scan(
            self.bars, _AccountSimulator.equity, EQUITY_SCHEMA, extra_cols
        )

    def results(self) -> DataFrame:
        """Return one row per series and combination, with the metrics from `summarize_equity`."""
        changes_df = self._scan(
            self._active_bars(), _AccountSimulator.equity_changes, EQUITY_SCHEMA, ()
        )
        return summarize_equity(
            changes_df, (*self.series.keys, "trigger_no", "rules_no")
        )

    def _active_bars(self) -> DataFrame:
        return self.bars if self.is_idle is None else self.bars.where(~self.is_idle)

    def _scan(
        self,
        bars: DataFrame,
        report_fn: Callable[..., Report],
        ddl: str,
        extra_cols: Sequence[str],
    ) -> DataFrame:
        passthrough_cols = list(
            dict.fromkeys(
                (*self.series.keys, *self.series.order, "bar_no", "close", *extra_cols)
            )
        )
        input_cols = [
            F.struct(
                F.coalesce(trigger.enter, F.lit(False)),
                trigger.exit_reason.cast("string"),
                *([] if trigger.trailing_stop is None else [trigger.trailing_stop]),
            ).alias(f"trigger_{index}")
            for index, trigger in enumerate(self.triggers)
        ]
        if self.sizing:
            input_cols += [
                F.col(name).alias(f"sizing_{index}")
                for index, name in enumerate(self.sizing.columns)
            ]
        if self.opening:
            input_cols.append(F.col(self.opening).alias("opening"))
        row_no = F.col("bar_no") if self.is_arranged else self.series.row_number()
        input_df = bars.select(
            *passthrough_cols, *self.rule_columns, *input_cols
        ).withColumn("opens_series", row_no == 1)
        if not self.is_arranged:
            input_df = input_df.sortWithinPartitions(
                *self.series.keys, *self.series.order
            )

        report_schema = StructType.fromDDL(f"trigger_no int, rules_no int, {ddl}")
        arrow_types = {
            field.name: to_arrow_type(field.dataType) for field in report_schema
        }
        settings = (tuple(self.rules), tuple(self.rule_columns), self.sizing)
        worker = _BacktestWorker(
            report_fn, len(self.triggers), *settings, passthrough_cols, arrow_types
        )
        return input_df.mapInArrow(
            worker.run,
            StructType(
                input_df.select(*passthrough_cols).schema.fields + report_schema.fields
            ),
        )


def summarize_equity(equity_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate equity curves into trade counts, profit, final value, Sharpe ratio, drawdown and win rate.

    Unchanged bars between the first and the last may be omitted from the input; they count as returns of 0.
    """
    totals_df = equity_df.groupBy(*keys).agg(
        (F.max("bar_no") - F.min("bar_no") + 1).alias("bars"),
        F.count_if("bought").alias("buys"),
        F.count("pnl").alias("sells"),
        F.count_if(F.col("pnl") > 0).alias("wins"),
        sum_or_zero("pnl").alias("realized_pnl"),
        F.sum("fees").alias("fees"),
        F.max_by("cash", "bar_no").alias("final_cash"),
        F.max_by(F.col("shares") * F.col("close"), "bar_no").alias("open_value"),
        F.max_by("equity", "bar_no").alias("final_value"),
        F.min("drawdown").alias("max_drawdown"),
        F.count_if(F.isnull("ret")).alias("_undefined"),
        F.count("ret").alias("_listed"),
        F.avg("ret").alias("_mean"),
        F.var_pop("ret").alias("_variance"),
    )
    periods = F.col("bars") - F.col("_undefined")
    observed_count = F.col("_listed")
    mean = F.col("_mean")
    observed_fraction = F.try_divide(observed_count, periods)
    sum_of_squares = observed_count * (
        F.col("_variance") + mean * mean * (1 - observed_fraction)
    )
    stddev = F.sqrt(F.try_divide(sum_of_squares, periods - 1))
    ratios = {
        "sharpe_ratio": ratio_or_zero(
            mean * observed_fraction * math.sqrt(BARS_PER_YEAR), stddev
        ),
        "win_rate": ratio_or_zero("wins", "sells"),
    }
    return totals_df.withColumns(ratios).drop(
        "_undefined", "_listed", "_mean", "_variance"
    )


@dataclass
class _AccountSimulator:
    """An account and its equity curve state. Each method trades the next bars and returns a report indexed by `bar`."""

    account: Account
    last_equity: float = math.nan
    peak: float = -math.inf

    def trades(self, closes: np.ndarray, **conditions) -> Report:
        trades = self.account.trade(closes.tolist(), **conditions)
        return dict(
            zip(
                Trade._fields,
                np.array(trades, dtype=object).reshape(-1, len(Trade._fields)).T,
            )
        )

    def equity(self, closes: np.ndarray, **conditions) -> Report:
        num_bars = len(closes)
        balances = [self.account.cash]
        holdings = [self.account.held]
        change_indices = [0]
        bought = np.zeros(num_bars, bool)
        pnl = np.full(num_bars, np.nan)
        fees = np.zeros(num_bars)
        for trade in self.account.trade(closes.tolist(), **conditions):
            balances.append(trade.cash)
            holdings.append(trade.held)
            change_indices.append(trade.bar)
            fees[trade.bar] += trade.fee
            if trade.held:
                bought[trade.bar] = True
            else:
                pnl[trade.bar] = trade.pnl

        run_lengths = [
            end - start for start, end in pairwise([*change_indices, num_bars])
        ]
        cash = np.array(balances, float).repeat(run_lengths)
        shares = np.array(holdings).repeat(run_lengths)
        equity = cash + shares * closes
        prev_equity = np.concatenate(([self.last_equity], equity[:-1]))
        peak = np.maximum(np.maximum.accumulate(equity), self.peak)
        self.last_equity, self.peak = equity[-1], peak[-1]
        return {
            "bar": np.arange(num_bars),
            "cash": cash,
            "shares": shares,
            "equity": equity,
            "ret": equity / np.where(prev_equity == 0, np.nan, prev_equity) - 1,
            "drawdown": equity / np.where(peak == 0, np.nan, peak) - 1,
            "bought": bought,
            "pnl": pnl,
            "fees": fees,
        }

    def equity_changes(self, closes: np.ndarray, **conditions) -> Report:
        curve = self.equity(closes, **conditions)
        keep_mask = (curve["ret"] != 0) | curve["bought"] | ~np.isnan(curve["pnl"])
        keep_mask[-1] = True
        return {name: values[keep_mask] for name, values in curve.items()}


@dataclass(frozen=True)
class _BacktestWorker:
    """Runs in a Python worker: splits each batch by series, runs that series' simulators and combines their reports."""

    report: Callable[..., Report]
    trigger_count: int
    rules: tuple[TradingRules, ...]
    rule_columns: tuple[str, ...]
    sizing: SizingRule | None
    passed: list[str]
    added: dict[str, pa.DataType]

    def run(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        simulators = {}
        for batch in batches:
            closes = _to_numpy(batch["close"])
            is_series_start = _to_numpy(batch["opens_series"])
            triggers = [
                [
                    _to_numpy(condition).tolist()
                    for condition in batch[f"trigger_{index}"].flatten()
                ]
                for index in range(self.trigger_count)
            ]
            reports = []
            for start, stop in pairwise(
                sorted({0, *np.flatnonzero(is_series_start).tolist(), len(closes)})
            ):
                if is_series_start[start]:
                    simulators = self._open_books(batch, start)
                sizing_fn = self.sizing and partial(
                    self._wanted_shares, batch[start:stop]
                )
                for (trigger_no, rules_no), simulator in simulators.items():
                    conditions = dict(
                        zip(
                            _CONDITIONS,
                            (values[start:stop] for values in triggers[trigger_no]),
                        )
                    )
                    report = self.report(
                        simulator,
                        closes[start:stop],
                        **conditions,
                        wanted_shares=sizing_fn,
                    )
                    rows = report["bar"].astype(np.int64) + start
                    labels = {
                        "trigger_no": np.full(len(rows), trigger_no),
                        "rules_no": np.full(len(rows), rules_no),
                    }
                    reports.append(report | labels | {"row": rows})
            if reports:
                yield self._assemble(batch, reports)

    def _wanted_shares(
        self, bars: pa.RecordBatch, bar_index: int, cash: float
    ) -> float | None:
        values = (
            bars[f"sizing_{index}"][bar_index].as_py()
            for index in range(len(self.sizing.columns))
        )
        return self.sizing.shares(cash, *values)

    def _open_books(
        self, batch: pa.RecordBatch, row_index: int
    ) -> dict[tuple[int, int], _AccountSimulator]:
        overrides = {name: batch[name][row_index].as_py() for name in self.rule_columns}
        initial_state = (
            "opening" in batch.column_names and batch["opening"][row_index].as_py()
        )
        series_rules = [
            dataclasses.replace(rules, **overrides) if overrides else rules
            for rules in self.rules
        ]
        return {
            (trigger_no, rules_no): _AccountSimulator(
                Account(rules, **(initial_state or {"cash": rules.capital}))
            )
            for trigger_no in range(self.trigger_count)
            for rules_no, rules in enumerate(series_rules)
        }

    def _assemble(self, batch: pa.RecordBatch, reports: list[Report]) -> pa.RecordBatch:
        result = batch.select(self.passed).take(
            np.concatenate([report["row"] for report in reports])
        )
        for name, arrow_type in self.added.items():
            values = np.concatenate([report[name] for report in reports])
            result = result.append_column(
                name, pa.array(values, arrow_type, from_pandas=True)
            )
        return result


def _to_numpy(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)
