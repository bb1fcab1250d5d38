"""What-if analyses of the multi-factor strategy. Each computes indicators once and backtests all variants in one pass."""

from __future__ import annotations

import dataclasses
import math
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkbars.functions.formatting import round_half_even
from sparkbars.functions.numeric import relative_change
from sparkbars.operators.backtests import (
    portfolio_totals,
    backtest_signal_table,
    with_market_total,
)
from sparkbars.operators.ledger import Backtest, Trigger
from sparkbars.operators.series import DAILY, Series
from sparkbars.operators.signals import (
    factor_flags,
    indicator_exit,
    is_long,
    long_factors,
    with_factor_indicators,
    with_multifactor_signals,
)
from sparkbars.settings import (
    DEFAULT_THRESHOLDS,
    FEE_RATE,
    RISK_RULES,
    SLIPPAGE,
    Thresholds,
    TradingRules,
)

OVERSOLD_CANDIDATES = (30, 45, 55)


@dataclass(frozen=True)
class ParameterGrid:
    """Candidate values for each parameter in a grid search; every combination is tested."""

    rsi_oversold: Sequence[int] = OVERSOLD_CANDIDATES
    trend_averages: Sequence[tuple[int, int]] = ((20, 50), (10, 30))
    stop_loss: Sequence[float] = (0.03, 0.05)
    take_profit: Sequence[float] = (0.1, 0.2)


DEFAULT_GRID = ParameterGrid()


def sweep_settings(
    bars: DataFrame,
    grid: ParameterGrid = DEFAULT_GRID,
    rules: TradingRules = RISK_RULES,
) -> DataFrame:
    """Backtest all symbols and return one row of portfolio totals per parameter combination in `grid`."""
    candidates = [
        Thresholds(rsi_oversold=oversold, sma_short=short, sma_long=long)
        for oversold, (short, long) in product(grid.rsi_oversold, grid.trend_averages)
    ]
    exit_rules = [
        dataclasses.replace(rules, stop_loss=stop_loss, take_profit=take_profit)
        for stop_loss, take_profit in product(grid.stop_loss, grid.take_profit)
    ]
    results_df = _threshold_backtest(bars, DAILY, candidates, exit_rules).results()
    return portfolio_totals(
        results_df, ["trigger_no", "rules_no"], rules.capital
    ).select(
        *(
            _lookup_parameter(candidates, "trigger_no", name)
            for name in ("rsi_oversold", "sma_short", "sma_long")
        ),
        *(
            _lookup_parameter(exit_rules, "rules_no", name)
            for name in ("stop_loss", "take_profit")
        ),
        F.col("series").alias("symbols"),
        F.col("sells").alias("total_trades"),
        "win_rate",
        "total_value",
        "portfolio_return",
        "mean_sharpe",
        "worst_drawdown",
    )


def walk_forward(
    bars: DataFrame,
    oversold_levels: Sequence[int] = OVERSOLD_CANDIDATES,
    rules: TradingRules = RISK_RULES,
) -> DataFrame:
    """Select each quarter's most profitable oversold level and report its out-of-sample profit in the next quarter.

    Indicators use the full history, but every symbol starts each quarter with no position. Profits are compared to the
    cent, and ties go to the lowest level. `default_profit` is the profit of the first level in `oversold_levels`.
    """
    candidates = [Thresholds(rsi_oversold=level) for level in oversold_levels]
    bars_with_quarter = bars.withColumn("quarter_start", F.trunc("bar_date", "quarter"))
    account_series = Series(("symbol", "quarter_start"), DAILY.order)
    results_df = _threshold_backtest(
        bars_with_quarter, account_series, candidates, [rules]
    ).results()
    profits_df = results_df.groupBy(
        "quarter_start", _lookup_parameter(candidates, "trigger_no", "rsi_oversold")
    ).agg(F.sum(F.col("final_value") - rules.capital).alias("profit"))
    level_profit = F.struct("rsi_oversold", "profit")
    quarterly_df = profits_df.groupBy("quarter_start").agg(
        F.max_by(
            level_profit,
            F.struct(round_half_even(F.col("profit"), 2), -F.col("rsi_oversold")),
        ).alias("best"),
        F.map_from_entries(F.collect_list(level_profit)).alias("profit_at"),
    )
    previous_best = F.lag("best").over(Window.orderBy("quarter_start"))
    out_of_sample_df = quarterly_df.withColumn("chosen", previous_best).dropna(
        subset="chosen"
    )
    return out_of_sample_df.select(
        "quarter_start",
        "chosen.rsi_oversold",
        F.col("chosen.profit").alias("train_profit"),
        F.col("profit_at")[F.col("chosen.rsi_oversold")].alias("test_profit"),
        F.col("profit_at")[oversold_levels[0]].alias("default_profit"),
    )


def compare_costs(
    bars: DataFrame,
    fee_rate: float = FEE_RATE,
    slippage: float = SLIPPAGE,
    rules: TradingRules = RISK_RULES,
) -> DataFrame:
    """Return each symbol's trade counts, fees and final value with transaction costs, and its final value without."""
    signals_df = with_multifactor_signals(bars)
    cost_rules = dataclasses.replace(rules, fee_rate=fee_rate, slippage=slippage)
    zero_cost_rules = dataclasses.replace(rules, fee_rate=0.0, slippage=0.0)
    results_df = Backtest(
        signals_df,
        DAILY,
        [Trigger.on_signal(signals_df)],
        [cost_rules, zero_cost_rules],
    ).results()
    return results_df.groupBy("symbol").agg(
        *(
            F.min_by(name, "rules_no").alias(name)
            for name in ("buys", "sells", "fees", "final_value")
        ),
        F.max_by("final_value", "rules_no").alias("cost_free_value"),
    )


def compare_exits(
    trades: DataFrame, account_keys: Sequence[str] = DAILY.keys
) -> DataFrame:
    """Aggregate `Backtest.trades` by exit reason: sell count, win rate, total PnL, mean return and mean bars held."""
    trade_series = Series(tuple(account_keys), ("seq",))
    holding_metrics = {
        "bars_held": F.col("bar_no") - trade_series.previous("bar_no"),
        "ret": relative_change("price", trade_series.previous("price")),
    }
    return (
        trades.withColumns(holding_metrics)
        .where("action = 'SELL'")
        .groupBy("exit_reason")
        .agg(
            F.count("*").alias("sales"),
            (F.count_if(F.col("pnl") > 0) / F.count("*")).alias("win_rate"),
            F.sum("pnl").alias("total_pnl"),
            F.avg("ret").alias("mean_return"),
            F.avg("bars_held").alias("mean_bars_held"),
        )
    )


def compare_forecasters(
    bars: DataFrame, scores: DataFrame, rules: TradingRules = RISK_RULES
) -> DataFrame:
    """Backtest buying whenever a model's current `p_up` predicts a rise, and return portfolio totals per model."""
    backtest = backtest_signal_table(
        bars, scores.withColumnRenamed("p_up", "signal"), "model_name", rules=rules
    )
    totals_df = portfolio_totals(
        backtest.results(), ["model_name"], rules.capital
    ).withColumnRenamed("series", "symbols")
    return totals_df.select(
        "model_name",
        "symbols",
        "buys",
        "sells",
        "win_rate",
        "total_value",
        "portfolio_return",
    )


def attribute_returns(
    bars: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    rules: TradingRules = RISK_RULES,
) -> DataFrame:
    """Attribute the strategy's return to its three factors using Shapley values, per symbol and for the market.

    An entry requires all factors, so no trade can be attributed to a single one. Instead the strategy is rerun on every
    subset of the factors with unchanged exits. Factors only filter entries, so the empty subset enters whenever it can,
    and its return is reported as the factor 'baseline'. A factor's `contribution` is its marginal return, averaged over
    all factor orderings; the three contributions and the baseline sum to `strategy_return`.
    `standalone_return` is the return from entering on that factor alone.
    """
    signals_df = with_multifactor_signals(bars, DAILY, thresholds)
    return attribute_to_filters(
        signals_df, long_factors(signals_df), indicator_exit(signals_df), rules
    )


def attribute_to_filters(
    bars: DataFrame,
    factors: Mapping[str, Column],
    exit_reason: Column,
    rules: TradingRules = RISK_RULES,
) -> DataFrame:
    """Attribute returns as in `attribute_returns`, for any strategy that enters when all `factors` are true."""
    subsets = [
        frozenset(names)
        for size in range(len(factors) + 1)
        for names in combinations(factors, size)
    ]
    entry_conditions = (
        reduce(operator.and_, map(factors.get, sorted(subset)), F.lit(True))
        for subset in subsets
    )
    triggers = [Trigger(condition, exit_reason) for condition in entry_conditions]

    def sum_profit(trigger_no: int) -> Column:
        final_value = F.sum(
            F.when(F.col("trigger_no") == trigger_no, F.col("final_value"))
        )
        return (final_value - rules.capital).alias(f"profit_{trigger_no}")

    results_df = Backtest(bars, DAILY, triggers, [rules]).results()
    profits_df = results_df.groupBy("symbol").agg(
        F.lit(rules.capital).alias("invested"), *map(sum_profit, range(len(subsets)))
    )
    subset_returns = {
        subset: F.try_divide(f"profit_{index}", "invested")
        for index, subset in enumerate(subsets)
    }

    def build_row(name: str, contribution: Column, standalone_return: Column) -> Column:
        return F.struct(
            F.lit(name).alias("factor"),
            contribution.alias("contribution"),
            standalone_return.alias("standalone_return"),
            subset_returns[frozenset(factors)].alias("strategy_return"),
        )

    def build_shapley_row(factor: str) -> Column:
        contribution = sum(
            (subset_returns[subset] - subset_returns[subset - {factor}])
            / (len(subset) * math.comb(len(factors), len(subset)))
            for subset in subsets
            if factor in subset
        )
        return build_row(factor, contribution, subset_returns[frozenset([factor])])

    baseline = build_row(
        "baseline", subset_returns[frozenset()], subset_returns[frozenset()]
    )
    return with_market_total(profits_df).select(
        "scope", "symbol", F.inline(F.array(baseline, *map(build_shapley_row, factors)))
    )


def _threshold_backtest(
    bars: DataFrame,
    account_series: Series,
    candidates: Sequence[Thresholds],
    rules: Sequence[TradingRules],
) -> Backtest:
    indicators_df = with_factor_indicators(bars, DAILY, candidates)
    flag_sets = [factor_flags(indicators_df, thresholds) for thresholds in candidates]
    return Backtest(
        indicators_df,
        account_series,
        [Trigger(is_long(flags), indicator_exit(flags)) for flags in flag_sets],
        rules,
    )


def _lookup_parameter(
    candidates: Sequence[object], index_col: str, name: str
) -> Column:
    """Return the attribute `name` of the candidate whose index is in `index_col`."""
    return F.lit([getattr(candidate, name) for candidate in candidates])[
        F.col(index_col)
    ].alias(name)
