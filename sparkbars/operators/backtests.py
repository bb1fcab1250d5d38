"""Backtests for the two built-in strategies and for external signals, plus reports on their results."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkbars.functions.formatting import round_half_even
from sparkbars.functions.numeric import (
    nan_as_null,
    ratio_or_zero,
    relative_change,
    sum_or_zero,
)
from sparkbars.operators.bars import number_bars
from sparkbars.operators.joins import salted_join
from sparkbars.operators.ledger import ENTRY_SIGNAL, Backtest, SizingRule, Trigger
from sparkbars.operators.series import DAILY, INTRADAY, Series, get_latest_rows
from sparkbars.operators.series_rules import SeriesRule, with_series_signals
from sparkbars.operators.signals import (
    with_basic_signals,
    with_custom_signals,
    with_exit_signals,
    with_multifactor_signals,
)
from sparkbars.settings import (
    BASIC_RULES,
    DEFAULT_THRESHOLDS,
    RISK_RULES,
    Thresholds,
    TradingRules,
)
from sparkbars.sources.scratch import checkpoint_reliably

BASIC_LEDGER_COLUMNS = ("symbol", "seq", "bar_date", "action", "price", "shares", "pnl")
RISK_LEDGER_COLUMNS = (*BASIC_LEDGER_COLUMNS, "exit_reason")

# A user-defined rule: either a column expression over a bar's indicators or a function of an entire series.
SignalRule = Callable[[DataFrame], Column] | SeriesRule

# Number of per-account copies of a symbol's series that one task handles before the symbol gets another salt value.
_SERIES_PER_SALT = 200


def basic_backtest(
    bars: DataFrame,
    series: Series = DAILY,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    rules: TradingRules = BASIC_RULES,
) -> Backtest:
    """Backtest the basic strategy: invest all cash when oversold in an uptrend, exit when overbought or on reversal."""
    return Backtest.of_signals(
        with_basic_signals(bars, series, thresholds), series, rules
    )


def multifactor_backtest(
    bars: DataFrame,
    series: Series = DAILY,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    rules: TradingRules = RISK_RULES,
) -> Backtest:
    """Backtest the long-only multi-factor strategy with fractional sizing, a stop loss and a take profit."""
    return Backtest.of_signals(
        with_multifactor_signals(bars, series, thresholds), series, rules
    )


def backtest_signal_rule(
    bars: DataFrame,
    signal_rule: SignalRule,
    series: Series = DAILY,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    rules: TradingRules = RISK_RULES,
    sizing: SizingRule | None = None,
) -> Backtest:
    """Backtest entries from a custom `signal_rule` with the multi-factor exits and optional custom `sizing`."""
    if not isinstance(signal_rule, SeriesRule):
        return Backtest.of_signals(
            with_custom_signals(bars, signal_rule, series, thresholds),
            series,
            rules,
            sizing,
        )
    signals = with_series_signals(
        bars, signal_rule, series, thresholds, sizing.columns if sizing else ()
    )
    return Backtest(
        signals,
        series,
        [Trigger.on_signal(signals)],
        [rules],
        is_arranged=True,
        sizing=sizing,
    )


def backtest_signal_table(
    bars: DataFrame,
    signals: DataFrame,
    owner_col: str,
    owner_rules: DataFrame | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    rules: TradingRules = RISK_RULES,
) -> Backtest:
    """Backtest a table of entry signals with the multi-factor exits, over the full series per (owner, symbol) pair.

    `signals` has the columns `owner_col`, symbol, bar_date and signal. `owner_rules` has one row per owner allowed to
    trade, and its other columns override the fields of `rules` with the same names.

    Each series is packed into one array and exploded after the join, which avoids shuffling the bars once per owner.
    """
    entry_date = F.when(nan_as_null("signal") > ENTRY_SIGNAL, F.col("bar_date"))
    owner_symbols = signals.groupBy(owner_col, "symbol").agg(
        F.collect_set(entry_date).alias("entry_dates")
    )
    rule_columns = []
    if owner_rules is not None:
        owner_symbols = owner_symbols.join(owner_rules, owner_col)
        rule_columns = [name for name in owner_rules.columns if name != owner_col]

    sorted_bars = F.sort_array(
        F.collect_list(F.struct("bar_no", "bar_date", "close", "indicator_exit"))
    )
    packed = (
        with_exit_signals(bars, DAILY, thresholds)
        .groupBy("symbol")
        .agg(sorted_bars.alias("bars"))
    )
    exploded = (
        salted_join(
            checkpoint_reliably(owner_symbols),
            packed,
            ["symbol"],
            [owner_col],
            _SERIES_PER_SALT,
        )
        .withColumns(
            {
                "first_entry": F.array_min("entry_dates"),
                "last_bar_no": F.array_size("bars"),
            }
        )
        .select("*", F.inline("bars"))
    )
    is_idle = F.expr(
        "bar_no > 1 AND bar_no < last_bar_no AND (first_entry IS NULL OR bar_date < first_entry)"
    )
    trigger = Trigger(
        F.array_contains("entry_dates", F.col("bar_date")), F.col("indicator_exit")
    )
    owner_series = Series((owner_col, "symbol"), DAILY.order)
    return Backtest(
        exploded,
        owner_series,
        [trigger],
        [rules],
        rule_columns,
        is_arranged=True,
        is_idle=is_idle,
    )


def backtest_account_signals(
    bars: DataFrame, custom_signals: DataFrame, accounts: DataFrame
) -> Backtest:
    """Backtest each account's latest signal per symbol and date, using that account's capital and position fraction."""
    signals = get_latest_rows(
        custom_signals, ("account_id", "symbol", "bar_date"), ["signal_id"]
    )
    account_rules = accounts.select(
        "account_id",
        F.col("initial_capital").alias("capital"),
        F.col("max_position_size").alias("position_fraction"),
    )
    return backtest_signal_table(bars, signals, "account_id", account_rules)


def net_profit(results: DataFrame, capital: float = BASIC_RULES.capital) -> DataFrame:
    """Return net cash profit per symbol and in total. Open positions count as cash spent and are valued separately."""
    metrics = {
        "trades": F.col("buys") + F.col("sells"),
        "net_profit": F.col("final_cash") - capital,
        "realized_pnl": F.col("realized_pnl"),
        "open_value": F.col("open_value"),
    }
    return with_market_total(
        results.select(
            "symbol", *(value.alias(name) for name, value in metrics.items())
        )
    )


def with_market_total(per_symbol: DataFrame) -> DataFrame:
    """Tag rows with scope 'symbol' and append a row with scope 'all', an empty symbol and the other columns' sums."""
    symbol_rows = checkpoint_reliably(per_symbol)
    sums = symbol_rows.agg(
        *(
            sum_or_zero(name).alias(name)
            for name in symbol_rows.columns
            if name != "symbol"
        )
    )
    total_row = sums.withColumns({"scope": F.lit("all"), "symbol": F.lit("")})
    return symbol_rows.select(F.lit("symbol").alias("scope"), "*").unionByName(
        total_row
    )


def performance_metrics(
    results: DataFrame, id_columns: Sequence[str], capital: float = RISK_RULES.capital
) -> DataFrame:
    """Return summary metrics per series. Only sells count as trades; open positions are valued at the last close."""
    return results.select(
        *id_columns,
        "final_value",
        relative_change("final_value", F.lit(capital)).alias("total_return"),
        "sharpe_ratio",
        "max_drawdown",
        F.col("sells").alias("total_trades"),
        "win_rate",
    )


def portfolio_totals(
    results: DataFrame,
    group_by: Sequence[str] = (),
    capital: float = RISK_RULES.capital,
) -> DataFrame:
    """Aggregate results per group or overall, assuming that each series started with `capital`."""
    totals = results.groupBy(*group_by).agg(
        F.count("final_value").alias("series"),
        *(sum_or_zero(name).alias(name) for name in ("buys", "sells", "wins")),
        sum_or_zero("final_value").alias("total_value"),
        F.avg("sharpe_ratio").alias("mean_sharpe"),
        F.min("max_drawdown").alias("worst_drawdown"),
    )
    invested = F.col("series") * capital
    return totals.withColumns(
        {
            "win_rate": ratio_or_zero("wins", "sells"),
            "total_invested": invested,
            "portfolio_return": relative_change("total_value", invested),
        }
    )


def intraday_profit(
    bars: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    rules: TradingRules = BASIC_RULES,
) -> DataFrame:
    """Return the basic strategy's counts and profit on intraday bars, using one series per symbol across sessions."""
    equity_curves = basic_backtest(
        number_bars(bars, INTRADAY), INTRADAY, thresholds, rules
    ).equity("signal")
    return equity_curves.groupBy("symbol").agg(
        F.count("*").alias("bars"),
        F.count_if(F.col("signal") == 1).alias("signals"),
        F.count_if("bought").alias("buys"),
        F.count("pnl").alias("sells"),
        round_half_even(F.max_by("cash", "bar_no") - rules.capital, 2).alias(
            "net_profit"
        ),
        round_half_even(F.max_by(F.col("shares") * F.col("close"), "bar_no"), 2).alias(
            "open_value"
        ),
    )
