"""Point-in-time account cash and total value, reconstructed from initial capital and recorded trades.

Cash flows and valuation times are unioned into one sorted timeline per account and summed in slices. This avoids a
range join and tolerates any skew in the number of trades per account.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkbars.functions.clock import utc_midnight
from sparkbars.operators.as_of import as_of_join
from sparkbars.operators.joins import lookup_side
from sparkbars.operators.series import Series
from sparkbars.operators.slicing import (
    MIN_SLICE_ROWS,
    running_sum,
    with_preceding_aggregates,
)
from sparkbars.operators.trades import direction
from sparkbars.operators.valuation import VALUATION_COLUMNS, QUOTES, value_open_trades
from sparkbars.sources.scratch import checkpoint_reliably

BALANCE_COLUMNS = (
    "account_id",
    "valued_at",
    "initial_capital",
    "cash",
    "realized_pnl",
    *VALUATION_COLUMNS,
    "account_value",
)

_PERIOD_DAYS = {"day": 1, "week": 7}
_PERIOD_MONTHS = {"month": 1, "quarter": 3, "year": 12}
PERIODS = (*_PERIOD_DAYS, *_PERIOD_MONTHS)

_BALANCE_SERIES = Series(("account_id",), ("valued_at",))


def account_balances(
    accounts: DataFrame,
    trades: DataFrame,
    quotes: DataFrame,
    valuation_times: DataFrame,
    min_slice_rows: int = MIN_SLICE_ROWS,
) -> DataFrame:
    """Return `BALANCE_COLUMNS` for each distinct (account_id, valued_at) in `valuation_times` with a known account.

    `cash` is the initial capital plus all `cash_flows` up to and including `valued_at`. Open trades are marked to
    market by `value_open_trades`. `account_value` is cash plus their market value, with unpriced trades valued at cost
    so that a missing quote does not appear as a loss. Rows with a null account_id or valued_at are ignored.
    """
    capital = lookup_side(accounts.select("account_id", "initial_capital"))
    valuation_times = checkpoint_reliably(
        valuation_times.select("account_id", "valued_at")
        .dropna()
        .distinct()
        .join(capital, "account_id")
    )
    flows = cash_flows(trades, quotes, min_slice_rows).withColumnRenamed(
        "paid_at", "valued_at"
    )
    timeline = valuation_times.unionByName(flows, allowMissingColumns=True).withColumn(
        "is_moment", F.isnull("amount")
    )

    ordering = Series(("account_id",), ("valued_at", "is_moment"))
    running_sums = {
        "paid": running_sum(F.col("amount")),
        "realized_pnl": running_sum(F.col("pnl")),
    }
    cumulative = with_preceding_aggregates(
        timeline, ordering, running_sums, min_slice_rows
    ).where("is_moment")
    open_trades = value_open_trades(trades, quotes, valuation_times, min_slice_rows)
    valued = cumulative.join(open_trades, ["account_id", "valued_at"], "left")
    totals = {
        "cash": F.col("initial_capital") + F.col("paid"),
        "account_value": F.col("initial_capital")
        + F.col("realized_pnl")
        + F.col("unrealized_pnl"),
    }
    return (
        valued.fillna(0, [*running_sums, *VALUATION_COLUMNS])
        .withColumns(totals)
        .select(*BALANCE_COLUMNS)
    )


def cash_flows(
    trades: DataFrame, quotes: DataFrame, min_slice_rows: int = MIN_SLICE_ROWS
) -> DataFrame:
    """Return the net cash flow and realized P&L per account and timestamp, as (account_id, paid_at, amount, pnl).

    A long trade is an outflow at entry and an inflow at exit; a short trade is the reverse. An exit dated before its
    entry settles at the entry time. An exit with no price settles at the prevailing quote, or at cost if there is none.
    """
    shares = (direction() * F.col("quantity").cast("double")).alias("shares")
    signed_trades = trades.select(
        "account_id",
        "symbol",
        "entry_date",
        "entry_price",
        "exit_date",
        "exit_price",
        shares,
    )
    closed = signed_trades.where(F.isnotnull("exit_date")).withColumn(
        "paid_at", F.greatest("entry_date", "exit_date")
    )
    unpriced = closed.where(F.isnull("exit_price"))
    relevant_quotes = quotes.join(
        lookup_side(unpriced.select("symbol").distinct()), "symbol", "left_semi"
    )
    quoted = as_of_join(
        unpriced,
        "paid_at",
        relevant_quotes,
        QUOTES,
        "quote",
        min_slice_rows=min_slice_rows,
    )
    estimated = quoted.withColumn(
        "exit_price", F.coalesce("quote.price", "entry_price")
    ).drop("quote")
    settled = closed.where(F.isnotnull("exit_price")).unionByName(estimated)

    entries = signed_trades.selectExpr(
        "account_id",
        "entry_date AS paid_at",
        "-shares * entry_price AS amount",
        "0d AS pnl",
    )
    exits = settled.selectExpr(
        "account_id",
        "paid_at",
        "shares * exit_price",
        "shares * (exit_price - entry_price)",
    )
    grouped_flows = entries.union(exits).groupBy("account_id", "paid_at")
    return grouped_flows.agg(F.sum("amount").alias("amount"), F.sum("pnl").alias("pnl"))


def period_end_valuation_times(
    accounts: DataFrame, bars: DataFrame, period: str = "month"
) -> DataFrame:
    """Return (account_id, valued_at) for every account at the UTC midnight ending each calendar `period` with bars."""
    period_ends = bars.agg(
        F.collect_set(utc_midnight(_next_period_start(F.col("bar_date"), period)))
    ).scalar()
    return accounts.select("account_id", period_ends.alias("ends")).select(
        "account_id", F.explode("ends").alias("valued_at")
    )


def with_period_results(balances: DataFrame) -> DataFrame:
    """Add `period_pnl`, `period_return` and `drawdown` to period-end balances.

    Window size is bounded by the number of calendar periods. The initial capital is the first period's opening value
    and also counts as a peak. Ratios are null when the denominator is not positive, as they would be meaningless.
    """
    value = F.col("account_value")
    opening_value = F.coalesce(
        _BALANCE_SERIES.previous("account_value"), "initial_capital"
    )
    peak_value = F.greatest(
        F.max(value).over(_BALANCE_SERIES.so_far), "initial_capital"
    )
    baselines = {"period_return": opening_value, "drawdown": peak_value}
    ratios = {
        name: F.when(baseline > 0, value / baseline - 1)
        for name, baseline in baselines.items()
    }
    return balances.withColumns({"period_pnl": value - opening_value, **ratios})


def _next_period_start(day: Column, period: str) -> Column:
    if period in _PERIOD_MONTHS:
        return F.add_months(F.trunc(day, period), _PERIOD_MONTHS[period])
    if period in _PERIOD_DAYS:
        return F.date_add(
            day if period == "day" else F.trunc(day, period), _PERIOD_DAYS[period]
        )
    raise ValueError(f"unknown period {period!r}; use one of {', '.join(PERIODS)}")
