"""Point-in-time account valuation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sparkbars.operators.balances import (
    account_balances,
    period_end_valuation_times,
    with_period_results,
)
from sparkbars.operators.valuation import (
    entry_and_hourly_valuation_times,
    market_quotes,
    value_open_trades,
)
from sparkbars.sources.stored_table import overwrite_table


def value_accounts_as_of(
    trades: DataFrame,
    ticks: DataFrame,
    bars: DataFrame,
    output: str,
    valuation_times: DataFrame | None = None,
) -> DataFrame:
    """Mark open trades to market at the prevailing tick or daily close, and write `<output>/valuations`.

    `valuation_times` is any DataFrame of (account_id, valued_at). By default, an account is valued at each of its trade
    entries and at the end of every trading hour.
    """
    if valuation_times is None:
        valuation_times = entry_and_hourly_valuation_times(trades, ticks)
    return overwrite_table(
        value_open_trades(trades, market_quotes(ticks, bars), valuation_times),
        f"{output}/valuations",
    )


def write_statements(
    accounts: DataFrame,
    trades: DataFrame,
    ticks: DataFrame,
    bars: DataFrame,
    output: str,
    period: str = "month",
) -> DataFrame:
    """Write each account's cash, profit, value, return and drawdown at every `period` end to `<output>/statements`.

    If the last period is incomplete, it is valued at the latest prices.
    """
    valuation_times = period_end_valuation_times(accounts, bars, period)
    balances = account_balances(
        accounts, trades, market_quotes(ticks, bars), valuation_times
    )
    return overwrite_table(with_period_results(balances), f"{output}/statements")
