"""Check historical account cash and value against a reference implementation, regardless of partitioning."""

from __future__ import annotations

import random
from datetime import UTC, date, datetime

import pytest

from sparkbars.cli import main
from sparkbars.functions.clock import HOUR, to_utc_date
from sparkbars.operators.balances import (
    account_balances,
    period_end_valuation_times,
    with_period_results,
)
from sparkbars.sources.stored_table import read_versioned_table
from sparkbars.sources.tables import SCHEMAS
from tests.builders import table
from tests.comparing import assert_same_rows
from tests.odd_tables import write_tables

NEW_YEAR = datetime(2024, 1, 1, tzinfo=UTC)
BALANCE_FIELDS = (
    "account_id long, valued_at timestamp, initial_capital double, cash double, realized_pnl double, open_trades long, "
    "unpriced long, market_value double, unrealized_pnl double, account_value double"
)


def at_hour(hours):
    return NEW_YEAR + hours * HOUR


def reference_balance(account, capital, valued_at, trades, quotes):
    def get_price_as_of(symbol, as_of):
        return max(
            (quote for quote in quotes if quote[0] == symbol and quote[1] <= as_of),
            default=[None],
        )[-1]

    cash, realized, positions = capital, 0.0, []
    for (
        _,
        trade_account,
        symbol,
        side,
        entry_ts,
        exit_ts,
        entry_price,
        exit_price,
        quantity,
    ) in trades:
        if trade_account == account and entry_ts <= valued_at:
            shares = quantity if side == "long" else -quantity
            cash -= shares * entry_price
            if exit_ts and exit_ts <= valued_at:
                price = (
                    exit_price
                    or get_price_as_of(symbol, max(entry_ts, exit_ts))
                    or entry_price
                )
                cash = cash + shares * price
                realized = realized + shares * (price - entry_price)
            else:
                positions.append(
                    (shares, entry_price, get_price_as_of(symbol, valued_at))
                )
    priced = [position for position in positions if position[2]]
    market_value = sum(shares * price for shares, _, price in priced)
    unrealized = sum(shares * (price - cost) for shares, cost, price in priced)
    equity = cash + sum(shares * (price or cost) for shares, cost, price in positions)
    return (
        account,
        valued_at,
        capital,
        cash,
        realized,
        len(positions),
        len(positions) - len(priced),
        market_value,
        unrealized,
        equity,
    )


def test_balances_match_reference_when_skewed_account_is_sliced(spark):
    rng = random.Random(3)

    def random_time():
        return at_hour(rng.randrange(120))

    def random_price():
        return rng.randrange(1, 80) / 4

    def random_trade(trade_id):
        account = rng.choice([1, 1, 1, 2, 9])
        symbol = rng.choice("ABCX")
        side = rng.choice(["long", "short", None])
        exit_ts = rng.choice([None, random_time(), random_time()])
        exit_price = rng.choice([None, random_price()])
        return (
            trade_id,
            account,
            symbol,
            side,
            random_time(),
            exit_ts,
            random_price(),
            exit_price,
            rng.randrange(20),
        )

    capitals = {1: 1000.0, 2: 50.0, 3: 7.0}
    trades = [random_trade(trade_id) for trade_id in range(300)]
    quotes = [
        (rng.choice("ABC"), random_time(), tick_id, random_price())
        for tick_id in range(90)
    ]
    valuation_times = [
        (rng.choice([1, 1, 2, 3, 9, None]), rng.choice([None, *[random_time()] * 9]))
        for _ in range(200)
    ]
    balances_df = account_balances(
        table(spark, list(capitals.items()), "account_id long, initial_capital double"),
        table(spark, trades, SCHEMAS["trades"]),
        table(
            spark,
            quotes,
            "symbol string, quoted_at timestamp, tick_id long, price double",
        ),
        table(spark, valuation_times, "account_id long, valued_at timestamp"),
        min_slice_rows=25,
    )
    valid_keys = {
        (account, valued_at)
        for account, valued_at in valuation_times
        if account in capitals and valued_at
    }
    expected = [
        reference_balance(account, capitals[account], valued_at, trades, quotes)
        for account, valued_at in valid_keys
    ]
    assert_same_rows(balances_df, table(spark, expected, BALANCE_FIELDS))


@pytest.mark.parametrize(
    ("period", "ends"),
    [
        ("day", ["2024-01-01", "2024-01-02", "2024-03-01"]),
        ("week", ["2024-01-01", "2024-01-08", "2024-03-04"]),
        ("month", ["2024-01-01", "2024-02-01", "2024-03-01"]),
        ("quarter", ["2024-01-01", "2024-04-01"]),
        ("year", ["2024-01-01", "2025-01-01"]),
    ],
)
def test_period_end_is_start_of_next_period(spark, period, ends):
    bars_df = table(
        spark,
        [[date(2023, 12, 31)], [date(2024, 1, 1)], [date(2024, 2, 29)]],
        "bar_date date",
    )
    valuation_times_df = period_end_valuation_times(
        table(spark, [[1]], "account_id long"), bars_df, period
    )
    assert (
        sorted(
            str(day)
            for (day,) in valuation_times_df.select(to_utc_date("valued_at")).collect()
        )
        == ends
    )


def test_rejects_unknown_period(spark):
    with pytest.raises(ValueError, match="day, week, month"):
        period_end_valuation_times(
            table(spark, [], "account_id long"),
            table(spark, [], "bar_date date"),
            "fortnight",
        )


def test_period_return_is_null_when_previous_value_is_not_positive(spark):
    rows = [
        (1, at_hour(hour), 100.0, value)
        for hour, value in enumerate([50.0, 0.0, -25.0, 200.0])
    ]
    balances_df = table(
        spark,
        rows,
        "account_id long, valued_at timestamp, initial_capital double, account_value double",
    )
    result_df = (
        with_period_results(balances_df)
        .orderBy("valued_at")
        .select("period_pnl", "period_return", "drawdown")
    )
    assert result_df.collect() == [
        (-50, -0.5, -0.5),
        (-50, -1, -1),
        (-25, None, -1.25),
        (225, None, 0),
    ]


def test_cli_daily_statements_match_hand_computed_values(spark, tmp_path):
    closes = enumerate([10.0, 15.0, 12.0], 1)
    tables = {
        "accounts": [(7, 1000.0, 0.2, None), (8, 500.0, 0.2, 1.0)],
        "daily_bars": [
            (day, "A", date(2024, 1, day), 1.0, 1.0, 1.0, close, 1, at_hour(99))
            for day, close in closes
        ],
        "trades": [
            (1, 7, "A", "long", at_hour(10), at_hour(60), 8.0, None, 10),
            (2, 7, "A", "short", at_hour(30), None, 14.0, None, 5),
        ],
    }
    main(
        [
            "statements",
            "--data-dir",
            write_tables(tmp_path, tables),
            "--output",
            str(tmp_path),
            "--period",
            "day",
        ]
    )
    statements_df = read_versioned_table(spark, f"{tmp_path}/statements").orderBy(
        "account_id", "valued_at"
    )
    assert statements_df.select(
        "cash", "realized_pnl", "market_value", "account_value", "period_pnl"
    ).collect() == [
        (920, 0, 100, 1020, 20),
        (990, 0, 75, 1065, 45),
        (1140, 70, -60, 1080, 15),
        *[(500, 0, 0, 500, 0)] * 3,
    ]
