"""Tick-level backtest of the basic strategy, for series that are too large for a single task.

The backtest is a prefix scan in three steps. First, each slice computes its signals and keeps only the few ticks that
could trigger a trade, regardless of its initial position and cash. Next, those ticks are replayed slice by slice to
compute each slice's initial account state. Finally, all slices generate their trades in parallel.

Only the second step is sequential, because with whole shares each trade's size depends on the exact cash before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sparkbars.operators.account import ACCOUNT_SCHEMA, Account
from sparkbars.operators.indicators import RSI_PERIOD
from sparkbars.operators.ledger import Backtest, Trigger
from sparkbars.operators.series import Series
from sparkbars.operators.signals import indicator_exit, with_basic_signals
from sparkbars.operators.slicing import MIN_SLICE_ROWS, Slices
from sparkbars.operators.ticks import TICKS, filter_priced_ticks
from sparkbars.settings import BASIC_RULES, DEFAULT_THRESHOLDS, Thresholds, TradingRules
from sparkbars.sources.scratch import checkpoint_reliably

TICK_LEDGER_COLUMNS = (
    "symbol",
    "seq",
    "tick_id",
    "ts",
    "action",
    "price",
    "shares",
    "pnl",
)

# The bar columns passed to `Account.trade`, in argument order.
_TRADE_INPUT_COLUMNS = ("close", "enter", "reason")


def backtest_ticks(
    ticks: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    rules: TradingRules = BASIC_RULES,
    min_slice_rows: int = MIN_SLICE_ROWS,
) -> DataFrame:
    """Return the `TICK_LEDGER_COLUMNS` and `exit_reason` of every trade, treating each distinct priced tick as a bar.

    Results do not depend on the slice boundaries. `rules` may set the capital, position fraction, costs, stop loss and
    take profit. A stop loss or take profit increases the number of candidate ticks in the sequential step.
    """
    exit_distances = [
        distance
        for distance in (rules.stop_loss, rules.take_profit)
        if distance is not None
    ]
    if any(distance < 0 for distance in exit_distances):
        raise ValueError("a stop loss or take profit must not be negative")
    priced_ticks = filter_priced_ticks(ticks).select(
        *TICKS.keys, *TICKS.order, F.col("price").alias("close")
    )
    slices = Slices.plan(priced_ticks, TICKS, min_slice_rows, most_rows=ticks.count())
    window_size = max(thresholds.sma_long, RSI_PERIOD + 1)
    bars = slices.assign_with_lead_in(priced_ticks.distinct(), "close", window_size - 1)

    series = Series(slices.per_slice.keys, ("bar_no",))
    signals = with_basic_signals(bars, series, thresholds).where("NOT is_overlap")
    candidates = (decisive_bars_with_price_exits if exit_distances else decisive_bars)(
        signals, series
    )
    candidates = candidates.withColumn("reason", indicator_exit(candidates))
    candidates = checkpoint_reliably(
        candidates.select(*series.keys, *TICKS.order, "bar_no", *_TRADE_INPUT_COLUMNS)
    )
    with_initial_state = slices.attach(
        candidates, _initial_account_states(candidates, slices, rules), "left"
    )
    backtest = Backtest(
        with_initial_state,
        series,
        [Trigger(F.col("enter"), F.col("reason"))],
        [rules],
        opening="opening",
    )
    return backtest.trades(*TICKS.order).select(*TICK_LEDGER_COLUMNS, "exit_reason")


def decisive_bars(signals: DataFrame, series: Series) -> DataFrame:
    """Filter to bars that could trigger a trade in any account state. `enter` is true for a buy, false for a sell.

    Every exit leaves the account flat, so consecutive exits after the first are redundant. Between exits, an account
    buys on the first signal it can afford, which must be cheaper than every signal it skipped.
    """
    since_exit = Series((*series.keys, "_exits"), series.order)
    flagged = signals.where("signal = 1 OR exit_flag").withColumns(
        {
            "enter": ~F.col("exit_flag"),
            "_follows_exit": series.previous("exit_flag").eqNullSafe(True),
            "_exits": F.count_if("exit_flag").over(series.so_far),
        }
    )
    min_prior_entry_price = F.min(F.when(F.col("enter"), F.col("close"))).over(
        since_exit.earlier
    )
    is_redundant = F.when(
        F.col("enter"), F.col("close") >= min_prior_entry_price
    ).otherwise(F.col("_follows_exit"))
    candidates = flagged.withColumn("_is_futile", is_redundant).where(
        "_is_futile IS NOT TRUE"
    )
    return candidates.drop("_follows_exit", "_exits", "_is_futile")


def decisive_bars_with_price_exits(signals: DataFrame, series: Series) -> DataFrame:
    """Filter like `decisive_bars`, but allow for a stop loss or take profit at any distance.

    Price exits can close a position between any two signals, so every entry signal is kept. The first price to breach
    either level is the most extreme since entry, so it must be a new low or high since the last signal. After an exit
    flag, the account is flat until the next signal.
    """
    is_entry = F.col("signal") == 1
    close = F.col("close")
    since_signal = Series((*series.keys, "_signals"), series.order).earlier
    is_in_prior_range = close.between(
        F.min(close).over(since_signal), F.max(close).over(since_signal)
    ).eqNullSafe(True)
    may_have_position = F.count_if("exit_flag").over(since_signal) == 0
    return (
        signals.withColumns(
            {"enter": is_entry, "_signals": F.count_if(is_entry).over(series.so_far)}
        )
        .withColumn(
            "_is_decisive",
            may_have_position & (F.col("exit_flag") | ~is_in_prior_range),
        )
        .where("_is_decisive")
        .drop("_signals", "_is_decisive")
    )


def _initial_account_states(
    candidates: DataFrame, slices: Slices, rules: TradingRules
) -> DataFrame:
    """Return (symbol, slice, opening), the initial account state for each slice of a multi-slice series.

    Each task holds one batch of slices in memory at a time.
    """
    schema = StructType.fromDDL(
        f"symbol string, slice int, opening struct<{ACCOUNT_SCHEMA}>"
    )
    arrow_schema = to_arrow_schema(schema)

    def replay_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        account, current_symbol = None, None
        for batch in batches:
            initial_states = []
            for symbol, bars in zip(batch["symbol"].to_pylist(), batch["bars"]):
                if account is None or symbol != current_symbol:
                    account = Account(rules, float(rules.capital))
                    current_symbol = symbol
                initial_states.append(account.saved())
                account.trade(
                    *(
                        bars.values.field(name).to_pylist()
                        for name in _TRADE_INPUT_COLUMNS
                    )
                )
            yield pa.record_batch(
                [batch["symbol"], batch["slice"], initial_states], schema=arrow_schema
            )

    keys = slices.per_slice.keys
    sorted_bars = F.sort_array(
        F.collect_list(F.struct("bar_no", *_TRADE_INPUT_COLUMNS))
    )
    bars_per_slice = (
        slices.only_cut_series(candidates).groupBy(*keys).agg(sorted_bars.alias("bars"))
    )
    return (
        bars_per_slice.repartition("symbol")
        .sortWithinPartitions(*keys)
        .mapInArrow(replay_slices, schema)
    )
