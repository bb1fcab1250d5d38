"""Alerts, trades and forecasts on a stream of daily bars, with constant-size state per symbol.

Output is append-only, so the first valid version of a bar wins: a row is accepted only if it has a close and a volume
and is dated after its symbol's last accepted bar. This drops duplicates, corrections and late bars.

Each job can initialize its state from a `history` of numbered daily bars, as returned by
`operators.bars.build_daily_series`. These bars count as accepted and warm up the indicators, but produce no output and
never pass through the stream.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkbars.ml.models import DirectionModel
from sparkbars.operators.account import ACCOUNT_SCHEMA, Account, Trade
from sparkbars.operators.backtests import RISK_LEDGER_COLUMNS
from sparkbars.operators.bars import BAR_KEY, filter_tradable_bars, replace_nan_prices
from sparkbars.operators.indicators import FEATURE_INPUTS, FEATURES
from sparkbars.operators.ledger import TRADE_SCHEMA
from sparkbars.operators.signals import (
    EXIT_REASONS,
    apply_basic_rule,
    buy_alerts,
    factor_flags,
    is_long,
)
from sparkbars.settings import DEFAULT_THRESHOLDS, RISK_RULES, Thresholds, TradingRules
from sparkbars.streaming.indicator_state import (
    STATE_FIELDS,
    IndicatorState,
    IndicatorValues,
    compute_final_states,
    is_below,
)
from sparkbars.streaming.keyed_state import (
    Records,
    InitialState,
    StateUpdate,
    apply_with_state,
)

_SYMBOL_STATE_FIELDS = (
    f"last_day int, indicators struct<{STATE_FIELDS}>, account struct<{ACCOUNT_SCHEMA}>"
)


def select_candidate_bars(feed: DataFrame) -> DataFrame:
    """Select `daily_bars` rows that have a close and a volume, adding `fetched` (epoch micros) and `day` (epoch days)."""
    fetched = F.unix_micros("fetched_at").alias("fetched")
    day = F.unix_date("bar_date").alias("day")
    return filter_tradable_bars(replace_nan_prices(feed)).select(
        "symbol", fetched, day, "bar_id", *FEATURE_INPUTS
    )


def advancing_bars(bars: Records) -> Records:
    """Drop duplicate and late bars for one symbol, keeping those dated after all earlier arrivals, in date order."""
    bars_by_arrival = bars[np.lexsort((bars["bar_id"], bars["day"], bars["fetched"]))]
    _, accepted_indices = np.unique(
        np.maximum.accumulate(bars_by_arrival["day"]), return_index=True
    )
    return bars_by_arrival[accepted_indices]


def live_indicators(
    feed: DataFrame,
    indicator_names: Sequence[str],
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    history: DataFrame | None = None,
) -> DataFrame:
    """Emit one row per accepted bar with the requested values from `IndicatorState.advance`."""

    def select_indicators(
        values: IndicatorValues, account_state: tuple | None
    ) -> StateUpdate:
        return account_state, {name: values[name] for name in ("day", *indicator_names)}

    return _process_bars_by_symbol(
        feed,
        history,
        thresholds,
        indicator_names,
        select_indicators,
        ", ".join(f"{name} double" for name in indicator_names),
    )


def live_buy_alerts(
    feed: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    history: DataFrame | None = None,
) -> DataFrame:
    """Emit an alert for every accepted bar on which the basic strategy signals a buy."""
    indicator_names = (
        "close",
        "simple_rsi",
        f"sma_{thresholds.sma_short}",
        f"sma_{thresholds.sma_long}",
    )
    bars = live_indicators(
        feed, indicator_names, thresholds, history
    ).withColumnRenamed("simple_rsi", "rsi")
    return buy_alerts(apply_basic_rule(bars, thresholds))


def live_forecasts(
    feed: DataFrame, model: DirectionModel, history: DataFrame | None = None
) -> DataFrame:
    """Emit the model's forecast for every accepted bar that has no missing features."""
    return model.predict(live_indicators(feed, model.features, history=history)).select(
        *BAR_KEY, "p_up", "prediction"
    )


def live_ledger(
    feed: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    rules: TradingRules = RISK_RULES,
    history: DataFrame | None = None,
) -> DataFrame:
    """Emit the multi-factor strategy's trades as bars arrive. Each symbol starts the stream with no open position."""
    ledger_fields = [name for name in Trade._fields if name in RISK_LEDGER_COLUMNS]

    def execute_trades(
        values: IndicatorValues, account_state: tuple | None
    ) -> StateUpdate:
        account = (
            Account(rules, *account_state)
            if account_state
            else Account(rules, float(rules.capital))
        )
        flags = factor_flags(values, thresholds, is_below)
        exit_reasons = np.select(
            [flags[flag] for flag in EXIT_REASONS], list(EXIT_REASONS.values()), ""
        )
        fills = account.trade(
            values["close"].tolist(), is_long(flags).tolist(), exit_reasons.tolist()
        )
        columns = {
            name: [getattr(fill, name) for fill in fills] for name in ledger_fields
        }
        columns["day"] = [values["day"][fill.bar] for fill in fills]
        return account.saved(), columns

    return _process_bars_by_symbol(
        feed, history, thresholds, FEATURES, execute_trades, TRADE_SCHEMA
    ).select(*RISK_LEDGER_COLUMNS)


def _process_bars_by_symbol(
    feed: DataFrame,
    history: DataFrame | None,
    thresholds: Thresholds,
    indicator_names: Sequence[str],
    process_fn: Callable[[IndicatorValues, tuple | None], StateUpdate],
    output_fields: str,
) -> DataFrame:
    """Call `process_fn` with each symbol's new indicator values and account state, emitting `output_fields` by bar_date."""

    def update_state(bars: Records, state: tuple | None) -> StateUpdate:
        last_day, saved_indicators, account_state = state or (-np.inf, (), None)
        new_bars = bars[bars["day"] > last_day]
        if not len(new_bars):
            return state, {}
        indicators = IndicatorState(*saved_indicators)
        account_state, columns = process_fn(
            {"day": new_bars["day"]}
            | indicators.advance(new_bars, thresholds, indicator_names),
            account_state,
        )
        return (
            int(new_bars["day"][-1]),
            tuple(vars(indicators).values()),
            account_state,
        ), columns

    def build_initial_state(final_state: Mapping) -> tuple:
        return (
            int(final_state["last_day"]),
            tuple(vars(IndicatorState.resuming(final_state)).values()),
            None,
        )

    initial_state = (
        None
        if history is None
        else InitialState(
            compute_final_states(history, thresholds, indicator_names),
            build_initial_state,
        )
    )
    output_schema = f"day int, {output_fields}"
    output_df = apply_with_state(
        select_candidate_bars(feed),
        "symbol",
        advancing_bars,
        update_state,
        _SYMBOL_STATE_FIELDS,
        output_schema,
        initial_state,
    )
    return output_df.withColumn("bar_date", F.date_from_unix_date("day")).drop("day")
