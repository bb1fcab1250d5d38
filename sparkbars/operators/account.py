"""Account state that a ledger maintains across bars.

Each trade depends on the cash and entry price after the previous trade, which a window function cannot express. This is
the only backtest step that runs in Python, and it is shared by the batch and live ledgers.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import NamedTuple

from sparkbars.functions.numeric import LONG_LIMIT
from sparkbars.settings import TradingRules

# State needed to restore an account that has no trailing stop. The field order matches `Account`.
ACCOUNT_SCHEMA = "cash double, held bigint, entry_price double, trade_count bigint"


class Trade(NamedTuple):
    """A fill at bar index `bar`, with the resulting `cash` balance and shares `held`."""

    bar: int
    seq: int
    action: str
    price: float
    shares: int
    pnl: float | None
    exit_reason: str | None
    fee: float
    cash: float
    held: int


@dataclass
class Account:
    """A cash balance and at most one long position in a single symbol."""

    rules: TradingRules
    cash: float
    held: int = 0
    entry_price: float = 0.0
    trade_count: int = 0
    trailing_stop: float = -math.inf

    def trade(
        self,
        closes: Iterable[float],
        entry_signals: Iterable[bool],
        exit_reasons: Iterable[str | None],
        trailing_stops: Iterable[float] | None = None,
        wanted_shares: Callable[[int, float], float | None] | None = None,
    ) -> list[Trade]:
        """Execute trades at each bar's close. Exits are processed first, so a bar can both sell and re-enter.

        If given, `wanted_shares(bar_index, cash)` sizes each buy instead of the position fraction in the rules.
        """
        trades = []
        bars = zip(
            closes,
            entry_signals,
            exit_reasons,
            trailing_stops or itertools.repeat(math.nan),
        )
        for bar_index, (close, is_entry, exit_reason, trailing_stop) in enumerate(bars):
            if not (is_entry or self.held):
                continue
            if self.held and (reason := self._price_exit(close) or exit_reason):
                trades.append(self._fill(bar_index, close, -self.held, reason))
            if (
                is_entry
                and not self.held
                and (shares := self._shares_to_buy(bar_index, close, wanted_shares))
            ):
                self.entry_price, self.trailing_stop = close, -math.inf
                trades.append(self._fill(bar_index, close, shares, None))
            if trailing_stop > self.trailing_stop:
                self.trailing_stop = trailing_stop
        return trades

    def saved(self) -> tuple[float, int, float, int]:
        """Return the state as a tuple matching `ACCOUNT_SCHEMA`. Restore it with `Account(rules, *state)`."""
        return self.cash, self.held, self.entry_price, self.trade_count

    def _price_exit(self, close: float) -> str | None:
        stop_loss = self.rules.stop_loss
        take_profit = self.rules.take_profit
        if stop_loss is not None and close < self.entry_price * (1 - stop_loss):
            return "stop"
        if take_profit is not None and close > self.entry_price * (1 + take_profit):
            return "take"
        return "trail" if close < self.trailing_stop else None

    def _shares_to_buy(
        self,
        bar_index: int,
        close: float,
        wanted_shares: Callable[[int, float], float | None] | None,
    ) -> int:
        if close <= 0:
            return 0
        fraction = self.rules.position_fraction
        share_cost = close * (1 + self.rules.slippage) * (1 + self.rules.fee_rate)
        if wanted_shares:
            shares = wanted_shares(bar_index, self.cash) or 0
        else:
            # Floor division is exact, so investing the full balance never exceeds the available cash.
            shares = (
                self.cash // share_cost
                if fraction is None
                else self.cash * fraction / share_cost
            )
        return int(shares) if 0 < shares < LONG_LIMIT else 0

    def _fill(
        self, bar_index: int, close: float, share_delta: int, exit_reason: str | None
    ) -> Trade:
        shares = abs(share_delta)
        fill_price = close * (1 + math.copysign(self.rules.slippage, share_delta))
        fee = self.rules.fee_rate * shares * fill_price
        self.cash = self.cash - share_delta * fill_price - fee
        self.held += share_delta
        self.trade_count += 1
        action, pnl = (
            ("BUY", None)
            if share_delta > 0
            else ("SELL", shares * (close - self.entry_price))
        )
        return Trade(
            bar_index,
            self.trade_count,
            action,
            close,
            shares,
            pnl,
            exit_reason,
            fee,
            self.cash,
            self.held,
        )
