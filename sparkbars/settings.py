"""Default parameters for strategies, accounts and risk limits."""

from __future__ import annotations

from dataclasses import dataclass

BARS_PER_YEAR = 252
BENCHMARK_SYMBOL = "QZINDEX.ZX"

# Tolerance for treating two prices or indicator values as equal in signal rules, relative to the larger value.
EQUALITY_TOLERANCE = 1e-9

# Risk limits and trading costs, all as fractions.
MAX_POSITION_FRACTION = 0.2
DRAWDOWN_LIMIT = 0.15
FEE_RATE = 0.001
SLIPPAGE = 0.0005


@dataclass(frozen=True)
class Thresholds:
    """Signal rule parameters: RSI levels, SMA and Bollinger Band window lengths, and the strong-trend ADX threshold."""

    rsi_oversold: float = 30.0
    rsi_overbought: float = 70.0
    sma_short: int = 20
    sma_long: int = 50
    band_length: int = 20
    adx_threshold: float = 25.0

    def __post_init__(self) -> None:
        if self.rsi_oversold > self.rsi_overbought:
            raise ValueError("rsi_oversold must not exceed rsi_overbought")
        if not 0 < self.sma_short < self.sma_long:
            raise ValueError("sma_short must be positive and less than sma_long")
        if self.band_length < 1:
            raise ValueError("band_length must be positive")


@dataclass(frozen=True)
class TradingRules:
    """Position sizing, risk exit and transaction cost settings for one account.

    If `position_fraction` is None, each buy uses all available cash. Setting `stop_loss` or `take_profit` to None
    disables that exit.
    """

    capital: float = 1_000_000.0
    position_fraction: float | None = MAX_POSITION_FRACTION
    stop_loss: float | None = 0.05
    take_profit: float | None = 0.10
    fee_rate: float = 0.0
    slippage: float = 0.0


@dataclass(frozen=True)
class VolatilitySizing:
    """Volatility targeting settings.

    Positions are scaled down when annualized volatility exceeds `target`. Signals weaker than `dead_band` are sized
    to zero.
    """

    target: float = 0.15
    floor: float = 0.05
    dead_band: float = 0.1
    fee_rate: float = FEE_RATE


DEFAULT_THRESHOLDS = Thresholds()
DEFAULT_SIZING = VolatilitySizing()
BASIC_RULES = TradingRules(
    capital=100_000.0, position_fraction=None, stop_loss=None, take_profit=None
)
RISK_RULES = TradingRules()
