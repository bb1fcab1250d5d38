-- with: current_bars, daily_series as series, rolling, smoothed, factor_flags
SELECT symbol, bar_date, close, rsi, sma_20, sma_50, atr, bb_upper, bb_lower, vwap, volatility_20d,
    oversold, overbought, below_band, above_band, bullish, bearish, above_vwap, signal
FROM factor_flags
