-- The 17 model features.
SELECT symbol, bar_date, rsi, macd, macd_signal, sma_20, sma_50, ema_12, ema_26, atr, bb_upper, bb_lower, bb_width,
    vwap, obv::DOUBLE AS obv, vol_ratio, return_1d, return_5d, volatility_20d
FROM smoothed
