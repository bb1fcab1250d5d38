-- The multi-factor strategy's flags and signal on every bar.
SELECT *,
    coalesce(30 - rsi > 30e-9, false) AS oversold,
    coalesce(rsi - 70 > 1e-9 * rsi, false) AS overbought,
    coalesce(bb_lower - close > 1e-9 * greatest(abs(close), abs(bb_lower)), false) AS below_band,
    coalesce(close - bb_upper > 1e-9 * greatest(abs(close), abs(bb_upper)), false) AS above_band,
    coalesce(sma_20 - sma_50 > 1e-9 * greatest(abs(sma_20), abs(sma_50)), false) AS bullish,
    coalesce(sma_50 - sma_20 > 1e-9 * greatest(abs(sma_20), abs(sma_50)), false) AS bearish,
    coalesce(close - vwap > 1e-9 * greatest(abs(close), abs(vwap)), false) AS above_vwap,
    CASE WHEN (oversold OR below_band) AND bullish AND above_vwap THEN 1
        WHEN (overbought OR above_band) AND bearish AND NOT above_vwap THEN -1 ELSE 0 END::DOUBLE AS signal
FROM smoothed
