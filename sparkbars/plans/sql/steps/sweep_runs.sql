-- Each series once per combination of settings.
WITH varied AS (
    SELECT *, CASE short WHEN 20 THEN sma_20 ELSE sma_10 END AS quick,
        CASE long WHEN 50 THEN sma_50 ELSE sma_30 END AS slow, 1e-9 * greatest(abs(quick), abs(slow)) AS noise
    FROM factor_flags, (VALUES (30), (45), (55)) AS levels (level), (VALUES (20, 50), (10, 30)) AS trends (short, long),
        (VALUES (3e-2), (5e-2)) AS stops (stop_loss), (VALUES (1e-1), (2e-1)) AS targets (take_profit)
)
SELECT struct_pack(rsi_oversold := level, sma_short := short, sma_long := long, stop_loss, take_profit) AS variant,
    id, bar_no, bar_date, close,
    coalesce((level - rsi > 1e-9 * level OR below_band) AND quick - slow > noise AND above_vwap, false) AS enter,
    overbought, coalesce(slow - quick > noise, false) AS bearish,
    1e6 AS capital, 2e-1 AS fraction, stop_loss, take_profit, 0e0 AS fee_rate, 0e0 AS slippage
FROM varied
