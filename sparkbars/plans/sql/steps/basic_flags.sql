-- The basic strategy's entry and exit on every bar.
SELECT *, 1e-9 * greatest(abs(sma_20), abs(sma_50)) AS noise,
    coalesce(30 - plain_rsi > 30e-9 AND sma_20 - sma_50 > noise, false) AS enter,
    coalesce(plain_rsi - 70 > 1e-9 * plain_rsi OR sma_50 - sma_20 > noise, false) AS exit_flag
FROM rolling
