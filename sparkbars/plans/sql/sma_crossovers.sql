-- with: current_bars, daily_series as series, rolling
SELECT symbol, bar_date, CASE WHEN sma_20 > sma_50 THEN 'up' ELSE 'down' END AS direction, close, sma_20, sma_50
FROM rolling
WHERE abs(sma_20 - sma_50) > 1e-9 * greatest(abs(sma_20), abs(sma_50))
QUALIFY direction <> lag(direction) OVER (PARTITION BY id ORDER BY bar_no)
