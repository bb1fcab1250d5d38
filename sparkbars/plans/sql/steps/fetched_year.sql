-- The watched symbols' complete bars of the last twelve months.
SELECT replace(symbol, '.', '_') || '.csv' AS file_name, symbol, bar_date, open, high, low, close, volume,
    bar_date > (SELECT max(bar_date) - INTERVAL 6 MONTH FROM daily_bars) AS in_last_half
FROM current_bars
WHERE symbol IN (SELECT symbol FROM watchlist)
    AND bar_date > (SELECT max(bar_date) - INTERVAL 12 MONTH FROM daily_bars)
    AND open + high + low + close + volume IS NOT NULL
