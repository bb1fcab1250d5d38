-- One numbered series per symbol.
SELECT symbol AS id, row_number() OVER (PARTITION BY symbol ORDER BY bar_date) AS bar_no,
    symbol, bar_date, open, high, low, close, volume
FROM current_bars
WHERE close IS NOT NULL AND volume IS NOT NULL
