-- The all-in account's trades.
SELECT symbol, row_number() OVER (PARTITION BY id ORDER BY bar_no) AS seq, bar_date,
    CASE WHEN bought > 0 THEN 'BUY' ELSE 'SELL' END AS action, close AS price, bought + sold AS shares, pnl
FROM basic_walk
WHERE bought + sold > 0
