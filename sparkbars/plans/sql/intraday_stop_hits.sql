-- with: usable_ticks
SELECT account_id, holdings.symbol,
    CASE WHEN price < avg_price * 95e-2 THEN 'stop' WHEN price IS NOT NULL THEN 'take' END AS reason,
    tick_id, ts, price, (price - avg_price) * quantity AS pnl
FROM holdings LEFT JOIN usable_ticks
    ON holdings.symbol = usable_ticks.symbol AND (price < avg_price * 95e-2 OR price > avg_price * 11e-1)
WHERE quantity > 0 AND avg_price IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY account_id, holdings.symbol ORDER BY ts, tick_id) = 1
