-- with: usable_ticks
SELECT account_id, count(*) AS priced_positions, sum(quantity * price) AS market_value,
    coalesce(sum((price - avg_price) * quantity), 0) AS unrealized_pnl, max(ts) AS last_tick_ts
FROM holdings
JOIN (FROM usable_ticks QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, tick_id DESC) = 1)
    USING (symbol)
GROUP BY account_id
