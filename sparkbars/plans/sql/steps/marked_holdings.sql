-- Holdings at their symbol's last close.
SELECT account_id, symbol, quantity, bar_date AS price_date, close AS price,
    coalesce(quantity * close, 0) AS market_value,
    CASE WHEN close IS NULL THEN 0 ELSE (close - avg_price) * quantity END AS unrealized_pnl
FROM holdings LEFT JOIN (FROM series QUALIFY bar_no = max(bar_no) OVER (PARTITION BY id)) USING (symbol)
