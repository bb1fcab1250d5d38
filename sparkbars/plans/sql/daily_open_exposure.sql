-- with: current_bars, daily_series as series, trade_profits
SELECT account_id, bar_date, count(*) AS open_trades, sum(if(direction = 1, quantity * close, 0)) AS long_value,
    sum(if(direction = 1, 0, quantity * close)) AS short_value,
    sum(direction * (close - entry_price) * quantity) AS unrealized_pnl
FROM trade_profits JOIN series USING (symbol)
WHERE bar_date >= entry_day AND (exit_day IS NULL OR bar_date < exit_day)
GROUP BY ALL
