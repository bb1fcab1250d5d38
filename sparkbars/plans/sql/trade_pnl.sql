-- with: trade_profits
SELECT trade_id, account_id, symbol, direction = 1 AS is_long, exit_date IS NULL AS is_open, pnl FROM trade_profits
