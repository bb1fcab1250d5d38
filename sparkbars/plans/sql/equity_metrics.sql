-- with: curves, trade_profits
WITH figures AS (
    SELECT account_id, arg_max(equity, mark_date) AS final_value, final_value / initial_capital - 1 AS total_return,
        pow(1 + total_return, 252 / count(ret)) - 1 AS annualized_return, stddev_samp(ret) * sqrt(252) AS volatility,
        CASE WHEN volatility > 0 THEN annualized_return / volatility ELSE 0 END AS sharpe_ratio,
        min(drawdown) AS max_drawdown
    FROM curves JOIN accounts USING (account_id)
    WHERE initial_capital > 0
    GROUP BY account_id, initial_capital
    HAVING count(*) >= 2
)
SELECT figures.*, count(pnl) AS total_trades, coalesce(avg((pnl > 0)::INTEGER), 0) AS win_rate
FROM figures LEFT JOIN trade_profits USING (account_id)
GROUP BY ALL
