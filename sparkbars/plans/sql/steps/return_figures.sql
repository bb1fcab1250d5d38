-- The performance figures of each account's returns.
SELECT account_id, count(*) AS periods, arg_max(growth, mark_date) - 1 AS total_return,
    pow(1 + avg(ret), 252) - 1 AS annualized_return, stddev_samp(ret) * sqrt(252) AS volatility,
    CASE WHEN volatility > 0 THEN annualized_return / volatility ELSE 0 END AS sharpe_ratio,
    min(growth_drawdown) AS max_drawdown, count(*) FILTER (ret > 0) / count(*) AS win_rate,
    coalesce(avg(ret) FILTER (ret > 0), 0) AS avg_win, coalesce(avg(ret) FILTER (ret < 0), 0) AS avg_loss
FROM curves
WHERE ret IS NOT NULL
GROUP BY account_id
