-- The totals of every run.
SELECT variant, id, count(*) AS bars, count(*) FILTER (bought > 0) AS buys, count(pnl) AS sells,
    count(*) FILTER (pnl > 0) AS wins, sum(fees) AS fees, arg_max(equity, bar_no) AS final_value,
    final_value / 1e6 - 1 AS total_return,
    coalesce(avg(ret) * 252 / nullif(stddev_samp(ret) * sqrt(252), 0), 0) AS sharpe_ratio,
    min(drawdown) AS max_drawdown, coalesce(wins / nullif(sells, 0), 0) AS win_rate
FROM risk_walk
GROUP BY variant, id
