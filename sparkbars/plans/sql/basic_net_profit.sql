-- with: current_bars, daily_series as series, rolling, basic_flags, basic_walk, basic_results
SELECT CASE grouping(id) WHEN 1 THEN 'all' ELSE 'symbol' END AS scope, coalesce(id, '') AS symbol,
    coalesce(sum(buys + sells), 0)::BIGINT AS trades, coalesce(sum(net_profit), 0) AS net_profit,
    coalesce(sum(realized_pnl), 0) AS realized_pnl, coalesce(sum(open_value), 0) AS open_value
FROM basic_results
GROUP BY ROLLUP (id)
