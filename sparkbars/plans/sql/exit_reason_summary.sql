-- with: current_bars, daily_series as series, rolling, smoothed, factor_flags
-- with: default_runs as runs, risk_walk
SELECT sale.exit_reason, count(*) AS sales, avg((sale.pnl > 0)::INTEGER) AS win_rate, sum(sale.pnl) AS total_pnl,
    avg(sale.close / buy.close - 1) AS mean_return, avg(sale.bar_no - buy.bar_no) AS mean_bars_held
FROM (FROM risk_walk WHERE sold > 0) AS sale
ASOF JOIN (FROM risk_walk WHERE bought > 0) AS buy ON sale.id = buy.id AND sale.bar_no > buy.bar_no
GROUP BY ALL
