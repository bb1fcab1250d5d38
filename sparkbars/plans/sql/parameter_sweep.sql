-- with: current_bars, daily_series as series, rolling, smoothed, factor_flags
-- with: sweep_runs as runs, risk_walk, risk_results
SELECT unnest(variant), count(*) AS symbols, sum(sells)::BIGINT AS total_trades,
    coalesce(sum(wins) / nullif(sum(sells), 0), 0) AS win_rate, sum(final_value) AS total_value,
    avg(total_return) AS portfolio_return, avg(sharpe_ratio) AS mean_sharpe, min(max_drawdown) AS worst_drawdown
FROM risk_results
GROUP BY variant
