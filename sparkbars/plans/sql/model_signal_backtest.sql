-- with: current_bars, daily_series as series, rolling, smoothed, factor_flags
-- with: default_runs, current_scores, model_runs as runs, risk_walk, risk_results
SELECT variant AS model_name, count(*) AS symbols, sum(buys)::BIGINT AS buys, sum(sells)::BIGINT AS sells,
    coalesce(sum(wins) / nullif(sum(sells), 0), 0) AS win_rate, sum(final_value) AS total_value,
    avg(total_return) AS portfolio_return
FROM risk_results
GROUP BY variant
