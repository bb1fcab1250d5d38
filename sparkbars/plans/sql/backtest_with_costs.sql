-- with: current_bars, daily_series as series, rolling, smoothed, factor_flags
-- with: default_runs, cost_runs as runs, risk_walk, risk_results
SELECT id AS symbol, charged.buys, charged.sells, charged.fees, charged.final_value, free.final_value AS cost_free_value
FROM risk_results AS charged JOIN risk_results AS free USING (id)
WHERE charged.variant = 'charged' AND free.variant = 'free'
