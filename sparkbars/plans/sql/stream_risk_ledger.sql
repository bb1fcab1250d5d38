-- with: accepted_series as series, rolling, smoothed, factor_flags, default_runs as runs, risk_walk, risk_trades
SELECT * EXCLUDE (variant) FROM risk_trades
