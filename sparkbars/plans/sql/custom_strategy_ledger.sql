-- with: current_bars, daily_series as series, rolling, smoothed, factor_flags
-- with: default_runs, account_runs as runs, risk_walk, risk_trades
SELECT * RENAME (variant AS account_id) FROM risk_trades
