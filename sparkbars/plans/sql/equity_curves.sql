-- with: current_bars, daily_series as series, rolling, smoothed, factor_flags
-- with: default_runs as runs, risk_walk
SELECT id AS symbol, bar_date, cash, held AS shares, equity, ret, drawdown FROM risk_walk
