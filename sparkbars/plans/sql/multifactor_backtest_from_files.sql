-- with: file_lines, typed_lines, lenient_series as series, rolling, smoothed, factor_flags
-- with: default_runs as runs, risk_walk, risk_results
SELECT id AS file_name, replace(id[:-5], '_', '.') AS symbol, bars, final_value, total_return, sharpe_ratio,
    max_drawdown, sells AS total_trades, win_rate
FROM risk_results
