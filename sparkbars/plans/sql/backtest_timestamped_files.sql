-- with: usable_ticks, five_minute_bars, quoted_lines as file_lines, typed_lines, timestamped_series as series, rolling
-- with: basic_flags, basic_walk, basic_results, smoothed, factor_flags, default_runs as runs, risk_walk, risk_results
SELECT folder, file_name, strategy, bars, first_ts, last_ts, buys, sells, final_value
FROM (SELECT id, folder, file_name, min(bar_date) AS first_ts, max(bar_date) AS last_ts FROM series GROUP BY ALL)
JOIN (
    SELECT id, 'basic' AS strategy, bars, buys, sells, 100000 + net_profit + open_value AS final_value
    FROM basic_results
    UNION ALL SELECT id, 'multifactor', bars, buys, sells, final_value FROM risk_results
) USING (id)
