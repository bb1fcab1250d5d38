-- with: file_lines, typed_lines, lenient_series as series, rolling, smoothed, factor_flags
-- with: default_runs as runs, risk_walk, risk_results
WITH end_to_end AS (
    SELECT id, bar_no, ret, product(1 + ret) OVER (ORDER BY id, bar_no) AS growth FROM risk_walk WHERE ret IS NOT NULL
)
SELECT count(*) AS periods, product(1 + ret) - 1 AS total_return, pow(1 + avg(ret), 252) - 1 AS annualized_return,
    stddev_samp(ret) * sqrt(252) AS volatility,
    CASE WHEN volatility > 0 THEN annualized_return / volatility ELSE 0 END AS sharpe_ratio,
    min(growth / peak - 1) AS max_drawdown, count(*) FILTER (ret > 0) / count(*) AS win_rate,
    coalesce(avg(ret) FILTER (ret > 0), 0) AS avg_win, coalesce(avg(ret) FILTER (ret < 0), 0) AS avg_loss,
    (SELECT count(*) FROM risk_results) AS files, (SELECT sum(final_value) FROM risk_results) AS total_value,
    (SELECT count(*) * 1e6 FROM risk_results) AS total_invested,
    (SELECT avg(total_return) FROM risk_results) AS portfolio_return
FROM (SELECT *, max(growth) OVER (ORDER BY id, bar_no) AS peak FROM end_to_end)
HAVING count(*) > 0
