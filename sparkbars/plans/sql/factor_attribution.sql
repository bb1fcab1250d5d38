-- with: current_bars, daily_series as series, rolling, smoothed, factor_flags
-- with: default_runs, factor_runs as runs, risk_walk, risk_results
WITH returns AS (
    SELECT CASE grouping(id) WHEN 1 THEN 'all' ELSE 'symbol' END AS scope, coalesce(id, '') AS symbol,
        variant, avg(total_return) AS earned
    FROM risk_results
    GROUP BY variant, ROLLUP (id)
), by_subset AS (
    SELECT scope, symbol, list(earned ORDER BY variant)[2:] AS earned, arg_min(earned, variant) AS baseline
    FROM returns
    GROUP BY scope, symbol
)
SELECT scope, symbol, factor,
    (earned[own] - baseline) / 3 + (earned[own + one] - earned[one] + earned[own + other] - earned[other]) / 6
        + (earned[7] - earned[one + other]) / 3 AS contribution,
    earned[own] AS standalone_return, earned[7] AS strategy_return
FROM by_subset,
    (VALUES ('mean_reversion', 1, 2, 4), ('trend', 2, 1, 4), ('volume', 4, 1, 2)) AS factors (factor, own, one, other)
UNION ALL
SELECT scope, symbol, 'baseline', baseline, baseline, earned[7] FROM by_subset
