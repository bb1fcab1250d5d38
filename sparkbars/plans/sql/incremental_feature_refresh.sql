-- with: current_bars, daily_series as series, rolling, smoothed, features
WITH loads AS (
    SELECT *, epoch_us(fetched_at) >= epoch_us((max(bar_date) OVER () - 7)::TIMESTAMP) AS is_new FROM daily_bars
), known_before AS (
    SELECT symbol, bar_date, isfinite(close) AND volume IS NOT NULL AS was_stored
    FROM loads
    WHERE NOT is_new
    QUALIFY row_number() OVER (PARTITION BY symbol, bar_date ORDER BY fetched_at DESC, bar_id DESC) = 1
)
SELECT symbol, bar_date, CASE WHEN was_stored THEN 'restated' ELSE 'new' END AS outcome,
    features.* EXCLUDE (symbol, bar_date)
FROM features
JOIN (SELECT symbol, min(bar_date) AS restart_date FROM loads WHERE is_new GROUP BY symbol) USING (symbol)
LEFT JOIN known_before USING (symbol, bar_date)
WHERE bar_date >= restart_date
