-- with: current_bars, daily_series as series, rolling, smoothed, factor_flags
-- with: default_runs as runs, risk_walk
WITH calendar AS (
    FROM (SELECT DISTINCT id FROM series), (SELECT DISTINCT bar_date FROM series)
), totals AS (
    SELECT calendar.bar_date, count(*) FILTER (risk_walk.bar_date = calendar.bar_date) AS symbols_with_bar,
        count(*) FILTER (held > 0) AS open_positions, fsum(coalesce(equity, 1e6)) AS total_equity
    FROM calendar ASOF LEFT JOIN risk_walk ON calendar.id = risk_walk.id AND calendar.bar_date >= risk_walk.bar_date
    GROUP BY ALL
)
SELECT *, total_equity / max(total_equity) OVER (ORDER BY bar_date) - 1 AS drawdown, drawdown < -0.15 AS limit_breached
FROM totals
