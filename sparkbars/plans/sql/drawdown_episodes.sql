-- with: curves
WITH marks AS (
    SELECT *, lag(mark_date) OVER curve AS day_before, lead(mark_date) OVER curve AS day_after,
        count(*) FILTER (equity = peak) OVER curve AS peaks_so_far
    FROM curves
    WINDOW curve AS (PARTITION BY account_id ORDER BY mark_date)
)
SELECT account_id, min(day_before) AS peak_date, first(mark_date ORDER BY equity, mark_date) AS trough_date,
    last(day_after ORDER BY mark_date) AS recovery_date, min(drawdown) AS depth, count(*) AS marks_under,
    (recovery_date - trough_date)::INTEGER AS recovery_days
FROM marks
WHERE equity < peak
GROUP BY account_id, peaks_so_far
