-- with: current_bars, daily_series as series, targets, current_scores, settled_scores
WITH ranked AS (
    SELECT *, date_trunc('month', bar_date)::DATE AS month_start,
        rank() OVER (PARTITION BY model_name, month_start ORDER BY p_up)
            + (count(*) OVER (PARTITION BY model_name, month_start, p_up) - 1) / 2 AS mean_rank
    FROM settled_scores
)
SELECT model_name, month_start, count(*) AS scored, count(*) FILTER (target = 1) AS up_rows,
    (avg(mean_rank) FILTER (target = 1) - (up_rows + 1) / 2) / nullif(scored - up_rows, 0) AS auc
FROM ranked
GROUP BY model_name, month_start
