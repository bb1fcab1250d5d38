-- with: current_bars, daily_series as series, targets, current_scores, settled_scores
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_name ORDER BY p_up)
        + (count(*) OVER (PARTITION BY model_name, p_up) - 1) / 2 AS mean_rank
    FROM settled_scores
), models AS (
    SELECT model_name, count(*) AS scored, avg((prediction = target)::INTEGER) AS accuracy,
        (avg(mean_rank) FILTER (target = 1) - (sum(target) + 1) / 2) / nullif(sum(1 - target), 0) AS auc
    FROM ranked
    GROUP BY model_name
)
SELECT *, 1 = row_number() OVER (
    ORDER BY auc DESC NULLS LAST, list_position(['logistic', 'forest', 'boosting'], model_name) NULLS LAST, model_name
) AS is_best
FROM models
