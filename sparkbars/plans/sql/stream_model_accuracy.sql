-- with: accepted_series as series, targets, current_scores, settled_scores
SELECT model_name, bar_date, count(*) AS settled, count(*) FILTER (prediction = target) AS correct,
    correct / settled AS accuracy
FROM settled_scores
WHERE rose IS NOT NULL
GROUP BY model_name, bar_date
