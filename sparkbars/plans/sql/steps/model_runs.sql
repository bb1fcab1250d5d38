-- Each series once per model that has scores for it.
WITH scored AS (SELECT model_name, symbol AS id, bar_date, p_up FROM current_scores)
SELECT default_runs.* REPLACE (model_name AS variant, coalesce(p_up > 0.5, false) AS enter)
FROM default_runs
JOIN (SELECT DISTINCT model_name, id FROM scored) USING (id)
LEFT JOIN scored USING (model_name, id, bar_date)
