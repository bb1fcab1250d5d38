-- Each model's last score for each bar, with NaN as null.
SELECT model_name, symbol, bar_date, if(isfinite(p_up), p_up, NULL) AS p_up
FROM model_scores
QUALIFY score_id = max(score_id) OVER (PARTITION BY model_name, symbol, bar_date)
