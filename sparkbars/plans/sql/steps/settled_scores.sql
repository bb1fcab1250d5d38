-- The scores that have a value and a bar.
SELECT *, (p_up > 0.5)::INTEGER AS prediction
FROM current_scores JOIN targets USING (symbol, bar_date)
WHERE p_up IS NOT NULL
