-- Each series once, entered while the close is above its trailing line in a strong trend.
WITH RECURSIVE walk (id, bar_no, turns, is_up, line) AS (
    SELECT id, bar_no, false, false, close + 2 * atr FROM smoothed WHERE bar_no = 14
    UNION ALL
    SELECT bar.id, bar.bar_no,
        coalesce(if(is_up, line - close, close - line) > 1e-9 * greatest(abs(close), abs(line)), false) AS turning,
        is_up <> turning AS now_up,
        CASE WHEN now_up THEN greatest(close - 2 * atr, if(turning, NULL, line))
            ELSE least(close + 2 * atr, if(turning, NULL, line)) END
    FROM walk JOIN smoothed AS bar ON bar.id = walk.id AND bar.bar_no = walk.bar_no + 1
)
SELECT default_runs.* REPLACE (coalesce(is_up AND strong_trend AND atr IS NOT NULL, false) AS enter)
FROM default_runs JOIN smoothed USING (id, bar_no) JOIN trend_strength USING (id, bar_no)
    LEFT JOIN walk USING (id, bar_no)
