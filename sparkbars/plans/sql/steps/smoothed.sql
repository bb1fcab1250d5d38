-- All indicators: the rolling ones, and the recursive ones worked out bar by bar.
WITH RECURSIVE walk (id, bar_no, fast, slow, signal_line, up, down, atr) AS (
    SELECT id, bar_no, close, close, NULL::DOUBLE, 0::DOUBLE, 0::DOUBLE, 0::DOUBLE FROM rolling WHERE bar_no = 1
    UNION ALL
    SELECT bar.id, bar.bar_no,
        (11 * fast + 2 * close) / 13 AS next_fast, (25 * slow + 2 * close) / 27 AS next_slow,
        CASE WHEN bar.bar_no = 26 THEN next_fast - next_slow ELSE (4 * signal_line + next_fast - next_slow) / 5 END,
        (13 * up + gain) / 14, (13 * down + loss) / 14,
        CASE WHEN bar.bar_no < 14 THEN 0 WHEN bar.bar_no = 14 THEN mean_range ELSE (13 * atr + true_range) / 14 END
    FROM walk JOIN rolling AS bar ON bar.id = walk.id AND bar.bar_no = walk.bar_no + 1
)
SELECT rolling.*, atr,
    CASE WHEN bar_no >= 12 THEN fast END AS ema_12, CASE WHEN bar_no >= 26 THEN slow END AS ema_26,
    ema_12 - ema_26 AS macd, CASE WHEN bar_no >= 34 THEN signal_line END AS macd_signal,
    CASE WHEN bar_no < 14 THEN NULL WHEN down = 0 THEN 100 ELSE 100 - 100 / (1 + up / down) END AS rsi
FROM rolling JOIN walk USING (id, bar_no)
