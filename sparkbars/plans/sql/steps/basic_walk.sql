-- The all-in account after every bar.
WITH RECURSIVE walk (id, bar_no, bought, sold, cash, held, entry) AS (
    SELECT id, 0::BIGINT, 0::BIGINT, 0::BIGINT, 100000::DOUBLE, 0::BIGINT, 0::DOUBLE FROM basic_flags WHERE bar_no = 1
    UNION ALL
    SELECT bar.id, bar.bar_no,
        CASE WHEN held = 0 AND enter AND close > 0 AND cash > 0 THEN ((cash - cash % close) / close)::BIGINT ELSE 0 END
            AS buying,
        CASE WHEN exit_flag THEN held ELSE 0 END AS selling,
        cash + (selling - buying) * close, held + buying - selling, CASE WHEN buying > 0 THEN close ELSE entry END
    FROM walk JOIN basic_flags AS bar ON bar.id = walk.id AND bar.bar_no = walk.bar_no + 1
)
SELECT *, CASE WHEN sold > 0 THEN sold * (close - entry) END AS pnl FROM basic_flags JOIN walk USING (id, bar_no)
