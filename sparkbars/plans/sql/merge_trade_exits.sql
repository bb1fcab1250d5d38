WITH winners AS (
    FROM trade_exits
    WHERE exit_date IS NOT NULL AND exit_price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY exit_id DESC) = 1
), merged AS (
    SELECT trade_id, exit_id, side, entry_price, quantity,
        CASE WHEN exit_id IS NULL THEN 'unchanged' WHEN trades.exit_date IS NULL THEN 'closed' ELSE 'corrected' END
            AS outcome,
        coalesce(winners.exit_date, trades.exit_date) AS exit_date,
        coalesce(winners.exit_price, trades.exit_price) AS exit_price
    FROM trades LEFT JOIN winners USING (trade_id)
)
SELECT trade_id, exit_id, outcome, exit_date, exit_price,
    CASE WHEN exit_date IS NOT NULL THEN (exit_price - entry_price) * quantity * if(side = 'long', 1, -1) END AS pnl
FROM merged
