-- with: trade_profits
WITH RECURSIVE histories AS (
    SELECT account_id, list(direction * (exit_price / entry_price - 1)) AS returns
    FROM trade_profits
    WHERE pnl IS NOT NULL AND entry_price > 0
    GROUP BY account_id
), bisection (account_id, halvings, stake, step) AS (
    SELECT account_id, 0, 0e0, -0.5 / list_min(returns) FROM histories WHERE list_min(returns) < 0
    UNION ALL
    SELECT account_id, halvings + 1,
        if(list_sum([ret / (1 + (stake + step) * ret) FOR ret IN returns]) > 0, stake + step, stake), step / 2
    FROM bisection JOIN histories USING (account_id)
    WHERE halvings < 60
)
SELECT account_id, len(returns) AS completed, if(list_sum(returns) > 0, stake, 0) AS kelly,
    least(kelly, 2e-1) AS position_fraction
FROM histories LEFT JOIN (FROM bisection WHERE halvings = 60) USING (account_id)
