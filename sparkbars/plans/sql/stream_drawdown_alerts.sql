-- with: curves
SELECT account_id, mark_date, equity, peak, drawdown
FROM (SELECT *, equity < peak * 85e-2 AS in_breach FROM curves)
QUALIFY in_breach AND NOT lag(in_breach) OVER (PARTITION BY account_id ORDER BY mark_date)
