-- Each account's positive marks with their return, growth and drawdowns.
SELECT *, growth / max(growth) OVER (PARTITION BY account_id ORDER BY mark_date) - 1 AS growth_drawdown
FROM (
    SELECT *, equity / lag(equity) OVER marks - 1 AS ret,
        CASE WHEN ret IS NOT NULL THEN equity / first(equity) OVER marks END AS growth,
        max(equity) OVER marks AS peak, equity / peak - 1 AS drawdown
    FROM (SELECT DISTINCT account_id, mark_date, equity FROM equity_marks WHERE equity > 0)
    WINDOW marks AS (PARTITION BY account_id ORDER BY mark_date)
)
