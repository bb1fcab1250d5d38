-- The summary of the profits per symbol and overall.
SELECT CASE grouping(symbol) WHEN 1 THEN 'all' ELSE 'symbol' END AS scope, coalesce(symbol, '') AS symbol,
    count(*) AS log_rows, count(*) - count(profit) AS unreadable,
    printf('%.2f', coalesce(fsum(profit), 0))::DOUBLE AS total_pnl,
    count(*) FILTER (profit > 0) AS wins, count(*) FILTER (profit < 0) AS losses,
    coalesce(printf('%.0f', wins * 10000 / nullif(wins + losses, 0))::DOUBLE / 10000, 0) AS win_ratio
FROM profits
GROUP BY ROLLUP (profits.symbol)
HAVING count(*) > 0
