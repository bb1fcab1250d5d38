-- with: current_bars, daily_series as series, rolling
WITH RECURSIVE vectors AS (
    SELECT symbol, bar_date, coalesce(return_1d, 0) AS ret
    FROM (SELECT DISTINCT symbol FROM series)
    JOIN (SELECT DISTINCT bar_date FROM series ORDER BY bar_date DESC LIMIT 252) ON true
    LEFT JOIN rolling USING (symbol, bar_date)
    WINDOW vector AS (PARTITION BY symbol)
    QUALIFY count(return_1d) OVER vector >= 126 AND min(ret) OVER vector < max(ret) OVER vector
), pairs AS MATERIALIZED (
    SELECT one.symbol, other.symbol AS partner
    FROM vectors AS one JOIN vectors AS other ON one.bar_date = other.bar_date AND one.symbol <> other.symbol
    GROUP BY ALL
    HAVING corr(one.ret, other.ret) >= 0.8
), reached (symbol, member) AS (
    SELECT DISTINCT symbol, symbol FROM vectors
    UNION
    SELECT reached.symbol, partner FROM reached JOIN pairs ON pairs.symbol = member
)
SELECT symbol, min(member) AS group_symbol, count(*) AS group_size,
    (SELECT count(*) FROM pairs WHERE pairs.symbol = reached.symbol) AS partners
FROM reached
GROUP BY symbol
