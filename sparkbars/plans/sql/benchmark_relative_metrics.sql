-- with: current_bars, daily_series as series, curves
WITH pairs AS (
    SELECT account_id, equity / lag(equity) OVER curve - 1 AS own, close / lag(close) OVER curve - 1 AS market
    FROM curves JOIN series ON bar_date = mark_date AND symbol = 'QZINDEX.ZX' AND close > 0
    WINDOW curve AS (PARTITION BY account_id ORDER BY mark_date)
)
SELECT account_id, count(*) AS periods,
    CASE WHEN min(market) < max(market) THEN regr_slope(own, market) END AS beta,
    (avg(own) - beta * avg(market)) * 252 AS alpha,
    CASE WHEN min(market) < max(market) AND min(own) < max(own) THEN corr(own, market) END AS correlation,
    stddev_samp(own - market) * sqrt(252) AS tracking_error
FROM pairs
WHERE own IS NOT NULL
GROUP BY account_id
HAVING count(*) >= 2
