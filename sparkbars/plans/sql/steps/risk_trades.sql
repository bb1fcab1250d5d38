-- The trades of every run. A sale comes before a buy on the same bar.
SELECT variant, id AS symbol, row_number() OVER (PARTITION BY variant, id ORDER BY bar_no, action DESC) AS seq,
    bar_date, action, close AS price, CASE action WHEN 'BUY' THEN bought ELSE sold END AS shares,
    CASE action WHEN 'SELL' THEN pnl END AS pnl, CASE action WHEN 'SELL' THEN exit_reason END AS exit_reason
FROM (SELECT *, unnest(['SELL', 'BUY']) AS action FROM risk_walk)
WHERE shares > 0
