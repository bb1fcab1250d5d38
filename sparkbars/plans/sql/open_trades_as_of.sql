-- with: usable_ticks, current_bars, daily_series as series, quotes
WITH moments AS (
    SELECT account_id, epoch_us(entry_date) AS moment FROM trades
    UNION
    FROM (SELECT DISTINCT account_id FROM trades),
        (SELECT DISTINCT (epoch_us(ts) // 3600000000 + 1) * 3600000000 FROM usable_ticks)
), held AS (
    SELECT account_id, moment, symbol, if(side = 'long', quantity, -quantity) AS shares, entry_price
    FROM moments JOIN trades USING (account_id)
    WHERE epoch_us(entry_date) <= moment AND (exit_date IS NULL OR moment < epoch_us(exit_date))
)
SELECT account_id, make_timestamp(moment) AS valued_at, count(*) AS open_trades, count(*) - count(price) AS unpriced,
    coalesce(sum(shares * price), 0) AS market_value, coalesce(sum(shares * (price - entry_price)), 0) AS unrealized_pnl
FROM held ASOF LEFT JOIN quotes ON held.symbol = quotes.symbol AND moment >= quoted
GROUP BY ALL
