-- The watched tickers' five-minute bars of the last six months, and the file that each belongs in.
SELECT replace(symbol, '.', '_') || '.csv' AS file_name, symbol, time_bucket(INTERVAL 5 MINUTE, ts) AS bar_start,
    first(price ORDER BY ts, tick_id) AS open, max(price) AS high, min(price) AS low,
    last(price ORDER BY ts, tick_id) AS close, sum(volume)::BIGINT AS volume
FROM usable_ticks
WHERE symbol IN (SELECT symbol FROM watchlist)
    AND make_timestamp(epoch_us(ts))::DATE
        > (SELECT make_timestamp(max(epoch_us(ts)))::DATE - INTERVAL 6 MONTH FROM ticks)
GROUP BY ALL
