-- with: usable_ticks
SELECT symbol, minutes || 'm' AS bar_interval,
    to_timestamp(floor(epoch(ts) / (60 * minutes)) * 60 * minutes) AS bar_start,
    first(price ORDER BY ts, tick_id) AS open, max(price) AS high, min(price) AS low,
    last(price ORDER BY ts, tick_id) AS close, sum(volume)::BIGINT AS volume, count(*) AS tick_count
FROM (SELECT *, unnest([5, 15, 30, 60]) AS minutes FROM usable_ticks)
GROUP BY ALL
