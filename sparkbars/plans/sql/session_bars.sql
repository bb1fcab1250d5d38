-- with: usable_ticks
WITH paused AS (
    SELECT *, epoch_us(ts) AS micros, coalesce(micros - lag(micros) OVER prints > 8 * 3600e6, true) AS opens
    FROM usable_ticks
    WINDOW prints AS (PARTITION BY symbol ORDER BY ts, tick_id)
), in_sessions AS (
    SELECT *, max(micros - micros % 60000000) FILTER (opens) OVER (PARTITION BY symbol ORDER BY ts, tick_id) AS opened
    FROM paused
)
SELECT symbol, bar_interval,
    make_timestamp(if(bar_interval = '1d', opened, micros - (micros - opened) % 3600000000)) AS bar_start,
    make_timestamp(opened) AS session_open, first(price ORDER BY ts, tick_id) AS open, max(price) AS high,
    min(price) AS low, last(price ORDER BY ts, tick_id) AS close, sum(volume)::BIGINT AS volume, count(*) AS tick_count
FROM in_sessions, (VALUES ('1d'), ('60m')) AS intervals (bar_interval)
GROUP BY ALL
