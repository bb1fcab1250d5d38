-- with: timely_ticks
WITH paused AS (
    SELECT *, epoch_us(ts) AS micros, coalesce(micros - lag(micros) OVER prints > 8 * 3600e6, true) AS opens
    FROM timely_ticks
    WHERE epoch_us(ts) - epoch_us(received_at) <= 600000000
    WINDOW prints AS (PARTITION BY symbol ORDER BY ts, tick_id)
), in_sessions AS (
    SELECT *, max(micros - micros % 60000000) FILTER (opens) OVER (PARTITION BY symbol ORDER BY ts, tick_id) AS opened
    FROM paused
)
SELECT symbol, make_timestamp(opened) AS session_open, make_timestamp(max(micros)) AS last_ts,
    first(price ORDER BY ts, tick_id) AS open, max(price) AS high, min(price) AS low,
    last(price ORDER BY ts, tick_id) AS close, sum(volume)::BIGINT AS volume, count(*) AS tick_count
FROM in_sessions
GROUP BY symbol, opened
HAVING max(micros) + (8 * 60 + 60 + 2 * 10) * 60000000::BIGINT <= (SELECT max(micros) // 1000 * 1000 FROM paused)
