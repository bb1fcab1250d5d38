-- One series of one-minute bars per symbol.
SELECT symbol AS id, row_number() OVER (PARTITION BY symbol ORDER BY bar_start) AS bar_no, *
FROM (
    SELECT symbol, date_trunc('minute', ts) AS bar_start, first(price ORDER BY ts, tick_id) AS open,
        max(price) AS high, min(price) AS low, last(price ORDER BY ts, tick_id) AS close,
        sum(volume)::BIGINT AS volume, count(*) AS tick_count
    FROM usable_ticks
    GROUP BY ALL
)
