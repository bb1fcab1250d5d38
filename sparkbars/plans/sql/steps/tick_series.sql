-- One series per symbol in which every print is a bar.
SELECT symbol AS id, row_number() OVER (PARTITION BY symbol ORDER BY ts, tick_id) AS bar_no,
    symbol, tick_id, ts, price AS high, price AS low, price AS close, volume
FROM usable_ticks
