-- One price per symbol and microsecond: its last print then, or else the close of the day that ends then.
FROM (
    SELECT symbol, epoch_us(ts) AS quoted, tick_id, price FROM usable_ticks
    UNION ALL SELECT symbol, epoch_us(bar_date + 1), NULL, close FROM series
)
QUALIFY row_number() OVER (PARTITION BY symbol, quoted ORDER BY tick_id DESC NULLS LAST) = 1
