-- Each symbol's history as it was known a week before the newest bar, followed by the later arrivals that advance it.
WITH landed AS (
    SELECT *, epoch_us(fetched_at) >= epoch_us(max(bar_date) OVER () - 7) AS is_live FROM daily_bars
), usable AS (
    FROM landed
    QUALIFY isfinite(close) AND volume IS NOT NULL AND (
        is_live OR row_number() OVER (PARTITION BY is_live, symbol, bar_date ORDER BY fetched_at DESC, bar_id DESC) = 1
    )
), accepted AS (
    FROM usable
    QUALIFY NOT is_live OR (bar_date <= max(bar_date) OVER (
        PARTITION BY symbol ORDER BY fetched_at, bar_date, bar_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )) IS NOT TRUE
)
SELECT symbol AS id, row_number() OVER (PARTITION BY symbol ORDER BY bar_date) AS bar_no,
    symbol, bar_date, close AS high, close AS low, close, volume, is_live
FROM accepted
