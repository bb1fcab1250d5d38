-- The series that a live feed yields: usable rows dated after all that arrived before them.
SELECT symbol AS id, row_number() OVER (PARTITION BY symbol ORDER BY bar_date) AS bar_no,
    symbol, bar_date, if(isfinite(high), high, NULL) AS high, if(isfinite(low), low, NULL) AS low, close, volume
FROM (
    SELECT *, max(bar_date) OVER arrived_before AS newest
    FROM daily_bars
    WHERE isfinite(close) AND volume IS NOT NULL
    WINDOW arrived_before AS (
        PARTITION BY symbol ORDER BY fetched_at, bar_date, bar_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
WHERE newest IS NULL OR bar_date > newest
