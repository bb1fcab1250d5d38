-- The latest version of each bar, with NaN as null.
SELECT symbol, bar_date, bar_id,
    if(isfinite(open), open, NULL) AS open, if(isfinite(high), high, NULL) AS high,
    if(isfinite(low), low, NULL) AS low, if(isfinite(close), close, NULL) AS close,
    volume, fetched_at, min(fetched_at) OVER (PARTITION BY symbol, bar_date) AS first_fetched_at
FROM daily_bars
QUALIFY row_number() OVER (PARTITION BY symbol, bar_date ORDER BY fetched_at DESC, bar_id DESC) = 1
