-- The profit of each log row: 0 when blank, null when unreadable.
SELECT log_id, coalesce(symbol, '') AS symbol,
    CASE WHEN regexp_full_match(coalesce(pnl, ''), ' *') THEN 0
        WHEN regexp_full_match(pnl, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AND isfinite(TRY_CAST(pnl AS DOUBLE))
        THEN TRY_CAST(pnl AS DOUBLE) END AS profit
FROM trade_log
