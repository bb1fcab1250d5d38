-- with: usable_ticks, tick_series as series, rolling, basic_flags as all_flags, flagged_bars as basic_flags, basic_walk
SELECT symbol, row_number() OVER (PARTITION BY id ORDER BY bar_no) AS seq, tick_id, ts,
    CASE WHEN bought > 0 THEN 'BUY' ELSE 'SELL' END AS action, close AS price, bought + sold AS shares, pnl
FROM basic_walk
WHERE bought + sold > 0
