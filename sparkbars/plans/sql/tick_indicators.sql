-- with: usable_ticks, tick_series as series, rolling, smoothed
SELECT tick_id, symbol, bar_no AS tick_no, ema_12, ema_26, rsi, obv,
    close / max(close) OVER (PARTITION BY id ORDER BY bar_no) - 1 AS drawdown
FROM smoothed
