-- with: current_bars, daily_series as series, rolling, smoothed, factor_flags, trade_profits
WITH held AS (
    SELECT trade_id,
        CASE WHEN close < entry_price * 95e-2 THEN 'stop' WHEN close > entry_price * 11e-1 THEN 'take'
            WHEN overbought THEN 'rsi' WHEN bearish THEN 'trend' END AS reason,
        bar_date AS rule_date, close AS rule_price,
        row_number() OVER (PARTITION BY trade_id ORDER BY bar_date) AS bars_held,
        (close - entry_price) * quantity AS rule_pnl
    FROM trade_profits JOIN factor_flags USING (symbol)
    WHERE bar_date > entry_day
), first_exits AS (
    FROM held WHERE reason IS NOT NULL QUALIFY bars_held = min(bars_held) OVER (PARTITION BY trade_id)
)
SELECT * FROM (SELECT trade_id FROM trades WHERE side = 'long') LEFT JOIN first_exits USING (trade_id)
