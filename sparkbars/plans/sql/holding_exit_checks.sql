-- with: current_bars, daily_series as series, rolling, smoothed, factor_flags
SELECT account_id, symbol, bar_date, close, coalesce(close < avg_price * 95e-2, false) AS stop_hit,
    coalesce(close > avg_price * 11e-1, false) AS take_hit, overbought AS rsi_exit, bearish AS trend_exit,
    stop_hit OR take_hit OR rsi_exit OR trend_exit AS should_exit
FROM holdings JOIN (FROM factor_flags QUALIFY bar_no = max(bar_no) OVER (PARTITION BY id)) USING (symbol)
WHERE quantity > 0
