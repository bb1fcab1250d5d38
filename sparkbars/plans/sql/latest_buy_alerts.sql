-- with: current_bars, daily_series as series, rolling, basic_flags
SELECT symbol, bar_date, close, printf('📈 BUY signal for %s at ₹%.2f', symbol, close) AS message
FROM basic_flags
QUALIFY enter AND bar_no = max(bar_no) OVER (PARTITION BY id)
