-- with: resumed_series as series, rolling, basic_flags
SELECT symbol, bar_date, close, printf('📈 BUY signal for %s at ₹%.2f', symbol, close) AS message
FROM basic_flags
WHERE enter AND is_live
