-- with: current_bars, daily_series as series, rolling, smoothed
SELECT symbol, bar_date, true_range, atr FROM smoothed
