-- with: current_bars, daily_series as series, rolling, smoothed
SELECT symbol, bar_date, ema_12, ema_26, macd, macd_signal FROM smoothed
