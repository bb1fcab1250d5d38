-- with: current_bars, daily_series as series, rolling, smoothed, features
SELECT * FROM features
