-- with: current_bars, daily_series as series, rolling, smoothed, features, targets, training_rows
SELECT * FROM training_rows
