-- with: current_bars, daily_series as series, rolling, smoothed, features, targets, training_rows, training_profile
SELECT * FROM training_profile
