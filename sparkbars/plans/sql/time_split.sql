-- with: current_bars, daily_series as series, rolling, smoothed, features, targets, training_rows, splits
SELECT ordering, cutoff_date, count(*) FILTER (side = 'train') AS train_rows,
    count(*) FILTER (side = 'test') AS test_rows, min(bar_date) FILTER (side = 'test') AS first_test_date
FROM splits
GROUP BY ALL
