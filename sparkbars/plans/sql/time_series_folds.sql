-- with: current_bars, daily_series as series, rolling, smoothed, features, targets, training_rows, splits
WITH train AS (
    SELECT ordering, symbol, bar_date, row_number() OVER (PARTITION BY ordering ORDER BY place) - 1 AS row_no
    FROM splits
    WHERE side = 'train'
), folds AS (
    SELECT ordering, test_fold::INTEGER AS test_fold, total // 6 AS size, total - (5 - test_fold) * size AS start
    FROM (SELECT ordering, count(*) AS total, unnest(range(5)) AS test_fold FROM train GROUP BY ordering)
)
SELECT train.*, test_fold, start AS fold_train_rows
FROM train LEFT JOIN folds ON train.ordering = folds.ordering AND row_no >= start AND row_no < start + size
