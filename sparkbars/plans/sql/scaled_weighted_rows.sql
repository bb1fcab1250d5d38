-- with: current_bars, daily_series as series, rolling, smoothed, features, targets, training_rows, splits
SELECT symbol, bar_date, side, target,
    CASE side WHEN 'train' THEN count(*) OVER (PARTITION BY side) / count(*) OVER (PARTITION BY side, target) / 2 END
        AS weight,
    (COLUMNS(features.* EXCLUDE (symbol, bar_date))
        - avg(COLUMNS(features.* EXCLUDE (symbol, bar_date))) FILTER (side = 'train') OVER ())
    / coalesce(nullif(stddev_pop(COLUMNS(features.* EXCLUDE (symbol, bar_date))) FILTER (side = 'train') OVER (), 0), 1)
FROM (SELECT symbol, bar_date, side, target FROM splits WHERE ordering = 'chronological')
JOIN features USING (symbol, bar_date)
