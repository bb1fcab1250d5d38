-- The size, date range and class balance of the training rows.
SELECT count(*) AS samples, count(DISTINCT symbol) AS symbols, 17 AS feature_count, min(bar_date) AS first_date,
    max(bar_date) AS last_date, count(*) FILTER (target = 0) AS down_rows, count(*) FILTER (target = 1) AS up_rows,
    avg(1 - target) AS down_share, avg(target) AS up_share
FROM training_rows
