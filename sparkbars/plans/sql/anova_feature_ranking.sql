-- with: current_bars, daily_series as series, rolling, smoothed, features, targets, training_rows
WITH centred AS (
    SELECT *, avg(value) OVER (PARTITION BY feature) AS mean, avg(value) OVER (PARTITION BY feature, target) AS own_mean
    FROM training_rows UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (symbol, bar_date, target))))
), scores AS (
    SELECT feature, CASE WHEN count(DISTINCT target) = 2 AND count(*) > 2
        THEN sum(pow(own_mean - mean, 2)) / nullif(sum(pow(value - own_mean, 2)) / (count(*) - 2), 0) END AS f_score
    FROM centred
    GROUP BY feature
)
SELECT *, (row_number() OVER (ORDER BY f_score DESC NULLS LAST, feature))::INTEGER AS feature_rank,
    feature_rank <= 15 AS selected
FROM scores
