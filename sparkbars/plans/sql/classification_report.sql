-- with: current_bars, daily_series as series, targets, current_scores, settled_scores
WITH directions AS (
    SELECT model_name, if(class = 1, 'Up', 'Down') AS label,
        coalesce(avg((target = class)::INTEGER) FILTER (prediction = class), 0) AS precision,
        coalesce(avg((prediction = class)::INTEGER) FILTER (target = class), 0) AS recall,
        coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1,
        count(*) FILTER (target = class) AS support
    FROM (SELECT *, unnest([0, 1]) AS class FROM settled_scores)
    GROUP BY model_name, class
), lines AS (
    FROM directions
    UNION ALL
    SELECT model_name, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) FROM directions GROUP BY ALL
    UNION ALL
    SELECT model_name, 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
        sum(f1 * support) / sum(support), sum(support)
    FROM directions
    GROUP BY ALL
)
SELECT model_name, label, printf('%.4f', precision)::DOUBLE AS precision, printf('%.4f', recall)::DOUBLE AS recall,
    printf('%.4f', f1)::DOUBLE AS f1, support::BIGINT AS support
FROM lines
