-- The training rows under both orderings, with their position and the side of the split that they are on.
WITH placed AS (
    SELECT 'stacked' AS ordering, row_number() OVER (ORDER BY symbol, bar_date) - 1 AS place, * FROM training_rows
    UNION ALL
    SELECT 'chronological', row_number() OVER (ORDER BY bar_date, symbol) - 1, * FROM training_rows
), cutoffs AS (
    SELECT ordering, bar_date AS cutoff_date FROM placed WHERE place = (SELECT 4 * count(*) // 5 FROM training_rows)
)
SELECT *, CASE WHEN bar_date <= cutoff_date THEN 'train' ELSE 'test' END AS side
FROM placed JOIN cutoffs USING (ordering)
