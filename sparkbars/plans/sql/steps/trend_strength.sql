-- The directional indicators and the average directional index on every bar.
WITH RECURSIVE steps AS (
    SELECT id, bar_no, high - lag(high) OVER bars AS up, lag(low) OVER bars - low AS down,
        coalesce(true_range, 0) AS span
    FROM rolling
    WINDOW bars AS (PARTITION BY id ORDER BY bar_no)
), moves AS MATERIALIZED (
    SELECT id, bar_no, span,
        CASE WHEN up > down AND up > 0 THEN up ELSE 0 END AS rise,
        CASE WHEN down > up AND down > 0 THEN down ELSE 0 END AS fall
    FROM steps
), averaged (id, bar_no, rises, falls, spans) AS (
    SELECT id, max(bar_no), avg(rise), avg(fall), avg(span)
    FROM moves WHERE bar_no BETWEEN 2 AND 15 GROUP BY id HAVING count(*) = 14
    UNION ALL
    SELECT bar.id, bar.bar_no, (13 * rises + rise) / 14, (13 * falls + fall) / 14, (13 * spans + span) / 14
    FROM averaged JOIN moves AS bar ON bar.id = averaged.id AND bar.bar_no = averaged.bar_no + 1
), directions AS MATERIALIZED (
    SELECT id, bar_no,
        CASE WHEN spans > 0 THEN 100 * rises / spans ELSE 0 END AS plus_di,
        CASE WHEN spans > 0 THEN 100 * falls / spans ELSE 0 END AS minus_di,
        CASE WHEN plus_di + minus_di > 0 THEN 100 * abs(plus_di - minus_di) / (plus_di + minus_di) ELSE 0 END AS dx
    FROM averaged
), strength (id, bar_no, adx) AS (
    SELECT id, max(bar_no), avg(dx) FROM directions WHERE bar_no <= 28 GROUP BY id HAVING count(*) = 14
    UNION ALL
    SELECT bar.id, bar.bar_no, (13 * adx + dx) / 14
    FROM strength JOIN directions AS bar ON bar.id = strength.id AND bar.bar_no = strength.bar_no + 1
)
SELECT id, bar_no, symbol, bar_date, plus_di, minus_di, adx, coalesce(adx > 25, false) AS strong_trend
FROM series LEFT JOIN directions USING (id, bar_no) LEFT JOIN strength USING (id, bar_no)
