-- with: file_lines, typed_lines
WITH judged AS (
    SELECT *, CASE WHEN date_text IS NULL THEN 'no_date' WHEN bar_date IS NULL THEN 'bad_date'
        WHEN close IS NULL THEN 'bad_close' WHEN volume IS NULL THEN 'bad_volume' ELSE 'kept' END AS fate
    FROM typed_lines
    WHERE suffix(file_name, '.csv')
)
SELECT file_name,
    CASE WHEN NOT suffix(file_name, '.csv') THEN 'ignored' WHEN bool_or(fate = 'kept') THEN 'usable' ELSE 'empty' END
        AS status,
    count(fate) AS data_lines, count(*) FILTER (fate = 'no_date') AS no_date,
    count(*) FILTER (fate = 'bad_date') AS bad_date, count(*) FILTER (fate = 'bad_close') AS bad_close,
    count(*) FILTER (fate = 'bad_volume') AS bad_volume, count(*) FILTER (fate = 'kept') AS kept,
    kept - count(DISTINCT bar_date) FILTER (fate = 'kept') AS repeated_dates,
    count(*) FILTER (fate = 'kept' AND open + high + low IS NULL) AS partial_bars
FROM bar_files LEFT JOIN judged USING (file_name)
GROUP BY file_name
