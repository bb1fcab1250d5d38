-- with: current_bars, fetched_year, file_lines, typed_lines, lenient_series
WITH folder AS (
    SELECT DISTINCT file_name, CASE WHEN file_text IS NULL THEN 'added' WHEN symbol IS NULL THEN 'kept'
        ELSE 'replaced' END AS status
    FROM bar_files FULL JOIN fetched_year USING (file_name)
), contents AS (
    SELECT file_name, bar_date, close FROM fetched_year
    UNION ALL
    SELECT id, bar_date, close FROM lenient_series WHERE id NOT IN (SELECT file_name FROM fetched_year)
)
SELECT file_name, status, count(bar_date) AS bars, min(bar_date) AS first_date, max(bar_date) AS last_date,
    last(close ORDER BY bar_date, close) AS last_close
FROM folder LEFT JOIN contents USING (file_name)
GROUP BY ALL
