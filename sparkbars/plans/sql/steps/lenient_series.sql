-- One series per .csv file, of the lines with a date, a close and a volume.
SELECT file_name AS id,
    row_number() OVER (
        PARTITION BY file_name ORDER BY bar_date, close, volume, open NULLS FIRST, high NULLS FIRST, low NULLS FIRST
    ) AS bar_no,
    symbol, bar_date, open, high, low, close, volume
FROM typed_lines
WHERE suffix(file_name, '.csv') AND bar_date IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL
