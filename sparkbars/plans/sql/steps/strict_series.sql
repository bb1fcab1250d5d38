-- One series per accepted file, of its complete lines.
SELECT file_name AS id,
    row_number() OVER (PARTITION BY file_name ORDER BY bar_date, close, volume, open, high, low) AS bar_no,
    symbol, bar_date, open, high, low, close, volume
FROM typed_lines ANTI JOIN rejected USING (file_name)
WHERE is_complete AND bar_date IS NOT NULL AND open + high + low + close + volume IS NOT NULL
