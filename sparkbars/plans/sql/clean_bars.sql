-- with: file_lines, typed_lines, lenient_series
SELECT * RENAME (id AS file_name) FROM lenient_series
