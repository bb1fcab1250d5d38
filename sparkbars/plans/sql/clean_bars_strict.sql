-- with: file_lines, typed_lines, rejected, strict_series
SELECT * RENAME (id AS file_name) FROM strict_series WHERE suffix(id, '.csv')
