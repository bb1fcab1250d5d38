-- The files with a malformed date.
SELECT DISTINCT file_name FROM typed_lines WHERE date_text IS NOT NULL AND bar_date IS NULL
