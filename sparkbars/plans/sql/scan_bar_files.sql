-- with: file_lines
SELECT * EXCLUDE (is_complete) FROM file_lines WHERE suffix(file_name, '.csv')
