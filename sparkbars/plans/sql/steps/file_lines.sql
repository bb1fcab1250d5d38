-- The data lines of all files that end in .csv, in any letter case.
WITH split AS (
    SELECT file_name, [line FOR line IN regexp_split_to_array(file_text, '\r?\n') IF line <> ''] AS lines
    FROM bar_files
    WHERE suffix(lower(file_name), '.csv')
), fielded AS (
    SELECT file_name, string_split(lines[1], ',') AS names, string_split(unnest(lines[2:]), ',') AS fields FROM split
)
SELECT file_name, replace(file_name[:-5], '_', '.') AS symbol,
    nullif(fields[list_position(names, 'Date')], '') AS date_text,
    nullif(fields[list_position(names, 'Open')], '') AS open_text,
    nullif(fields[list_position(names, 'High')], '') AS high_text,
    nullif(fields[list_position(names, 'Low')], '') AS low_text,
    nullif(fields[list_position(names, 'Close')], '') AS close_text,
    nullif(fields[list_position(names, 'Volume')], '') AS volume_text,
    nullif(fields[list_position(names, 'Ticker')], '') AS ticker_text,
    len(fields) >= len(names) AND NOT list_contains(fields[:len(names)], '') AS is_complete
FROM fielded
