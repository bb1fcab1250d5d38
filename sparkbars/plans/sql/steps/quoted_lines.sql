-- The data lines of all .csv files, whose fields may be quoted and whose time column may be called Datetime.
WITH split AS (
    SELECT file_name, [
        [
            if(regexp_full_match(field, '"([^"]|"")*"'), replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ]
        FOR line IN regexp_split_to_array(file_text, '\r?\n') IF line <> ''
    ] AS lines
    FROM bar_files
    WHERE suffix(file_name, '.csv')
)
SELECT file_name, NULL AS symbol, NULL AS is_complete,
    fields[coalesce(list_position(names, 'Date'), list_position(names, 'Datetime'))] AS date_text,
    fields[list_position(names, 'Open')] AS open_text, fields[list_position(names, 'High')] AS high_text,
    fields[list_position(names, 'Low')] AS low_text, fields[list_position(names, 'Close')] AS close_text,
    fields[list_position(names, 'Volume')] AS volume_text
FROM (SELECT file_name, lines[1] AS names, unnest(lines[2:]) AS fields FROM split)
