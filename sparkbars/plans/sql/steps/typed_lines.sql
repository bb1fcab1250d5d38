-- The lines with their date and numbers, null where unreadable.
WITH numbers AS (
    SELECT *, [
        CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(TRY_CAST(text AS DOUBLE)) THEN TRY_CAST(text AS DOUBLE) END
        FOR text IN [open_text, high_text, low_text, close_text, volume_text]
    ] AS parsed
    FROM file_lines
)
SELECT file_name, symbol, date_text, is_complete,
    CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d') AND date_text >= '0001'
        THEN TRY_CAST(date_text AS DATE) END AS bar_date,
    parsed[1] AS open, parsed[2] AS high, parsed[3] AS low, parsed[4] AS close,
    TRY_CAST(trunc(parsed[5]) AS BIGINT) AS volume
FROM numbers
