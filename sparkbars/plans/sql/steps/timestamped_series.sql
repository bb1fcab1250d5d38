-- One series per file of the daily and of the intraday folder, with the instant in place of bar_date.
WITH clocked AS (
    SELECT *, regexp_extract(
        date_text,
        '^(\d{4}-\d\d-\d\d)(?:[ T]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(?:(\.\d{1,6})\d*)?(?:Z|([+-])(\d\d:[0-5]\d))?)?$',
        ['day', 'clock', 'fraction', 'sign', 'shift']
    ) AS part
    FROM typed_lines
), bars AS (
    SELECT 'daily' AS folder, file_name,
        TRY_CAST(trim(part.day || ' ' || part.clock || part.fraction) AS TIMESTAMP)
            + if(part.sign = '-', 1, -1) * coalesce(TRY_CAST(part.shift || ':00' AS INTERVAL), INTERVAL 0 HOUR) AS ts,
        open, high, low, close, volume
    FROM clocked
    WHERE part.day >= '0001' AND part.shift <= '18:00'
    UNION ALL
    SELECT 'intraday', file_name, make_timestamp(epoch_us(bar_start)), open, high, low, close, volume
    FROM five_minute_bars
)
SELECT folder || '/' || file_name AS id,
    row_number() OVER (
        PARTITION BY id ORDER BY ts, close, volume, open NULLS FIRST, high NULLS FIRST, low NULLS FIRST
    ) AS bar_no,
    folder, file_name, ts AS bar_date, high, low, close, volume
FROM bars
WHERE ts IS NOT NULL AND close IS NOT NULL AND volume IS NOT NULL
