-- with: current_bars, daily_series as series, rolling, basic_flags, basic_walk, basic_trades
WITH entries AS (
    SELECT coalesce(symbol, '') AS symbol, 'old' AS kind FROM trade_log
    UNION ALL
    SELECT symbol, CASE WHEN EXISTS (
        FROM trade_log AS logged
        WHERE logged.symbol = offered.symbol AND trade_date = bar_date::VARCHAR AND logged.action = offered.action
    ) THEN 'skipped' ELSE 'appended' END
    FROM basic_trades AS offered
)
SELECT symbol, count(*) FILTER (kind = 'old') AS old_rows, count(*) FILTER (kind = 'appended') AS appended,
    count(*) FILTER (kind = 'skipped') AS skipped, old_rows + appended AS log_rows
FROM entries
GROUP BY symbol
