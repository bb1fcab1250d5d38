-- with: current_bars, daily_series as series, rolling, basic_flags, basic_walk, basic_trades
SELECT symbol, seq, bar_date, action, CASE
    WHEN EXISTS (
        FROM trade_log AS logged
        WHERE logged.symbol = offered.symbol AND trade_date = bar_date::VARCHAR AND logged.action = offered.action
    ) THEN NULL
    WHEN bar_date <= max(bar_date) OVER () - 7 THEN 'backfill' ELSE 'top_up' END AS logged_by
FROM basic_trades AS offered
