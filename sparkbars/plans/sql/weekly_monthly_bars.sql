-- with: current_bars, daily_series as series
SELECT symbol, bar_interval, date_trunc(unit, bar_date)::DATE AS period_start, arg_min(open, bar_date) AS open,
    max(high) AS high, min(low) AS low, arg_max(close, bar_date) AS close, sum(volume)::BIGINT AS volume,
    count(*) AS bars
FROM (SELECT *, unnest(['1wk', '1mo']) AS bar_interval, unnest(['week', 'month']) AS unit FROM series)
GROUP BY ALL
