-- Each series once per account that has signals for it.
WITH issued AS (
    SELECT account_id, symbol AS id, bar_date, signal FROM custom_signals
    QUALIFY signal_id = max(signal_id) OVER (PARTITION BY account_id, symbol, bar_date)
)
SELECT default_runs.* REPLACE (
    account_id AS variant, coalesce(if(isfinite(signal), signal, NULL) > 0.5, false) AS enter,
    initial_capital AS capital, max_position_size AS fraction
)
FROM default_runs
JOIN (SELECT DISTINCT account_id, id FROM issued) USING (id)
JOIN accounts USING (account_id)
LEFT JOIN issued USING (account_id, id, bar_date)
