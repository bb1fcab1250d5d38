-- with: current_bars, daily_series as series, rolling, marked_holdings, valued_accounts
SELECT account_id, symbol, bar_date, close AS price, volatility_20d AS volatility,
    CASE WHEN abs(signal) < 1e-1 THEN 0 WHEN volatility IS NULL THEN max_position_size * abs(signal)
        ELSE max_position_size * abs(signal) * least(1, 15e-2 / greatest(volatility, 5e-2)) END AS fraction,
    if(fraction = 0, 0, TRY_CAST(trunc(account_value * fraction / nullif(price * 1001e-3, 0)) AS BIGINT)) AS shares
FROM (FROM custom_signals QUALIFY signal_id = max(signal_id) OVER (PARTITION BY account_id, symbol, bar_date))
JOIN rolling USING (symbol, bar_date)
JOIN accounts USING (account_id)
JOIN valued_accounts USING (account_id)
WHERE isfinite(signal)
