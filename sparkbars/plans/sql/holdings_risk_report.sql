-- with: current_bars, daily_series as series, marked_holdings, valued_accounts
WITH scenarios AS (
    SELECT DISTINCT bar_date FROM series ORDER BY bar_date DESC LIMIT 252
), tail AS (
    SELECT ceil(count(*) / 20)::INT AS k FROM scenarios
), moves AS (
    SELECT symbol, bar_date, close / nullif(lag(close) OVER (PARTITION BY id ORDER BY bar_no), 0) - 1 AS ret FROM series
), profits AS (
    SELECT account_id, symbol, bar_date, market_value * coalesce(ret, 0) AS profit
    FROM marked_holdings CROSS JOIN scenarios LEFT JOIN moves USING (symbol, bar_date)
), together AS (
    SELECT account_id, list(profit ORDER BY profit)[:(FROM tail)] AS worst
    FROM (SELECT account_id, sum(profit) AS profit FROM profits GROUP BY account_id, bar_date)
    GROUP BY account_id
), apart AS (
    SELECT account_id, sum(own_var) AS undiversified
    FROM (
        SELECT account_id, list(profit ORDER BY profit)[(FROM tail)] AS own_var FROM profits GROUP BY account_id, symbol
    )
    GROUP BY account_id
), sizes AS (
    SELECT account_id, sum(abs(held.market_value)) AS gross,
        count(*) FILTER (held.market_value <> 0 AND abs(held.market_value) > max_position_size * account_value) AS large
    FROM marked_holdings AS held JOIN valued_accounts USING (account_id) JOIN accounts USING (account_id)
    GROUP BY account_id
)
SELECT account_id, account_value, coalesce(gross, 0) AS gross_exposure, coalesce(worst[-1], 0) AS var_95,
    coalesce(list_avg(worst), 0) AS cvar_95, coalesce(undiversified, 0) AS undiversified_var,
    CASE WHEN account_value IS NOT NULL THEN coalesce(large, 0) END AS over_limit
FROM valued_accounts
LEFT JOIN sizes USING (account_id) LEFT JOIN together USING (account_id) LEFT JOIN apart USING (account_id)
