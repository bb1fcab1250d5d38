-- with: logged_profits
WITH spelled AS (
    SELECT *, regexp_replace(trim(trade_date, ' '), '^(\d\d)/(\d\d)/(\d{4})$', '\3-\2-\1') AS date_text,
        translate(trim(action, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS action_text
    FROM trade_log
), cells AS (
    SELECT log_id, spelled.symbol, shares, price, profit,
        if(regexp_full_match(date_text, '\d{4}-\d\d-\d\d') AND date_text >= '0001', TRY_CAST(date_text AS DATE), NULL)
            AS day,
        if(action_text IN ('BUY', 'SELL'), action_text, NULL) AS side,
        day IS NULL OR side IS NULL OR shares IS NULL OR price IS NULL AS is_rejected,
        profit IS NOT NULL AND trim(coalesce(pnl, ''), ' ') <> '' AS states_profit
    FROM spelled JOIN logged_profits USING (log_id)
), judged AS (
    SELECT *, first(log_id) OVER (PARTITION BY symbol, day, side, shares, price ORDER BY states_profit DESC, log_id)
        AS first_id
    FROM cells
)
SELECT log_id, CASE WHEN is_rejected THEN 'rejected' WHEN log_id = first_id THEN 'kept' ELSE 'repeat' END AS status,
    if(is_rejected, NULL, first_id) AS kept_id, day AS trade_date, side AS action, profit AS pnl
FROM judged
