-- with: usable_ticks, current_bars, daily_series as series, quotes
WITH timed AS (
    SELECT *, if(side = 'long', quantity, -quantity) AS shares, epoch_us(entry_date) AS entered,
        if(exit_date IS NULL, NULL, greatest(entered, epoch_us(exit_date))) AS exited
    FROM trades
), settled AS (
    SELECT timed.*, coalesce(exit_price, price, entry_price) AS settled_price
    FROM timed ASOF LEFT JOIN quotes ON timed.symbol = quotes.symbol AND exited >= quoted
), moments AS (
    SELECT account_id, initial_capital, moment
    FROM accounts, (SELECT DISTINCT epoch_us(last_day(bar_date) + 1) AS moment FROM series)
), made AS (
    SELECT *, coalesce(exited <= moment, false) AS is_closed
    FROM moments JOIN settled USING (account_id)
    WHERE entered <= moment
), sums AS (
    SELECT account_id, moment, sum(shares * (if(is_closed, settled_price, 0) - entry_price)) AS paid,
        sum(shares * (settled_price - entry_price)) FILTER (is_closed) AS realized,
        count(*) FILTER (NOT is_closed) AS held, count(price) FILTER (NOT is_closed) AS priced,
        sum(shares * price) FILTER (NOT is_closed) AS worth,
        sum(shares * (price - entry_price)) FILTER (NOT is_closed) AS unrealized
    FROM made ASOF LEFT JOIN quotes ON made.symbol = quotes.symbol AND moment >= quoted
    GROUP BY ALL
), balances AS (
    SELECT account_id, make_timestamp(moment) AS valued_at, initial_capital,
        initial_capital + coalesce(paid, 0) AS cash, coalesce(realized, 0) AS realized_pnl,
        coalesce(held, 0) AS open_trades, coalesce(held - priced, 0) AS unpriced, coalesce(worth, 0) AS market_value,
        coalesce(unrealized, 0) AS unrealized_pnl, initial_capital + realized_pnl + unrealized_pnl AS account_value
    FROM moments LEFT JOIN sums USING (account_id, moment)
), compared AS (
    SELECT *, coalesce(lag(account_value) OVER months, initial_capital) AS opening,
        greatest(max(account_value) OVER months, initial_capital) AS peak
    FROM balances
    WINDOW months AS (PARTITION BY account_id ORDER BY valued_at)
)
SELECT * EXCLUDE (opening, peak), account_value - opening AS period_pnl,
    if(opening > 0, account_value / opening - 1, NULL) AS period_return,
    if(peak > 0, account_value / peak - 1, NULL) AS drawdown
FROM compared
