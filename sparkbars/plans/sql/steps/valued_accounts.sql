-- Accounts with the value of their holdings.
SELECT account_id, cash, count(symbol) AS positions, count(symbol) - count(price) AS unpriced,
    coalesce(sum(market_value), 0) AS market_value, cash + coalesce(sum(market_value), 0) AS account_value
FROM accounts LEFT JOIN marked_holdings USING (account_id)
GROUP BY account_id, cash
