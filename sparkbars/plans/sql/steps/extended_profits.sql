-- The logged profits and those of the basic strategy's trades on the .csv files.
SELECT symbol, profit FROM logged_profits
UNION ALL
SELECT symbol, coalesce(pnl, 0) FROM basic_walk WHERE bought + sold > 0 AND suffix(id, '.csv')
