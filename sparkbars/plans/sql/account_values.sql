-- with: current_bars, daily_series as series, marked_holdings, valued_accounts
SELECT * FROM valued_accounts
