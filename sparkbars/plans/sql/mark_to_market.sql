-- with: current_bars, daily_series as series, marked_holdings
SELECT * FROM marked_holdings
