-- with: current_bars, daily_series as series, rolling
SELECT symbol, bar_date, typical_price, vwap FROM rolling
