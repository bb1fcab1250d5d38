-- with: current_bars, daily_series as series, rolling
SELECT symbol, bar_date, volatility_20d FROM rolling
