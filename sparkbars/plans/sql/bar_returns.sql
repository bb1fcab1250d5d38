-- with: current_bars, daily_series as series, rolling
SELECT symbol, bar_date, bar_no, delta, gain, loss, return_1d, return_5d FROM rolling
