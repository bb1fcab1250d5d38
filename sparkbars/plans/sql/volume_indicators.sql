-- with: current_bars, daily_series as series, rolling
SELECT symbol, bar_date, obv, vol_ratio FROM rolling
