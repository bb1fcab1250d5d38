-- with: current_bars, daily_series as series, rolling, trend_strength
SELECT * EXCLUDE (id, bar_no) FROM trend_strength
