-- with: current_bars, daily_series as series, rolling
SELECT symbol, bar_date, sma_20 AS bb_middle, bb_upper, bb_lower, bb_width FROM rolling
