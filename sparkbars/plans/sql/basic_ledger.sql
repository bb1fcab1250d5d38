-- with: current_bars, daily_series as series, rolling, basic_flags, basic_walk, basic_trades
SELECT * FROM basic_trades
