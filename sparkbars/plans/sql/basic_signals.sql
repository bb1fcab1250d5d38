-- with: current_bars, daily_series as series, rolling, basic_flags
SELECT symbol, bar_date, close, enter::DOUBLE AS signal, exit_flag FROM basic_flags
