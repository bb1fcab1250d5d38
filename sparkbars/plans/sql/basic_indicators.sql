-- with: current_bars, daily_series as series, rolling
SELECT symbol, bar_date, close, plain_rsi AS rsi, sma_20, sma_50 FROM rolling
