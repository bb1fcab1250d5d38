-- with: usable_ticks, five_minute_bars
SELECT * FROM five_minute_bars
