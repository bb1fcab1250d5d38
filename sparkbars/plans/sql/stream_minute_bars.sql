-- with: timely_ticks as usable_ticks, minute_series
SELECT * EXCLUDE (id, bar_no) FROM minute_series
