-- with: current_bars, fetched_year
SELECT * EXCLUDE (in_last_half) FROM fetched_year WHERE in_last_half
