-- with: current_bars
SELECT * FROM current_bars
