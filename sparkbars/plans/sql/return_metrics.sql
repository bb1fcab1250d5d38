-- with: curves, return_figures
SELECT * FROM return_figures
