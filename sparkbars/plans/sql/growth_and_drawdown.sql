-- with: curves
SELECT * FROM curves
