-- Distinct prints with a price and a volume.
SELECT DISTINCT * FROM ticks WHERE price > 0 AND volume IS NOT NULL
