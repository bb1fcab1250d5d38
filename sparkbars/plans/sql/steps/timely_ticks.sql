-- Distinct prints with a price and a volume that arrived within ten minutes.
SELECT DISTINCT * FROM ticks
WHERE price > 0 AND volume IS NOT NULL AND epoch_us(received_at) - epoch_us(ts) <= 600000000
