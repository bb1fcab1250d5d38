-- Recorded trades with their direction and profit.
SELECT *, CASE WHEN side = 'long' THEN 1 ELSE -1 END AS direction,
    CASE WHEN exit_date IS NOT NULL THEN direction * (exit_price - entry_price) * quantity END AS pnl,
    make_timestamp(epoch_us(entry_date))::DATE AS entry_day, make_timestamp(epoch_us(exit_date))::DATE AS exit_day
FROM trades
