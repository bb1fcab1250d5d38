-- with: trade_profits
SELECT account_id, count(*) AS all_trades, count(pnl) AS completed, count(*) FILTER (pnl > 0) AS wins,
    count(*) FILTER (pnl < 0) AS losses, coalesce(sum(pnl), 0) AS total_pnl,
    coalesce(wins / nullif(completed, 0), 0) AS win_rate, coalesce(wins / nullif(wins + losses, 0), 0) AS win_ratio,
    coalesce(sum(pnl) FILTER (pnl > 0), 0) / -sum(pnl) FILTER (pnl < 0) AS profit_factor
FROM trade_profits
GROUP BY account_id
