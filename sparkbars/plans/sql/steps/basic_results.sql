-- The all-in account's totals per series.
SELECT id, count(*) AS bars, count(*) FILTER (enter) AS signals,
    count(*) FILTER (bought > 0) AS buys, count(pnl) AS sells, arg_max(cash, bar_no) - 100000 AS net_profit,
    coalesce(sum(pnl), 0) AS realized_pnl, arg_max(held * close, bar_no) AS open_value
FROM basic_walk
GROUP BY id
