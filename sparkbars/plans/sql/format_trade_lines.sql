-- with: current_bars, daily_series as series, rolling, basic_flags, basic_walk, basic_trades
SELECT symbol, seq, bar_date::VARCHAR AS trade_date, action, shares, printf('%.2f', price)::DOUBLE AS price,
    coalesce(pnl::VARCHAR, '') AS pnl,
    CASE action WHEN 'BUY' THEN printf('%s BUY  %d @ ₹%.2f', trade_date, shares, price)
        ELSE printf('%s SELL %d @ ₹%.2f → P&L: ₹%.2f', trade_date, shares, price, pnl) END AS line
FROM basic_trades
