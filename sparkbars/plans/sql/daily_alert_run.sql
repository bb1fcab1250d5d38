-- with: current_bars, fetched_year, half_year_series as series, rolling, basic_flags, basic_walk, basic_results
SELECT 'buy' AS kind, symbol, close AS amount, buys + sells AS trades,
    printf('📈 BUY signal for %s at ₹%.2f', symbol, close) AS message
FROM basic_flags JOIN basic_results USING (id)
WHERE enter AND bar_no = bars
UNION ALL
SELECT 'summary', '', coalesce(sum(realized_pnl), 0) AS amount, coalesce(sum(buys + sells), 0)::BIGINT,
    printf('📊 Strategy run complete. Net P&L: ₹%.2f', amount)
FROM basic_results
