-- with: file_lines, typed_lines, rejected, strict_series as series, rolling, basic_flags, basic_walk
-- with: logged_profits, extended_profits as profits, log_summaries
SELECT log_rows - (SELECT count(*) FROM trade_log) AS appended_rows, log_rows, total_pnl, wins, losses, win_ratio
FROM log_summaries
WHERE scope = 'all'
