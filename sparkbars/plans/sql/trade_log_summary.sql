-- with: logged_profits as profits, log_summaries
SELECT * FROM log_summaries
