-- with: logged_profits as profits, log_summaries
SELECT * EXCLUDE (scope, symbol) FROM log_summaries WHERE scope = 'all'
