-- with: current_bars, daily_series as series, rolling, smoothed, factor_flags
-- with: default_runs, quarter_runs as runs, risk_walk, risk_results
WITH profits AS (
    SELECT unnest(variant), sum(final_value - 1e6) AS profit FROM risk_results GROUP BY variant
), best AS (
    FROM profits QUALIFY row_number() OVER (PARTITION BY quarter_start ORDER BY round(profit, 2) DESC, level) = 1
), chosen AS (
    SELECT lead(quarter_start) OVER (ORDER BY quarter_start) AS quarter_start, level, profit FROM best
)
SELECT quarter_start, level AS rsi_oversold, chosen.profit AS train_profit, profits.profit AS test_profit,
    default_profit
FROM chosen
JOIN profits USING (quarter_start, level)
JOIN (SELECT quarter_start, profit AS default_profit FROM profits WHERE level = 30) USING (quarter_start)
