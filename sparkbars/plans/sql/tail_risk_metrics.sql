-- with: curves, return_figures
WITH tails AS (
    SELECT account_id, list(ret ORDER BY ret)[:(count(*) + 19) // 20] AS worst,
        sqrt(252 * avg(pow(least(ret, 0), 2))) AS downside
    FROM curves
    WHERE ret IS NOT NULL
    GROUP BY account_id
)
SELECT account_id, periods, worst[-1] AS var_95, list_avg(worst) AS cvar_95,
    annualized_return / nullif(downside, 0) AS sortino_ratio,
    annualized_return / nullif(abs(max_drawdown), 0) AS calmar_ratio
FROM return_figures JOIN tails USING (account_id)
