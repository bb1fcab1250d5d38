-- Each series with and without costs.
SELECT default_runs.* REPLACE (costs.variant AS variant, costs.fee_rate AS fee_rate, costs.slippage AS slippage)
FROM default_runs, (VALUES ('free', 0e0, 0e0), ('charged', 1e-3, 5e-4)) AS costs (variant, fee_rate, slippage)
