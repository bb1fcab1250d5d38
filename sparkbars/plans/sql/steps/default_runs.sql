-- Each series once, under the default rules. Other runs replace some of these columns and name their variant.
SELECT 0 AS variant, id, bar_no, bar_date, close, signal = 1 AS enter, overbought, bearish,
    1e6 AS capital, 2e-1 AS fraction, 5e-2 AS stop_loss, 1e-1 AS take_profit, 0e0 AS fee_rate, 0e0 AS slippage
FROM factor_flags
