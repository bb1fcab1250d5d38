-- The risk-managed account of every run after every bar.
WITH RECURSIVE walk (variant, id, bar_no, exit_reason, sold, pnl, proceeds, budget, bought, outlay, cash, held, entry)
AS (
    SELECT variant, id, 0::BIGINT, NULL::VARCHAR, 0::BIGINT, 0e0, 0e0, 0e0, 0::BIGINT, 0e0, capital, 0::BIGINT, 0e0
    FROM runs
    WHERE bar_no = 1
    UNION ALL
    SELECT bar.variant, bar.id, bar.bar_no,
        CASE WHEN held = 0 THEN NULL WHEN close < entry * (1 - stop_loss) THEN 'stop'
            WHEN close > entry * (1 + take_profit) THEN 'take' WHEN overbought THEN 'rsi' WHEN bearish THEN 'trend' END
            AS reason,
        CASE WHEN reason IS NULL THEN 0 ELSE held END AS selling,
        CASE WHEN selling > 0 THEN selling * (close - entry) END,
        selling * (close * (1 - slippage)) AS received,
        cash + received - fee_rate * received AS available,
        CASE WHEN held = selling AND enter AND close > 0
            THEN greatest(trunc(available * fraction / (close * (1 + slippage) * (1 + fee_rate))), 0)
            ELSE 0 END::BIGINT AS buying,
        buying * (close * (1 + slippage)) AS paid,
        available - paid - fee_rate * paid, held - selling + buying, CASE WHEN buying > 0 THEN close ELSE entry END
    FROM walk JOIN runs AS bar ON bar.variant = walk.variant AND bar.id = walk.id AND bar.bar_no = walk.bar_no + 1
)
SELECT *, fee_rate * (proceeds + outlay) AS fees, cash + held * close AS equity,
    equity / nullif(lag(equity) OVER bars, 0) - 1 AS ret, equity / max(equity) OVER bars - 1 AS drawdown
FROM runs JOIN walk USING (variant, id, bar_no)
WINDOW bars AS (PARTITION BY variant, id ORDER BY bar_no)
