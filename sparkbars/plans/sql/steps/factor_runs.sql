-- Each series once per set of factors. Bits 1, 2 and 4 stand for mean reversion, trend and volume.
SELECT default_runs.* REPLACE (
    bits AS variant,
    (bits & 1 = 0 OR oversold OR below_band) AND (bits & 2 = 0 OR bullish) AND (bits & 4 = 0 OR above_vwap) AS enter
)
FROM default_runs JOIN factor_flags USING (id, bar_no), range(8) AS subsets (bits)
