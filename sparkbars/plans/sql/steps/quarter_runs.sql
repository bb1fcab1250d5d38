-- Each quarter of each series on its own, once per oversold level.
SELECT default_runs.* REPLACE (
    struct_pack(quarter_start := date_trunc('quarter', bar_date)::DATE, level) AS variant,
    row_number() OVER (PARTITION BY id, level, date_trunc('quarter', bar_date) ORDER BY bar_date) AS bar_no,
    coalesce((level - rsi > 1e-9 * level OR below_band) AND bullish AND above_vwap, false) AS enter
)
FROM default_runs JOIN factor_flags USING (id, bar_date), (VALUES (30), (45), (55)) AS levels (level)
