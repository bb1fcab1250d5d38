-- The indicators that a window over the series can state.
WITH changes AS (
    SELECT *, lag(close) OVER bars AS prev_close, close - prev_close AS delta,
        greatest(delta, 0) AS gain, greatest(-delta, 0) AS loss,
        close / nullif(prev_close, 0) - 1 AS return_1d, close / nullif(lag(close, 5) OVER bars, 0) - 1 AS return_5d,
        (high + low + close) / 3 AS typical_price,
        greatest(high - low, abs(high - prev_close), abs(low - prev_close)) AS true_range
    FROM series
    WINDOW bars AS (PARTITION BY id ORDER BY bar_no)
)
SELECT *, avg(gain) OVER last_14 AS plain_gain, avg(loss) OVER last_14 AS plain_loss,
    CASE WHEN bar_no < 14 THEN NULL WHEN plain_loss > 0 THEN 100 - 100 / (1 + plain_gain / plain_loss)
        WHEN plain_gain > 0 THEN 100 END AS plain_rsi,
    CASE WHEN bar_no >= 10 THEN avg(close) OVER (bars ROWS 9 PRECEDING) END AS sma_10,
    CASE WHEN bar_no >= 20 THEN avg(close) OVER last_20 END AS sma_20,
    CASE WHEN bar_no >= 30 THEN avg(close) OVER (bars ROWS 29 PRECEDING) END AS sma_30,
    CASE WHEN bar_no >= 50 THEN avg(close) OVER (bars ROWS 49 PRECEDING) END AS sma_50,
    list_stddev_pop(list(close) OVER last_20) AS deviation,
    sma_20 + 2 * deviation AS bb_upper, sma_20 - 2 * deviation AS bb_lower,
    (bb_upper - bb_lower) / nullif(close, 0) AS bb_width,
    CASE WHEN count(typical_price) OVER last_20 = 20
        THEN sum(typical_price * volume) OVER last_20 / nullif(sum(volume) OVER last_20, 0) END AS vwap,
    (sum(CASE WHEN delta < 0 THEN -volume ELSE volume END) OVER bars)::BIGINT AS obv,
    CASE WHEN bar_no >= 20 THEN volume / nullif(avg(volume) OVER last_20, 0) END AS vol_ratio,
    CASE WHEN count(return_1d) OVER last_20 = 20 THEN stddev_samp(return_1d) OVER last_20 * sqrt(252) END
        AS volatility_20d,
    avg(true_range) OVER bars AS mean_range
FROM changes
WINDOW bars AS (PARTITION BY id ORDER BY bar_no),
    last_14 AS (PARTITION BY id ORDER BY bar_no ROWS 13 PRECEDING),
    last_20 AS (PARTITION BY id ORDER BY bar_no ROWS 19 PRECEDING)
