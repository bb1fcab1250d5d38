"""The input tables and their declared schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SCHEMAS = {
    "ticks": "tick_id bigint, symbol string, ts timestamp, price double, volume bigint, received_at timestamp",
    "daily_bars": (
        "bar_id bigint, symbol string, bar_date date, open double, high double, low double, close double, "
        "volume bigint, fetched_at timestamp"
    ),
    "bar_files": "file_name string, file_text string",
    "watchlist": "account_id bigint, symbol string",
    "accounts": "account_id bigint, initial_capital double, max_position_size double, cash double",
    "holdings": "account_id bigint, symbol string, quantity bigint, avg_price double",
    "trades": (
        "trade_id bigint, account_id bigint, symbol string, side string, entry_date timestamp, exit_date timestamp, "
        "entry_price double, exit_price double, quantity bigint"
    ),
    "trade_exits": "exit_id bigint, trade_id bigint, exit_date timestamp, exit_price double",
    "trade_log": (
        "log_id bigint, symbol string, trade_date string, action string, shares bigint, price double, pnl string"
    ),
    "equity_marks": "account_id bigint, mark_date date, equity double",
    "custom_signals": "signal_id bigint, account_id bigint, symbol string, bar_date date, signal double",
    "model_scores": "score_id bigint, model_name string, symbol string, bar_date date, p_up double",
}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as empty at planning time."""
    return spark.createDataFrame([], schema).limit(0)


def split_into_batches(
    df: DataFrame, arrival_order: Column, num_batches: int
) -> dict[str, Column]:
    """Split `df` into `num_batches` consecutive batches of similar size and return each one's name and filter condition.

    `arrival_order` is an integer that never decreases as rows arrive; rows with the same value share a batch. A batch
    name includes its bounds and the total row count, so for an append-only table it always identifies the same rows.
    Fewer batches are returned only if there are fewer distinct arrival values than `num_batches`.
    """
    quantiles = F.percentile_approx(
        arrival_order, [i / num_batches for i in range(num_batches)], 1000
    )
    row_count, min_arrival, max_arrival, split_points = df.agg(
        F.count("*"), F.min(arrival_order), F.max(arrival_order), quantiles
    ).first()
    ends = sorted({*split_points[1:], max_arrival}) if row_count else [0]
    if row_count and len(ends) < num_batches:
        # Skewed arrival values produced duplicate quantiles. Pick the missing bounds from the remaining values.
        candidates_df = (
            df.select(arrival_order.alias("arrival"))
            .where(~F.col("arrival").isin(ends))
            .distinct()
        )
        ends = sorted(
            [
                *ends,
                *(
                    end
                    for (end,) in candidates_df.orderBy(F.xxhash64("arrival")).take(
                        num_batches - len(ends)
                    )
                ),
            ]
        )
    starts = [min_arrival or 0, *(end + 1 for end in ends[:-1])]
    return {
        f"{start} to {end} of {row_count} rows": arrival_order.between(start, end)
        for start, end in zip(starts, ends)
    }
