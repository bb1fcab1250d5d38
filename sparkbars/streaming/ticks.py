"""Interval bars and account values computed from a live tick feed."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkbars.functions.clock import DAY, HOUR, MINUTE, interval_index, micros
from sparkbars.operators.joins import lookup_side
from sparkbars.operators.positions import priced_account_values
from sparkbars.operators.series import get_latest_rows
from sparkbars.operators.ticks import (
    combine_bars,
    finalize_bars,
    filter_priced_ticks,
    ticks_to_partial_bars,
    tick_sort_struct,
)
from sparkbars.sources.scratch import checkpoint_reliably
from sparkbars.sources.stored_table import (
    NUM_BUCKETS,
    IdempotencyKey,
    StoredTable,
    hash_bucket,
)
from sparkbars.streaming.sinks import LiveTable, for_each_batch

ALLOWED_DELAY = timedelta(minutes=10)

_VALUE_FIELDS = (
    "account_id bigint, priced_positions bigint, market_value double, unrealized_pnl double, last_tick_ts timestamp, "
    "batch bigint"
)


def live_interval_bars(
    feed: DataFrame,
    folder: str,
    length: timedelta = MINUTE,
    allowed_delay: timedelta = ALLOWED_DELAY,
) -> LiveTable:
    """Maintain `<folder>/bars`, routing ticks that arrive more than `allowed_delay` late to `late_ticks`.

    Lateness is evaluated per tick without a watermark, so no ticks are lost however late a file lands. A duplicate has
    the same `received_at` as its original, so deduplication checks `seen_ticks` only for the minutes in which the
    batch was received. Each batch appends partial bars, which are merged on read.
    """
    spark = feed.sparkSession
    bars = StoredTable(spark, f"{folder}/bars", interval_index("bar_start", HOUR))
    seen_ticks = StoredTable(
        spark, f"{folder}/seen_ticks", F.floor(F.col("minute") / (HOUR // MINUTE))
    )
    late_ticks = StoredTable(
        spark, f"{folder}/late_ticks", interval_index("received_at", DAY)
    )
    is_late = F.unix_micros("received_at") - F.unix_micros("ts") > micros(allowed_delay)
    dedup_columns = ("tick_id", interval_index("received_at", MINUTE).alias("minute"))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        idempotency_key = IdempotencyKey("tick_feed", batch_id)
        batch_keys = batch_df.select(*dedup_columns)
        minutes = batch_keys.agg(F.collect_set("minute")).first()[0]
        seen_keys = seen_ticks.read_beside(batch_keys).where(
            F.col("minute").isin(minutes)
        )
        new_ticks = checkpoint_reliably(
            batch_df.distinct().join(seen_keys, "tick_id", "left_anti")
        )
        late_ticks.accumulate(new_ticks.where(is_late), _identity, idempotency_key)
        partial_bars = combine_bars(
            ticks_to_partial_bars(
                filter_priced_ticks(new_ticks.where(~is_late)), length
            )
        )
        bars.accumulate(partial_bars, combine_bars, idempotency_key)
        # Write this last, so that a batch replayed after a restart treats the same ticks as new.
        seen_ticks.accumulate(
            new_ticks.select(*dedup_columns), _identity, idempotency_key
        )

    bar_schema = ticks_to_partial_bars(feed, length).schema
    return LiveTable(
        for_each_batch(feed, folder, write_batch),
        lambda: finalize_bars(combine_bars(bars.read(bar_schema))),
    )


def live_account_values(
    feed: DataFrame, holdings: DataFrame, folder: str, buckets: int = NUM_BUCKETS
) -> LiveTable:
    """Keep `<folder>/account_values` at the latest prices, for the `holdings` as they are at the first start.

    The state is one print per symbol, the last by trade time, which a late or repeated print cannot displace. A batch
    values the holders of its symbols anew from the current prices alone, so a wild print leaves no trace after the next
    one. It appends just those accounts, under its number, and reading takes each account's latest row.
    """
    spark = feed.sparkSession
    symbol_bucket = hash_bucket("symbol", buckets)
    holders, prices = (
        StoredTable(spark, f"{folder}/{name}", symbol_bucket)
        for name in ("holders", "prices")
    )
    stored_holdings = StoredTable(
        spark, f"{folder}/holdings", hash_bucket("account_id", buckets)
    )
    account_values = StoredTable(spark, f"{folder}/account_values")
    if not holders.exists():
        holders.replace(
            stored_holdings.replace(holdings).select("symbol", "account_id")
        )

    def get_latest_values(rows: DataFrame) -> DataFrame:
        return get_latest_rows(rows, ["account_id"], ["batch"])

    def write_batch(new_prices: DataFrame, batch_id: int) -> None:
        prices.upsert(new_prices, ["symbol"])
        affected_holders = holders.read_beside(new_prices).join(
            lookup_side(new_prices.select("symbol")), "symbol", "left_semi"
        )
        accounts = checkpoint_reliably(affected_holders.select("account_id").distinct())
        affected_holdings = stored_holdings.read_beside(accounts).join(
            accounts, "account_id", "left_semi"
        )
        revalued = priced_account_values(affected_holdings, prices.read()).withColumn(
            "batch", F.lit(batch_id).cast("long")
        )
        account_values.accumulate(
            revalued, get_latest_values, IdempotencyKey("tick_feed", batch_id)
        )

    latest_ticks = (
        filter_priced_ticks(feed)
        .groupBy("symbol")
        .agg(F.max(tick_sort_struct()).alias("tick"))
        .select("symbol", "tick.*")
    )
    writer = for_each_batch(latest_ticks, folder, write_batch, "update")
    return LiveTable(
        writer,
        lambda: get_latest_values(account_values.read(_VALUE_FIELDS)).drop("batch"),
    )


def _identity(rows: DataFrame) -> DataFrame:
    return rows
