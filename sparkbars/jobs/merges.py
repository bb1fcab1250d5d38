"""Versioned tables that are updated incrementally by merging batches.

Trades are partitioned by month. Bars and features are also hash-bucketed by symbol, so a late-arriving bar rewrites
only its own bucket. Use more `buckets` for more symbols, and always open a store with the same bucket count.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbars.functions.clock import to_utc_date
from sparkbars.operators.bars import (
    as_bar_versions,
    merge_bar_versions,
    number_bars,
    filter_tradable_bars,
)
from sparkbars.operators.feature_refresh import (
    TAIL_COLUMNS,
    filter_before_restart,
    find_restarts_beyond_tail,
    filter_from_restart,
    get_tail_rows,
    get_restart_dates,
    compute_resumable_features,
    resume_features,
)
from sparkbars.operators.joins import lookup_side
from sparkbars.operators.series import DAILY, Series, get_task_count
from sparkbars.operators.trades import (
    with_merge_columns,
    find_rejected_exits,
    build_exit_updates,
)
from sparkbars.sources.scratch import checkpoint_reliably
from sparkbars.sources.stored_table import (
    NUM_BUCKETS,
    IdempotencyKey,
    StoredTable,
    hash_bucket,
)
from sparkbars.sources.tables import split_into_batches

_FEATURE_WRITE_OPTIONS = {"compression": "zstd"}


class BarStore:
    """Manages the `bars` table, which holds the latest version of each daily bar, including bars without a close."""

    def __init__(
        self, spark: SparkSession, base_dir: str, buckets: int = NUM_BUCKETS
    ) -> None:
        self._table = StoredTable(
            spark, f"{base_dir}/bars", _bucket_month_partition(buckets)
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def read_partitions(self, partition_filter: Callable[[str], bool]) -> DataFrame:
        return self._table.read_partitions(partition_filter)

    def apply(self, batch_df: DataFrame, batch_id: str | None = None) -> None:
        """Merge raw bars. Batches may be replayed or out of order; a committed `batch_id` is skipped without a read."""
        self._table.merge(
            as_bar_versions(batch_df),
            merge_bar_versions,
            IdempotencyKey(batch_id) if batch_id else None,
        )

    def apply_in_loads(self, raw_bars: DataFrame, num_batches: int = 3) -> None:
        """Merge a backlog in batches split by fetch time. An interrupted run resumes with the remaining batches."""
        for batch_id, batch_filter in split_into_batches(
            raw_bars, F.unix_micros("fetched_at"), num_batches
        ).items():
            self.apply(raw_bars.where(batch_filter), batch_id)


class FeatureStore:
    """Keeps the `features` table in sync with the co-located `BarStore`. `tails` holds each symbol's latest rows."""

    def __init__(
        self, spark: SparkSession, base_dir: str, buckets: int = NUM_BUCKETS
    ) -> None:
        self._bucket = hash_bucket("symbol", buckets)
        partition = _bucket_month_partition(buckets)
        self._bars = BarStore(spark, base_dir, buckets)
        self._table = StoredTable(
            spark,
            f"{base_dir}/features",
            partition,
            _FEATURE_WRITE_OPTIONS,
            is_grouped=True,
        )
        self._tails = StoredTable(
            spark,
            f"{base_dir}/tails",
            self._bucket,
            _FEATURE_WRITE_OPTIONS,
            is_grouped=True,
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def read_from(self, restarts: DataFrame) -> DataFrame:
        """Read the rows on or after each symbol's restart date, pruning partitions for earlier months."""
        return filter_from_restart(
            self._table.read_partitions(self._reached_by(restarts)), restarts
        )

    def apply(self, batch_df: DataFrame) -> None:
        """Merge raw bars and recompute each affected symbol's features from its earliest date in the batch.

        Corrections and late-arriving bars propagate to all later bars, and a bar whose close becomes null is removed.
        Months before the batch are read only for buckets with a symbol whose tail does not reach back far enough.
        Reapplying the same batch completes an interrupted refresh.
        """
        self._bars.apply(batch_df)
        if not self._tails.exists():
            self._tails.replace(
                get_tail_rows(self._table.replace(self._all_features()))
            )
            return

        restarts = get_restart_dates(batch_df)
        is_affected = self._reached_by(restarts)
        prior_rows = self._rows_before(restarts)
        recomputed = checkpoint_reliably(
            resume_features(
                prior_rows, self._bars.read_partitions(is_affected), restarts
            )
        )

        def merge_features(existing: DataFrame, _: DataFrame) -> DataFrame:
            return filter_before_restart(existing, restarts).unionByName(
                self._table.grouped(recomputed)
            )

        def merge_tails(existing: DataFrame, _: DataFrame) -> DataFrame:
            new_tails = get_tail_rows(
                prior_rows.unionByName(
                    self._tails.grouped(recomputed.select(*TAIL_COLUMNS))
                )
            )
            return (
                existing.join(restarts, "symbol", "left_anti")
                .select(*TAIL_COLUMNS)
                .unionByName(new_tails)
            )

        stale_rows = filter_from_restart(
            self._table.read_partitions(is_affected), restarts
        )
        self._table.merge(recomputed.unionByName(stale_rows), merge_features)
        self._tails.merge(restarts, merge_tails)

    def _all_features(self) -> DataFrame:
        """Compute features for all bars. Repartitioning the narrow input by bucket avoids shuffling the wide output."""
        bars = self._bars.read()
        series = Series(("_bucket", *DAILY.keys), DAILY.order)
        num_partitions = max(
            get_task_count(bars), bars.sparkSession.sparkContext.defaultParallelism
        )
        bucketed = (
            filter_tradable_bars(bars)
            .withColumn("_bucket", self._bucket)
            .repartitionByRange(num_partitions, *series.keys)
        )
        return compute_resumable_features(number_bars(bucketed, series), series)

    def _rows_before(self, restarts: DataFrame) -> DataFrame:
        """Return each symbol's latest rows before its restart date, using `tails` where it has enough rows."""

        def select_prior_rows(df: DataFrame) -> DataFrame:
            return (
                df.join(restarts, "symbol")
                .where("bar_date < restart_date")
                .select(*TAIL_COLUMNS)
            )

        tails = self._tails.read_beside(restarts)
        beyond_tail = lookup_side(find_restarts_beyond_tail(tails, restarts))
        buckets = self._first_months(beyond_tail)
        history = self._table.read_partitions(
            lambda partition: partition.partition("-")[0] in buckets
        )
        history_rows = checkpoint_reliably(
            get_tail_rows(
                select_prior_rows(history.join(beyond_tail, "symbol", "left_semi"))
            )
        )
        return select_prior_rows(
            tails.join(beyond_tail, "symbol", "left_anti")
        ).unionByName(history_rows)

    def _first_months(self, restarts: DataFrame) -> dict[str, str]:
        """Map each affected bucket to the month of its earliest restart date."""
        first_month = _month_partition(F.min("restart_date")).cast("string")
        return dict(
            restarts.groupBy(self._bucket.cast("string")).agg(first_month).collect()
        )

    def _reached_by(self, restarts: DataFrame) -> Callable[[str], bool]:
        first_months = self._first_months(restarts)

        def is_affected(partition_key: str) -> bool:
            bucket, _, month = partition_key.partition("-")
            return bucket in first_months and month >= first_months[bucket]

        return is_affected


class TradeStore:
    """Manages the `trades` table, plus `rejected_exits` for exit reports that could not be applied."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self._table = StoredTable(
            spark, f"{base_dir}/trades", _month_partition(to_utc_date("entry_date"))
        )
        self._rejected = StoredTable(spark, f"{base_dir}/rejected_exits")

    @classmethod
    def starting_from(cls, trades: DataFrame, base_dir: str) -> TradeStore:
        """Open the store in `base_dir`, initializing it from `trades` only if it does not exist yet."""
        store = cls(trades.sparkSession, base_dir)
        if not store._table.exists():
            store._table.replace(with_merge_columns(trades))
        return store

    def read(self) -> DataFrame:
        return self._table.read()

    def apply(self, exits: DataFrame) -> None:
        """Close or correct each trade using its latest complete exit report. Idempotent and order-independent."""
        existing = self._table.read()
        self._rejected.upsert(find_rejected_exits(existing, exits), ["exit_id"])
        self._table.upsert(
            checkpoint_reliably(build_exit_updates(existing, exits)), ["trade_id"]
        )


def _month_partition(day: Column) -> Column:
    return F.trunc(day, "month")


def _bucket_month_partition(buckets: int) -> Column:
    return F.concat_ws(
        "-", hash_bucket("symbol", buckets), _month_partition(F.col("bar_date"))
    )
