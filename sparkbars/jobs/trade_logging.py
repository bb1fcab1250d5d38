"""The persisted trade log and its two summary tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbars.jobs.ingest import read_lines
from sparkbars.operators.backtests import basic_backtest
from sparkbars.operators.cleaning import strict_bars
from sparkbars.operators.series import PER_FILE
from sparkbars.operators.trade_log import (
    LOG_FIELDS,
    TRADE_KEY,
    as_log_rows,
    filter_unlogged_rows,
    overall_summary,
    with_profit,
    with_repairs,
)
from sparkbars.sources.scratch import checkpoint_reliably, write_scratch_table
from sparkbars.sources.stored_table import IdempotencyKey, StoredTable, overwrite_table
from sparkbars.sources.tables import SCHEMAS

# Maximum number of incoming trades to look up by key. Beyond this, nearly every row group would contain a match.
MAX_PROBED_TRADES = 1000

_TRADE_KEY_COLUMN = "trade_key"

# Parquet stores a Bloom filter per row group, sized adaptively to its key count, and skips row groups that contain
# none of the probed keys. The false-positive rate is low enough for `MAX_PROBED_TRADES` probes.
_LOG_WRITE_OPTIONS = {
    f"parquet.bloom.filter.enabled#{_TRADE_KEY_COLUMN}": "true",
    f"parquet.bloom.filter.fpp#{_TRADE_KEY_COLUMN}": "0.00001",
    "parquet.bloom.filter.adaptive.enabled": "true",
    f"parquet.bloom.filter.candidates.number#{_TRADE_KEY_COLUMN}": "10",
    "parquet.block.row.count.limit": "200000",
}

_PROFIT_SCHEMA = (
    "log_rows bigint, unreadable bigint, total_pnl double, wins bigint, losses bigint"
)
_WIN_RATIO_SCHEMA = "log_rows bigint, win_ratio double"


class LogSummaries:
    """The single-row tables `profit_summary` and `win_ratio` in a folder. Each records how many log rows it covers."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._profit = StoredTable(spark, f"{folder}/profit_summary")
        self._win_ratio = StoredTable(spark, f"{folder}/win_ratio")

    def replace(self, summary: DataFrame) -> None:
        """Overwrite both tables with a computed `overall_summary`. No-op if it has no rows, as for an empty log."""
        if not summary.isEmpty():
            self._profit.replace(summary.drop("win_ratio"))
            self._win_ratio.replace(summary.select("log_rows", "win_ratio"))

    def read(self) -> DataFrame:
        return self._profit.read(_PROFIT_SCHEMA).join(
            self._win_ratio.read(_WIN_RATIO_SCHEMA), "log_rows", "left"
        )


class TradeLog:
    """The append-only table `trade_log` and its `summaries`, stored in the same folder.

    The log is partitioned by trade month and the last assigned id is stored separately, so appends avoid a full scan.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = StoredTable(
            spark, f"{folder}/trade_log", _month_partition(), _LOG_WRITE_OPTIONS
        )
        self._last_id = StoredTable(spark, f"{folder}/last_log_id")
        self.summaries = LogSummaries(spark, folder)
        if self._table.exists() and not self._last_id.exists():
            # One-time migration: add partitions and trade keys to a log stored as a plain table.
            self._take_ids(self._table.replace(_with_trade_key(self.read())))

    @classmethod
    def starting_from(cls, history: DataFrame, folder: str) -> TradeLog:
        """Open the log in `folder`, seeding it with `history` only if it does not exist yet."""
        log = cls(history.sparkSession, folder)
        if not log._table.exists():
            log._add(history, None)
        return log

    def read(self) -> DataFrame:
        return self._table.read(SCHEMAS["trade_log"]).drop(_TRADE_KEY_COLUMN)

    def possible_matches(self, log_rows: DataFrame) -> DataFrame:
        """Return a superset of the logged rows that match `log_rows` on symbol, date and action.

        Only the month partitions of `log_rows` are read. Within them, row groups are pruned by Bloom filter for small
        inputs and by date range for large ones, so looking up one day's trades does not scan earlier days.
        """
        incoming = _with_trade_key(log_rows)
        existing = self._table.read_beside(incoming)
        keys = [
            key
            for (key,) in incoming.select(_TRADE_KEY_COLUMN)
            .distinct()
            .take(MAX_PROBED_TRADES + 1)
        ]
        if len(keys) <= MAX_PROBED_TRADES:
            return existing.where(F.col(_TRADE_KEY_COLUMN).isin(keys))
        return existing.where(
            F.col("trade_date").between(
                *incoming.agg(F.min("trade_date"), F.max("trade_date")).first()
            )
        )

    def append(self, ledger: DataFrame, run_id: str | None = None) -> None:
        """Append every trade in `ledger` without deduplicating. Passing a `run_id` makes the append idempotent."""
        self._store(as_log_rows(ledger), IdempotencyKey(run_id) if run_id else None)

    def append_new(self, ledger: DataFrame) -> DataFrame:
        """Append only the trades whose (symbol, date, action) is not in the log yet, and return them as log rows."""
        incoming = checkpoint_reliably(as_log_rows(ledger))
        new_rows = checkpoint_reliably(
            filter_unlogged_rows(incoming, self.possible_matches(incoming))
        )
        self._store(new_rows, None)
        return new_rows

    def refresh_summaries(self) -> DataFrame:
        """Recompute the summaries from the full log and return the summary row, or no rows if the log is empty."""
        summary = checkpoint_reliably(overall_summary(self.read()))
        self.summaries.replace(summary)
        return summary

    def _store(
        self, log_rows: DataFrame, idempotency_key: IdempotencyKey | None
    ) -> None:
        """Assign ids and append the rows.

        New ids exceed all existing ones and increase in trade order within each symbol. Gaps are allowed so that tasks
        can assign ids independently.
        """
        next_id = (
            self._last_id.read("log_id bigint").agg(F.max("log_id")).first()[0] or 0
        ) + 1
        sorted_rows = log_rows.repartition("symbol").sortWithinPartitions(
            "symbol", "seq", *LOG_FIELDS
        )
        log_id = F.monotonically_increasing_id() + next_id
        self._add(
            checkpoint_reliably(
                sorted_rows.select(log_id.alias("log_id"), *LOG_FIELDS)
            ),
            idempotency_key,
        )

    def _add(
        self, rows_with_ids: DataFrame, idempotency_key: IdempotencyKey | None
    ) -> None:
        """Reserve the ids, then append the rows, so a failure in between leaves a gap rather than duplicate ids."""
        if not rows_with_ids.isEmpty():
            self._take_ids(rows_with_ids)
            self._table.append(_with_trade_key(rows_with_ids), idempotency_key)

    def _take_ids(self, rows_with_ids: DataFrame) -> None:
        self._last_id.replace(rows_with_ids.agg(F.max("log_id").alias("log_id")))


def log_folder_trades(
    spark: SparkSession, bar_folder: str, log: TradeLog, run_id: str | None = None
) -> DataFrame:
    """Backtest the folder with the basic strategy, log its trades, and return the refreshed summary and trade count."""
    bars = strict_bars(read_lines(spark, bar_folder))
    ledger = checkpoint_reliably(
        basic_backtest(bars, PER_FILE).trades("symbol", "bar_date")
    )
    log.append(ledger, run_id)
    appended_count = F.lit(ledger.count()).cast("long")
    return (
        log.refresh_summaries()
        .select(appended_count.alias("appended_rows"), "*")
        .drop("unreadable")
    )


def repair_log(log: DataFrame, output: str) -> DataFrame:
    """Write a cleaned copy of a hand-edited log and return the repair status of each row. See `with_repairs`.

    Under `output`, overwrites `repaired_log` with the kept rows (dates and actions normalized) and `quarantine` with
    all other rows (unchanged, plus a `reason`). Also overwrites the two summaries, unless no rows are kept.
    """
    classified = write_scratch_table(with_repairs(log), "repairs")
    normalized_cols = {
        "trade_date": F.col("repaired.trade_date").cast("string"),
        "action": F.col("repaired.action"),
    }
    valid_rows = (
        classified.where("status = 'kept'")
        .withColumns(normalized_cols)
        .select("log_id", *LOG_FIELDS)
    )
    repaired = overwrite_table(valid_rows, f"{output}/repaired_log")
    reason = (
        F.when(F.col("status") == "repeat", "repeat")
        .otherwise(F.array_join("faults", ","))
        .alias("reason")
    )
    overwrite_table(
        classified.where("status <> 'kept'").select(
            "log_id", *LOG_FIELDS, reason, "kept_id"
        ),
        f"{output}/quarantine",
    )
    LogSummaries(log.sparkSession, output).replace(
        checkpoint_reliably(overall_summary(repaired))
    )
    report_cols = (
        "repaired.trade_date",
        "repaired.action",
        F.col("profit").alias("pnl"),
    )
    return with_profit(classified).select("log_id", "status", "kept_id", *report_cols)


def _with_trade_key(log_rows: DataFrame) -> DataFrame:
    return log_rows.withColumn(_TRADE_KEY_COLUMN, F.xxhash64(*TRADE_KEY))


def _month_partition() -> Column:
    return F.coalesce(
        F.regexp_substr("trade_date", F.lit("^[0-9]{4}-(?:0[1-9]|1[0-2])")),
        F.lit("other"),
    )
