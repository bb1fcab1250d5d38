"""Deduplicate raw downloads, which include duplicates and corrections, into one current bar per symbol and date."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkbars.functions.clock import in_trailing_period
from sparkbars.functions.numeric import nan_as_null
from sparkbars.operators.joins import lookup_side
from sparkbars.operators.series import DAILY, Series, get_latest_rows, get_task_count
from sparkbars.sources.filesystem import input_bytes

PRICE_COLUMNS = ("open", "high", "low", "close")
BAR_VALUE_COLUMNS = (*PRICE_COLUMNS, "volume")
BAR_KEY = ("symbol", "bar_date")
VERSION_ORDER = ("fetched_at", "bar_id")

# Approximate size of a raw bar in Parquet, used to estimate the row count without a scan.
_LANDED_ROW_BYTES = 20

# Maps interval names to calendar units. Weeks start on Monday.
CALENDAR_INTERVALS = {"1wk": "week", "1mo": "month", "3mo": "quarter"}


def replace_nan_prices(raw_bars: DataFrame) -> DataFrame:
    """Replace NaN, which providers use for missing prices, with null."""
    return raw_bars.withColumns({name: nan_as_null(name) for name in PRICE_COLUMNS})


def deduplicate_bars(raw_bars: DataFrame) -> DataFrame:
    """Return the latest version of each bar. Null fields are not filled from older versions."""
    # Joins would push this filter down anyway. Applying it here lets all uses in a query share one scan and shuffle.
    keyed_bars = raw_bars.where("symbol IS NOT NULL AND bar_date IS NOT NULL")
    return replace_nan_prices(get_latest_rows(keyed_bars, BAR_KEY, VERSION_ORDER))


def filter_tradable_bars(bars: DataFrame) -> DataFrame:
    """Keep the bars with a non-null close and volume."""
    return bars.where("close IS NOT NULL AND volume IS NOT NULL")


def number_bars(bars: DataFrame, series: Series = DAILY) -> DataFrame:
    """Add `bar_no`, the 1-based row number within each series. Indicators and ledgers depend on it."""
    return bars.withColumn("bar_no", series.row_number())


def build_daily_series(raw_bars: DataFrame) -> DataFrame:
    """Return each symbol's deduplicated, tradable bars, numbered by date.

    Deduplicating before partitioning by symbol limits even the most downloaded symbol to one row per day.
    The partition count is derived from the input size. Spark would derive it from the shuffle size, which is far less
    than the memory that indicators need, and would cap it at the session's shuffle partitions.
    """
    bars = filter_tradable_bars(deduplicate_bars(raw_bars)).select(
        *BAR_KEY, *BAR_VALUE_COLUMNS
    )
    num_partitions = get_task_count(
        raw_bars, input_bytes(raw_bars) // _LANDED_ROW_BYTES
    )
    return number_bars(
        bars.repartition(num_partitions, *DAILY.keys) if num_partitions > 1 else bars
    )


def get_latest_bars(bars: DataFrame, series: Series = DAILY) -> DataFrame:
    """Return the latest bar of each series, regardless of its age."""
    return get_latest_rows(bars, series.keys, series.order)


def select_requested_bars(
    raw_bars: DataFrame, tickers: DataFrame, period: str, as_of: date | None = None
) -> DataFrame:
    """Return deduplicated bars without nulls for `tickers`, over a trailing `period` such as '6mo' ending at `as_of`.

    `as_of` defaults to the latest date in `raw_bars` across all symbols.
    """
    end_date = F.lit(as_of or raw_bars.agg(F.max("bar_date")).first()[0]).cast("date")
    recent_bars = raw_bars.where(
        in_trailing_period(F.col("bar_date"), period, end_date)
    )
    return (
        deduplicate_bars(filter_by_tickers(recent_bars, tickers))
        .select(*BAR_KEY, *BAR_VALUE_COLUMNS)
        .dropna()
    )


def filter_by_tickers(df: DataFrame, tickers: DataFrame) -> DataFrame:
    """Keep the rows whose symbol is in `tickers`. Apply this early to avoid processing every symbol."""
    return df.join(
        lookup_side(tickers.select("symbol").distinct()), "symbol", "left_semi"
    )


def as_bar_versions(raw_bars: DataFrame) -> DataFrame:
    """Convert raw bars to the input and output schema of `merge_bar_versions`."""
    first_fetched_at = F.col("fetched_at").alias("first_fetched_at")
    return replace_nan_prices(raw_bars).select(
        *BAR_KEY, "bar_id", *BAR_VALUE_COLUMNS, "fetched_at", first_fetched_at
    )


def merge_bar_versions(stored: DataFrame, load: DataFrame) -> DataFrame:
    """Upsert a load, keeping each bar's latest version and first fetch time. Idempotent and order-independent."""
    latest_version = F.max_by(
        F.struct("bar_id", *BAR_VALUE_COLUMNS, "fetched_at"), F.struct(*VERSION_ORDER)
    )
    return (
        stored.unionByName(load)
        .groupBy(*BAR_KEY)
        .agg(
            latest_version.alias("winner"),
            F.min("first_fetched_at").alias("first_fetched_at"),
        )
        .select(*BAR_KEY, "winner.*", "first_fetched_at")
    )


def resample_daily_bars(
    bars: DataFrame, intervals: Sequence[str] = ("1wk", "1mo")
) -> DataFrame:
    """Resample daily bars to each of `intervals` in a single pass. Partial periods are included."""
    periods = [
        F.struct(
            F.lit(name).alias("bar_interval"),
            F.trunc("bar_date", CALENDAR_INTERVALS[name]).alias("period_start"),
        )
        for name in intervals
    ]
    return (
        bars.select("*", F.inline(F.array(*periods)))
        .groupBy("symbol", "bar_interval", "period_start")
        .agg(
            F.min_by(
                "open", F.when(F.col("open").isNotNull(), F.col("bar_date"))
            ).alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "bar_date").alias("close"),
            F.sum("volume").alias("volume"),
            F.count("*").alias("bars"),
        )
    )
