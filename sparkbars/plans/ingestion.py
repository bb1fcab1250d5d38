"""Bar ingestion queries: downloads, CSV files, cleaning and resampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkbars.jobs import ingest
from sparkbars.jobs.merges import BarStore
from sparkbars.operators import sessions, ticks
from sparkbars.operators.bars import resample_daily_bars
from sparkbars.operators.cleaning import TEXT_COLUMNS, scan_lines
from sparkbars.plans.inputs import (
    load_series,
    restore_bar_folder,
    restore_listed_bar_folder,
)
from sparkbars.sources.bar_folder import read_files
from sparkbars.sources.scratch import new_scratch_folder
from sparkbars.sources.tables import load_table


def ingest_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write six months of bars to one CSV file per watchlist ticker, and read them back."""
    folder = new_scratch_folder(spark, "bar_folder")
    ingest.ingest_bars(
        load_table(spark, data_dir, "daily_bars"),
        load_table(spark, data_dir, "watchlist"),
        folder,
    )
    return ingest.read_ingested_bars(spark, folder)


def ingest_intraday_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ticks into five-minute bars, write one CSV file per watchlist ticker, and read them back."""
    raw_ticks = load_table(spark, data_dir, "ticks")
    watchlist = load_table(spark, data_dir, "watchlist")
    folder = new_scratch_folder(spark, "intraday_folder")
    ingest.ingest_bars(raw_ticks, watchlist, folder, interval="5m")
    return ingest.read_intraday_bars(spark, folder)


def refresh_bar_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the watchlist tickers' files with one year of bars, and return a summary of every file."""
    raw_bars = load_table(spark, data_dir, "daily_bars")
    watchlist = load_table(spark, data_dir, "watchlist")
    bar_folder, files = restore_listed_bar_folder(spark, data_dir)
    return ingest.refresh_folder(raw_bars, watchlist, bar_folder, old_files=files)


def scan_bar_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw string fields of every CSV line, aligned by header name across file layouts."""
    files = read_files(spark, restore_bar_folder(spark, data_dir))
    return scan_lines(files).select("file_name", "symbol", *TEXT_COLUMNS)


def clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every CSV line that has a date, a close and a volume into typed, numbered bars."""
    return ingest.clean_folder(
        spark, restore_bar_folder(spark, data_dir), new_scratch_folder(spark, "clean")
    )


def clean_bars_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse only complete CSV lines into typed, numbered bars, skipping files with a malformed date."""
    bar_folder = restore_bar_folder(spark, data_dir)
    return ingest.clean_folder(
        spark, bar_folder, new_scratch_folder(spark, "clean"), strict=True
    )


def bar_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report valid line counts and rejection reasons per file, and quarantine the rejected lines."""
    bar_folder, files = restore_listed_bar_folder(spark, data_dir)
    return ingest.audit_folder(
        spark, bar_folder, new_scratch_folder(spark, "audit"), files
    )


def upsert_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the downloaded bars batch by batch and return the current bar table."""
    store = BarStore(spark, new_scratch_folder(spark, "bar_store"))
    store.apply_in_loads(load_table(spark, data_dir, "daily_bars"))
    return store.read()


def ticks_to_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ticks into one-minute bars."""
    return ticks.interval_bars(load_table(spark, data_dir, "ticks"))


def bars_at_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ticks into 5-, 15-, 30- and 60-minute bars."""
    return ticks.multi_interval_bars(load_table(spark, data_dir, "ticks"))


def session_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each symbol's ticks by inactivity gap, and build full-session bars and hourly bars from the open."""
    return sessions.session_bars(load_table(spark, data_dir, "ticks"))


def weekly_monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars to weekly and monthly bars."""
    return resample_daily_bars(load_series(spark, data_dir))
