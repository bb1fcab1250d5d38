"""Input loaders shared by the queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkbars.operators.bars import build_daily_series
from sparkbars.sources.bar_folder import write_files
from sparkbars.sources.scratch import new_scratch_folder
from sparkbars.sources.tables import load_table


def load_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each symbol's current, tradable daily bars, numbered in date order."""
    return build_daily_series(load_table(spark, data_dir, "daily_bars"))


def restore_bar_folder(spark: SparkSession, data_dir: str) -> str:
    """Extract the files archived in `bar_files`, unchanged, into a new folder and return its path."""
    return restore_listed_bar_folder(spark, data_dir)[0]


def restore_listed_bar_folder(
    spark: SparkSession, data_dir: str
) -> tuple[str, DataFrame]:
    """Like `restore_bar_folder`, but also return a DataFrame of the folder's file names."""
    folder = new_scratch_folder(spark, "bar_folder")
    return folder, write_files(load_table(spark, data_dir, "bar_files"), folder)
