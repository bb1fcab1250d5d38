"""Corpus table loading and column expressions shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of `<data_dir>/<name>.parquet`, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def null_as_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def array_sha256(values: Column) -> Column:
    """Return the lowercase hex SHA-256 of an array's values, cast to strings and joined with commas."""
    return F.sha2(F.concat_ws(",", values.cast("array<string>")), 256)
