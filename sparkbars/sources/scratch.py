"""Materialize intermediate results in the shared `spark.checkpoint.dir` directory so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from sparkbars.session import changed_settings, is_local, get_shuffle_partitions
from sparkbars.sources.filesystem import TempFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Upstream shuffle files are not needed once a table is written, so Spark can clean them up immediately.
_WRITE_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

# A single row can be several megabytes, so the Parquet writer must check its buffer size after every row.
_TABLE_OPTIONS = {
    "compression": "zstd",
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(32 << 20),
}

# Directories of the scratch tables written by the current thread during `run_stages`, oldest first.
_staged_tables: ContextVar[list[TempFolder]] = ContextVar("staged_tables")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. If it is unset, local sessions use a temporary directory and others raise."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="sparkbars-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return _new_temp_folder(spark, prefix).path


def checkpoint_reliably(df: DataFrame) -> DataFrame:
    """Materialize `df` with a reliable checkpoint and truncate its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def write_scratch_table(df: DataFrame, prefix: str) -> DataFrame:
    """Like `checkpoint_reliably`, but for large results: write compressed Parquet, which allows column pruning."""
    spark = df.sparkSession
    path = _new_table_folder(spark, prefix)
    with changed_settings(spark, _WRITE_SETTINGS):
        df.write.options(**_TABLE_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def write_bucketed_scratch_table(
    df: DataFrame, prefix: str, join_key: str
) -> DataFrame:
    """Write a scratch table bucketed by `join_key` so joins do not shuffle it. Each task should hold only a few keys."""
    spark = df.sparkSession
    table_name = f"sparkbars_{uuid.uuid4().hex}"
    num_buckets = min(
        get_shuffle_partitions(spark),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )
    writer = df.write.format("parquet").options(
        path=_new_table_folder(spark, prefix), **_TABLE_OPTIONS
    )
    with changed_settings(spark, _WRITE_SETTINGS):
        writer.bucketBy(num_buckets, join_key).saveAsTable(table_name)
    bucketed_df = spark.table(table_name)
    # Only the write needs the catalog. The table is external, so dropping it keeps the files that `bucketed_df` reads.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def run_stages(
    df: DataFrame, stages: Iterable[tuple[str, Callable[[DataFrame], DataFrame]]]
) -> DataFrame:
    """Run named stages in sequence, materializing each output as a scratch table, and return the last one.

    Once a stage's output is written, the previous stage's table and any scratch tables the stage created are deleted,
    so a stage must not retain DataFrames that read them. If a stage fails, they are left in place.
    """
    table_dirs: list[TempFolder] = []
    token = _staged_tables.set(table_dirs)
    try:
        for name, stage in stages:
            df = write_scratch_table(stage(df), name)
            while len(table_dirs) > 1:
                table_dirs.pop(0).remove()
    finally:
        _staged_tables.reset(token)
    return df


def _new_temp_folder(spark: SparkSession, prefix: str) -> TempFolder:
    return TempFolder(spark, f"{get_checkpoint_dir(spark)}/sparkbars/{prefix}-")


def _new_table_folder(spark: SparkSession, prefix: str) -> str:
    table_dir = _new_temp_folder(spark, prefix)
    _staged_tables.get([]).append(table_dir)
    return table_dir.path
