"""Streaming sinks that pair a query's writer with the table it maintains."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from sparkbars.sources.filesystem import HadoopPath
from sparkbars.sources.scratch import checkpoint_reliably


class LiveTable(NamedTuple):
    """A stream `writer` that can be started with any trigger, and a `read` function returning the committed rows."""

    writer: DataStreamWriter
    read: Callable[[], DataFrame]


def append_to_file_sink(df: DataFrame, folder: str) -> LiveTable:
    """Append a stream to `<folder>/rows` through Spark's file sink, which commits each batch exactly once."""
    spark, path = df.sparkSession, f"{folder}/rows"
    HadoopPath(spark, path).make_folder()
    writer = _checkpointed_writer(df, folder).format("parquet").option("path", path)
    return LiveTable(writer, lambda: spark.read.schema(df.schema).parquet(path))


def for_each_batch(
    df: DataFrame,
    folder: str,
    write_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Pass each non-empty micro-batch to `write_batch`, which must be idempotent because a restart can replay a batch.

    The batch is fully materialized once, regardless of how `write_batch` uses it; otherwise Spark's state won't advance.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = checkpoint_reliably(batch_df)
        if not batch_df.isEmpty():
            write_batch(batch_df, batch_id)

    return (
        _checkpointed_writer(df, folder)
        .outputMode(output_mode)
        .foreachBatch(process_batch)
    )


def _checkpointed_writer(df: DataFrame, folder: str) -> DataStreamWriter:
    return df.writeStream.option("checkpointLocation", f"{folder}/checkpoint")
