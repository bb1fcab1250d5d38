"""Read landing directories as streams, and replay a table's history through them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from sparkbars.sources.filesystem import HadoopPath
from sparkbars.sources.tables import SCHEMAS, split_into_batches

# For each streamed table, an integer SQL expression that increases in arrival order.
ARRIVAL_EXPRESSIONS = {
    "daily_bars": "unix_micros(fetched_at)",
    "ticks": "unix_micros(received_at)",
    "trade_log": "log_id",
    "equity_marks": "unix_date(mark_date)",
    "model_scores": "score_id",
}


def read_feed(spark: SparkSession, name: str, folder: str) -> DataFrame:
    """Stream the Parquet files under `folder`, recursively, using the schema of the table `name`."""
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("recursiveFileLookup", True)
        .parquet(folder)
    )


class FeedReplay:
    """Replays the table `name` in arrival order, moving one batch at a time into `landing`, which `stream` reads.

    If `folder` holds an earlier replay, it resumes with the batches that are still pending.
    """

    def __init__(
        self, df: DataFrame, name: str, folder: str, num_batches: int = 3
    ) -> None:
        self._spark = df.sparkSession
        self._waiting = f"{folder}/waiting"
        self.landing = f"{folder}/landed"
        if "waiting" not in HadoopPath(self._spark, folder).names():
            batch_filters = split_into_batches(
                df, F.expr(ARRIVAL_EXPRESSIONS[name]), num_batches
            ).values()
            batch_index = F.coalesce(
                *(F.when(condition, i) for i, condition in enumerate(batch_filters))
            )
            staging_dir = f"{folder}/draft-{uuid.uuid4().hex}"
            df.withColumn("delivery", batch_index).write.partitionBy(
                "delivery"
            ).parquet(staging_dir)
            HadoopPath(self._spark, staging_dir).rename_to(
                HadoopPath(self._spark, self._waiting)
            )
        HadoopPath(self._spark, self.landing).make_folder()
        self.stream = read_feed(self._spark, name, self.landing)

    def deliver_next(self) -> bool:
        """Move the next pending batch into the landing directory in a single rename. Return False if none remain."""
        pending_batches = [
            name
            for name in HadoopPath(self._spark, self._waiting).names()
            if name.startswith("delivery=")
        ]
        if pending_batches:
            name = min(pending_batches, key=lambda name: int(name.partition("=")[2]))
            HadoopPath(self._spark, f"{self._waiting}/{name}").rename_to(
                HadoopPath(self._spark, f"{self.landing}/{name}")
            )
        return bool(pending_batches)


def run_available_now(writer: DataStreamWriter) -> None:
    """Resume a query from its checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def run_replays(writer: DataStreamWriter, *replays: FeedReplay) -> None:
    """Run a query until all `replays` are exhausted, stopping after each batch as a scheduled job would."""

    def deliver_next_batches() -> bool:
        return sum(replay.deliver_next() for replay in replays) > 0

    deliver_next_batches()
    run_available_now(writer)
    while deliver_next_batches():
        run_available_now(writer)
