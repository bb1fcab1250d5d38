"""Read and write a flat directory with one CSV file of bars per ticker.

A file holds at most one bar per day or minute, so its size is bounded by the date range. The directory scales with the
number of files, which tasks read and write in parallel.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from itertools import batched
from urllib.parse import quote, unquote, unquote_plus

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbars.sources.filesystem import HadoopPath, draft_folder
from sparkbars.sources.scratch import (
    checkpoint_reliably,
    new_scratch_folder,
    write_scratch_table,
)

CSV_EXTENSION = ".csv"
_LISTING_BATCH_SIZE = 100_000
_MAX_CONCURRENT_RENAMES = 32

# Maps each CSV header name, in output order, to its source bar column.
DAILY_LAYOUT = {
    "Date": "bar_date",
    "Close": "close",
    "High": "high",
    "Low": "low",
    "Open": "open",
    "Volume": "volume",
    "Ticker": "symbol",
}
INTRADAY_LAYOUT = {"Datetime": "bar_start"} | {
    name: value for name, value in DAILY_LAYOUT.items() if name != "Date"
}


def symbol_to_file_name(symbol: Column) -> Column:
    """Convert a symbol to its file name, e.g. 'NAME.EX' to 'NAME_EX.csv'."""
    return F.concat(F.translate(symbol, ".", "_"), F.lit(CSV_EXTENSION))


def file_name_to_symbol(file_name: Column) -> Column:
    """Invert `symbol_to_file_name`. This is lossy: underscores in the original symbol also become dots."""
    return F.translate(
        F.left(file_name, F.length(file_name) - len(CSV_EXTENSION)), "_", "."
    )


def render_bar_files(
    bars_df: DataFrame, layout: Mapping[str, str] = DAILY_LAYOUT
) -> DataFrame:
    """Render one (file_name, file_text) row per CSV file, sorted by time. Bars must be unique by symbol and time."""
    fields = [
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in layout.values()
    ]
    lines = F.array_join(F.sort_array(F.collect_list(F.concat_ws(",", *fields))), "\n")
    text = F.concat(F.lit(",".join(layout) + "\n"), lines, F.lit("\n"))
    return bars_df.groupBy(symbol_to_file_name(F.col("symbol")).alias("file_name")).agg(
        text.alias("file_text")
    )


def write_files(files_df: DataFrame, folder: str) -> DataFrame:
    """Write each (file_name, file_text) row as a file and return the names written. File names must be unique.

    Each file is written to a hidden temporary path and then renamed over the target, so writes are atomic per file and
    task retries are idempotent. Supports any directory that Spark can write to with the session's credentials.
    """
    location = HadoopPath(files_df.sparkSession, folder)
    location.make_folder()
    files_df = files_df.select("file_name", "file_text")
    return (
        _write_directly(files_df, location.uri)
        if location.is_mounted
        else _write_through_hadoop(files_df, folder)
    )


def read_files(
    spark: SparkSession, folder: str, ignore_case: bool = False
) -> DataFrame:
    """Return one (file_name, file_text) row per non-empty '.csv' file. Files with other extensions are never opened."""
    pattern = "*.[cC][sS][vV]" if ignore_case else f"*{CSV_EXTENSION}"
    files_df = spark.read.schema("file_text string").text(
        folder, wholetext=True, pathGlobFilter=pattern
    )
    name_on_disk = _unescape(F.col("_metadata.file_name"))
    return files_df.select(_unescape(name_on_disk).alias("file_name"), "file_text")


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return a snapshot of the non-hidden file names in `folder`, including empty files that a Spark scan skips.

    Directory listing is sequential, so this does not run in parallel. Prefer the names returned by `write_files`.
    """
    location = HadoopPath(spark, folder)
    listing_df = (
        _list_directly(spark, location.uri)
        if location.is_mounted
        else _list_through_hadoop(spark, location)
    )
    name = F.col("name_on_disk")
    return checkpoint_reliably(
        listing_df.where(~name.rlike("^[._]")).select(
            _unescape(name).alias("file_name")
        )
    )


def _write_directly(files_df: DataFrame, uri: str) -> DataFrame:
    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = arrow_fs.FileSystem.from_uri(uri)
        for batch in batches:
            for name, text in zip(batch["file_name"], batch["file_text"]):
                temp_path = f"{root}/.{uuid.uuid4().hex}.draft"
                with filesystem.open_output_stream(temp_path) as stream:
                    stream.write(text.as_buffer())
                filesystem.move(temp_path, f"{root}/{_escape(name.as_py())}")
            yield batch.select(["file_name"])

    return checkpoint_reliably(files_df.mapInArrow(write_batches, "file_name string"))


def _write_through_hadoop(files_df: DataFrame, folder: str) -> DataFrame:
    """Stage each file in its own partition directory with Spark's text writer, then rename it into place.

    The writer appends a line separator to every row, so each file's last character is used as the separator. This takes
    one write per distinct last character, and only one for rendered bar files, which all end in a newline.
    """
    spark = files_df.sparkSession
    last_character = F.right("file_text", F.lit(1))
    files_df = write_scratch_table(
        files_df.withColumn("ending", last_character), "files"
    )
    columns = F.url_encode("file_name").alias("name"), F.left(
        "file_text", F.length("file_text") - 1
    ).alias("body")
    for (line_sep,) in files_df.select("ending").distinct().collect():
        with draft_folder(spark, folder) as staging_dir:
            writer = (
                files_df.where(F.col("ending") == line_sep)
                .select(*columns)
                .write.partitionBy("name")
            )
            writer.text(staging_dir, "none", lineSep=line_sep or "\n")
            _commit_staged_files(spark, staging_dir, folder, are_empty=not line_sep)
    return files_df.select("file_name")


def _commit_staged_files(
    spark: SparkSession, staging_dir: str, folder: str, are_empty: bool
) -> None:
    """Move staged files to their final paths. Like Spark's own job commit, this takes one rename per file."""

    def commit_partition(partition: str) -> None:
        if are_empty:
            staged_file = HadoopPath(spark, f"{staging_dir}/{partition}/empty")
            staged_file.write_text("")
        else:
            (part_file,) = (
                name
                for name in HadoopPath(spark, f"{staging_dir}/{partition}").names()
                if name.startswith("part-")
            )
            staged_file = HadoopPath(spark, f"{staging_dir}/{partition}/{part_file}")
        file_name = unquote_plus(unquote(partition.removeprefix("name=")))
        staged_file.rename_over(HadoopPath(spark, f"{folder}/{_escape(file_name)}"))

    partitions = (
        name
        for name in HadoopPath(spark, staging_dir).each_name()
        if name.startswith("name=")
    )
    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        for batch in batched(partitions, _MAX_CONCURRENT_RENAMES):
            list(pool.map(commit_partition, batch))


def _list_directly(spark: SparkSession, uri: str) -> DataFrame:
    def list_names(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = arrow_fs.FileSystem.from_uri(uri)
        entries = filesystem.get_file_info(
            arrow_fs.FileSelector(root, allow_not_found=True)
        )
        names = [entry.base_name for entry in entries if entry.is_file]
        yield from pa.table({"name_on_disk": pa.array(names, pa.string())}).to_batches(
            _LISTING_BATCH_SIZE
        )

    return spark.range(1, numPartitions=1).mapInArrow(list_names, "name_on_disk string")


def _list_through_hadoop(spark: SparkSession, location: HadoopPath) -> DataFrame:
    """Write the directory listing to Parquet in batches, so that no process holds every name in memory."""
    listing_dir = new_scratch_folder(spark, "listing")
    HadoopPath(spark, listing_dir).make_folder()
    for names in batched(location.each_name(only_files=True), _LISTING_BATCH_SIZE):
        spark.createDataFrame(pa.table({"name_on_disk": names})).write.mode(
            "append"
        ).parquet(listing_dir)
    return spark.read.schema("name_on_disk string").parquet(listing_dir)


def _escape(file_name: str) -> str:
    """Percent-encode characters that would allow path traversal, break a Hadoop path or hide the file from Spark."""
    escaped = quote(file_name, safe=" !#$&'()+,;=@^")
    return re.sub(r"^[._]", lambda match: f"%{ord(match.group()):02X}", escaped)


def _unescape(name: Column) -> Column:
    return F.coalesce(F.try_url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))), name)
