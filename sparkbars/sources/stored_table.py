"""Versioned Parquet tables with atomic commits, so an interrupted job never exposes a partial write."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparkbars.sources.filesystem import HadoopPath
from sparkbars.sources.tables import empty_dataframe

# Default number of partitions for a hash-partitioned table. It must never change, as stored tables depend on it.
NUM_BUCKETS = 8

# Maximum number of data directories in a partition before `accumulate` compacts them into one.
MAX_DATA_FOLDERS = 40

_PARTITION_COLUMN = "part"
_DEFAULT_PARTITION = ""


@dataclass(frozen=True)
class IdempotencyKey:
    """Identifies a write so that retrying it is a no-op: either a run ID, or a stream name and batch ID."""

    writer: str
    step: int = 0


@dataclass
class _Version:
    number: int = 0
    schema: dict = field(default_factory=dict)
    folders: dict[str, list[str]] = field(default_factory=dict)
    applied: dict[str, int] = field(default_factory=dict)

    def includes(self, idempotency_key: IdempotencyKey | None) -> bool:
        return (
            idempotency_key is not None
            and self.applied.get(idempotency_key.writer, -1) >= idempotency_key.step
        )


class StoredTable:
    """A single-writer Parquet table with atomic commits.

    Each write goes to a new data directory and is committed by renaming a manifest into place in `_versions`. The
    manifest lists the table's directories. Nothing is deleted, so a DataFrame read earlier remains a valid snapshot.

    `partition` must give each row a non-null partition value of letters, digits and dashes, such as its month. A merge
    then reads and rewrites only the affected partitions. `options` are passed to the Parquet writer. Set `is_grouped`
    to skip the shuffle on write when each task's rows span few partitions, as with stored rows or `grouped` output.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition: Column | None = None,
        options: Mapping[str, str] | None = None,
        is_grouped: bool = False,
    ) -> None:
        self.path = path
        self._spark = spark
        self._partition = None if partition is None else partition.cast("string")
        self._options = options or {}
        self._is_grouped = is_grouped
        self._last_seen = 0

    def exists(self) -> bool:
        return self._current().number > 0

    def read(self, empty_schema: StructType | str | None = None) -> DataFrame:
        """Read the latest committed version. If `empty_schema` is given, a missing table reads as empty."""
        version = self._current()
        if version.number:
            return self._rows(version, version.folders)
        if empty_schema is None:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        return empty_dataframe(self._spark, empty_schema)

    def read_partitions(self, predicate: Callable[[str], bool]) -> DataFrame:
        """Read the partitions whose value satisfies `predicate`. The rest are pruned without listing their files."""
        version = self._current()
        return self._rows(version, list(filter(predicate, version.folders)))

    def read_beside(self, df: DataFrame) -> DataFrame:
        """Read the partitions that occur in `df`. A missing table reads as empty, with the schema of `df`."""
        version = self._current()
        return self._rows(version, self._labels(df)) if version.number else df.limit(0)

    def grouped(self, df: DataFrame) -> DataFrame:
        """Rebalance `df` by partition value to avoid writing many small files."""
        return (
            df.withColumn(_PARTITION_COLUMN, self._partition)
            .hint("rebalance", _PARTITION_COLUMN)
            .drop(_PARTITION_COLUMN)
        )

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and return the stored rows."""
        version = self._commit(self._current(), df.schema, self._write(df), None)
        return self._rows(version, version.folders)

    def append(
        self, df: DataFrame, idempotency_key: IdempotencyKey | None = None
    ) -> None:
        """Append `df` without rewriting existing data."""
        version = self._current()
        if version.includes(idempotency_key):
            return
        updated_dirs = {
            partition: version.folders.get(partition, []) + dirs
            for partition, dirs in self._write(df).items()
        }
        self._commit(
            version, df.schema, version.folders | updated_dirs, idempotency_key
        )

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        idempotency_key: IdempotencyKey | None = None,
    ) -> None:
        """Overwrite the partitions that occur in `updates_df` with `merge_fn(existing rows, updates_df)`.

        On the first write, `updates_df` supplies the schema. For a partitioned table it is evaluated more than once.
        """
        version = self._current()
        if version.includes(idempotency_key):
            return
        affected_partitions = self._labels(updates_df)
        if version.number and not affected_partitions:
            return
        merged_df = merge_fn(
            (
                self._rows(version, affected_partitions)
                if version.number
                else updates_df.limit(0)
            ),
            updates_df,
        )
        unchanged_dirs = {
            partition: dirs
            for partition, dirs in version.folders.items()
            if partition not in affected_partitions
        }
        self._commit(
            version,
            merged_df.schema,
            unchanged_dirs | self._write(merged_df),
            idempotency_key,
        )

    def accumulate(
        self,
        df: DataFrame,
        compact_fn: Callable[[DataFrame], DataFrame],
        idempotency_key: IdempotencyKey,
        max_pieces: int = MAX_DATA_FOLDERS,
    ) -> None:
        """Append `df` to a merge-on-read table whose readers apply `compact_fn`, so that only new rows are written.

        Once an affected partition has `max_pieces` data directories, merge and compact instead to keep reads cheap.
        """
        dirs_by_partition = self._current().folders
        fragmented_partitions = {
            partition
            for partition, dirs in dirs_by_partition.items()
            if len(dirs) >= max_pieces
        }
        if fragmented_partitions and fragmented_partitions & self._labels(df):
            self.merge(
                df,
                lambda existing_df, new_df: compact_fn(existing_df.unionByName(new_df)),
                idempotency_key,
            )
        else:
            self.append(df, idempotency_key)

    def upsert(self, updates_df: DataFrame, keys: Sequence[str]) -> None:
        """Insert `updates_df`, replacing existing rows with the same `keys`. A key must not move between partitions."""
        self.merge(
            updates_df,
            lambda existing_df, new_df: new_df.unionByName(
                existing_df.join(new_df, list(keys), "left_anti")
            ),
        )

    def _labels(self, df: DataFrame) -> set[str]:
        if self._partition is None:
            return {_DEFAULT_PARTITION}
        return {
            partition
            for (partition,) in df.select(self._partition).distinct().collect()
        }

    def _rows(self, version: _Version, partitions: Collection[str]) -> DataFrame:
        paths = [
            f"{self.path}/{data_dir}"
            for partition in partitions
            for data_dir in version.folders.get(partition, [])
        ]
        return self._spark.read.schema(StructType.fromJson(version.schema)).parquet(
            *paths
        )

    def _write(self, df: DataFrame) -> dict[str, list[str]]:
        data_dir = f"data-{uuid.uuid4().hex}"
        if self._partition is None:
            df.write.options(**self._options).parquet(f"{self.path}/{data_dir}")
            return {_DEFAULT_PARTITION: [data_dir]}
        partitioned_df = df.withColumn(_PARTITION_COLUMN, self._partition)
        if not self._is_grouped:
            partitioned_df = partitioned_df.hint("rebalance", _PARTITION_COLUMN)
        partitioned_df.write.options(**self._options).partitionBy(
            _PARTITION_COLUMN
        ).parquet(f"{self.path}/{data_dir}")
        partition_dirs = [
            name
            for name in self._at(data_dir).names()
            if name.startswith(f"{_PARTITION_COLUMN}=")
        ]
        return {
            name.partition("=")[2]: [f"{data_dir}/{name}"] for name in partition_dirs
        }

    def _current(self) -> _Version:
        """Find the latest version by exponential search, which avoids a listing because versions are contiguous.

        `_versions` is listed only if the search's starting version is missing, e.g. removed by a retention policy.
        """
        if not self._version_file(max(self._last_seen, 1)).exists():
            names = [
                name for name in self._at("_versions").names() if name.endswith(".json")
            ]
            self._last_seen = int(names[-1].removesuffix(".json")) if names else 0
        stride = 1
        while self._version_file(self._last_seen + stride).exists():
            self._last_seen, stride = self._last_seen + stride, 2 * stride
        while stride := stride // 2:
            if self._version_file(self._last_seen + stride).exists():
                self._last_seen += stride
        if not self._last_seen:
            return _Version()
        return _Version(**json.loads(self._version_file(self._last_seen).read_text()))

    def _version_file(self, number: int) -> HadoopPath:
        return self._at(f"_versions/{number:012d}.json")

    def _commit(
        self,
        previous: _Version,
        schema: StructType,
        dirs_by_partition: dict[str, list[str]],
        idempotency_key: IdempotencyKey | None,
    ) -> _Version:
        applied = previous.applied | (
            {idempotency_key.writer: idempotency_key.step} if idempotency_key else {}
        )
        version = _Version(
            previous.number + 1, schema.jsonValue(), dirs_by_partition, applied
        )
        temp_manifest = self._at(f"_versions/{uuid.uuid4().hex}.draft")
        temp_manifest.write_text(json.dumps(asdict(version)))
        temp_manifest.rename_to(self._version_file(version.number))
        return version

    def _at(self, relative_path: str) -> HadoopPath:
        return HadoopPath(self._spark, f"{self.path}/{relative_path}")


def hash_bucket(key: str, num_buckets: int = NUM_BUCKETS) -> Column:
    """Return a partition expression that hashes `key` evenly into `num_buckets` buckets."""
    return F.pmod(F.xxhash64(key), F.lit(num_buckets))


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the versioned table at `path` with `df` and return the stored rows."""
    return StoredTable(df.sparkSession, path).replace(df)


def read_versioned_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version of the table at `path`."""
    return StoredTable(spark, path).read()
