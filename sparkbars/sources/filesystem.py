"""Lightweight metadata operations that use the Spark session's Hadoop file systems and credentials."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


class HadoopPath:
    """A file or directory on any file system that the session can access."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified, percent-encoded URI, including the scheme."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    @property
    def is_mounted(self) -> bool:
        """Whether this is a local or mounted `file:` path, which any process can open without Hadoop."""
        return self.uri.startswith("file:")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        return self._fs.getFileStatus(self._path).getLen()

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self._fs.exists(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def each_name(self, only_files: bool = False) -> Iterator[str]:
        """Yield entry names in arbitrary order using a paginated listing, for directories that grow with the data."""
        if not self._fs.exists(self._path):
            return
        statuses = self._fs.listStatusIterator(self._path)
        while statuses.hasNext():
            status = statuses.next()
            if not only_files or status.isFile():
                yield status.getPath().getName()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write `text` to a new file. Fails if the file already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename_to(self, target: HadoopPath) -> None:
        """Rename this file or directory to `target`, which must not already exist."""
        if self._fs.exists(target._path) or not self._fs.rename(
            self._path, target._path
        ):
            raise OSError(f"cannot rename {self.uri} to {target.uri}")

    def rename_over(self, target: HadoopPath) -> None:
        """Rename this file to `target` and overwrite it, atomically if the file system supports it."""
        hadoop = self._spark._jvm.org.apache.hadoop.fs
        options = self._spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(
            self._fs.getUri(), self._fs.getConf()
        )
        context.rename(self._path, target._path, options)


class TempFolder:
    """A randomly named temporary directory. Only these are ever deleted, as they cannot hold pre-existing data."""

    def __init__(self, spark: SparkSession, prefix: str, suffix: str = "") -> None:
        self.path = f"{prefix}{uuid.uuid4().hex}{suffix}"
        self._location = HadoopPath(spark, self.path)

    def remove(self) -> None:
        self._location._fs.delete(self._location._path, True)


def input_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the input files of `df`, or 0 if it has none."""
    return sum(
        HadoopPath(df.sparkSession, unquote(uri)).size() for uri in df.inputFiles()
    )


@contextmanager
def draft_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield the path of a new hidden staging directory under `parent`, and delete only that directory on exit."""
    staging_dir = TempFolder(spark, f"{parent}/.", ".drafts")
    try:
        yield staging_dir.path
    finally:
        staging_dir.remove()
