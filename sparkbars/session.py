"""SparkSession helpers and default configuration for this library. The settings affect only performance."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

STARTUP_SETTINGS = {
    # A single feature query generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Let Spark clean up unreferenced checkpoints, such as those of completed micro-batches.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Values set by the cluster, spark-submit or the caller take precedence over these defaults.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Window functions cost far more per shuffled byte than AQE assumes when it coalesces small partitions.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}

# Maps (session, config key) to a stack holding the original value once per active `changed_settings` context.
_original_settings: dict[tuple[SparkSession, str], list[str]] = {}
_settings_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session unchanged, or create one. If `master` is omitted, spark-submit determines it."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    builder = SparkSession.builder.appName("sparkbars").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()

    defaults = dict(SQL_DEFAULTS)
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for key, value in defaults.items():
        if not spark.sparkContext.getConf().contains(key):
            spark.conf.set(key, value)
    return spark


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session on the same SparkContext with the SQL config of `spark`, overridden by `settings`."""
    new_session = spark.newSession()
    for key, value in (
        spark.conf.getAll | settings
    ).items() - new_session.conf.getAll.items():
        if new_session.conf.isModifiable(key) or not key.startswith("spark."):
            new_session.conf.set(key, value)
    return new_session


def with_isolated_session(df: DataFrame) -> DataFrame:
    """Return a DataFrame with the same logical plan, bound to a new session with the same config."""
    spark = df.sparkSession
    view_name = f"sparkbars_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return clone_session(spark, {}).table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, using AQE's initial partition count if it is set."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings. If contexts overlap across threads, the last to exit restores the originals."""
    with _settings_lock:
        for key, value in settings.items():
            saved_values = _original_settings.setdefault((spark, key), [])
            saved_values.append(
                saved_values[0] if saved_values else spark.conf.get(key)
            )
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _settings_lock:
            for key in settings:
                original_value = _original_settings[spark, key].pop()
                if not _original_settings[spark, key]:
                    del _original_settings[spark, key]
                    spark.conf.set(key, original_value)
