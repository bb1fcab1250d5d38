"""As-of join: match each row to the latest version of its key at or before the row's timestamp.

Instead of a range join, rows and versions are unioned into one sorted timeline per key and split into slices of similar
size. This tolerates any skew on either side, even within a single timestamp of one key. Versions are first pruned
map-side by time bucket: among versions with no row timestamp between them, only the latest can match.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkbars.functions.clock import MINUTE, interval_index, micros
from sparkbars.operators.joins import lookup_side
from sparkbars.operators.series import Series
from sparkbars.operators.slicing import (
    MIN_SLICE_ROWS,
    running_max,
    with_preceding_aggregates,
)


def as_of_join(
    df: DataFrame,
    time_col: str,
    versions: DataFrame,
    series: Series,
    name: str,
    max_age: timedelta | None = None,
    bucket_width: timedelta = MINUTE,
    min_slice_rows: int = MIN_SLICE_ROWS,
) -> DataFrame:
    """Add a struct column `name` with the latest of `versions` at or before `time_col`, matched on `series.keys`.

    The first column of `series.order` is the version timestamp, and the rest are tiebreakers. The struct is null if no
    version matches, if the match is older than `max_age`, or if the row's timestamp or any key is null. `df` is read
    twice. `bucket_width` and `min_slice_rows` only affect how the work is distributed, not the result.
    """
    version_time_col = series.order[0]
    left = df.select(
        *series.keys, F.col(time_col).alias("_time"), F.struct("*").alias("_row")
    )
    keyed = left.withColumn("_row_key", F.monotonically_increasing_id())
    timeline = keyed.unionByName(
        _prune_versions(versions, series, left, bucket_width), allowMissingColumns=True
    )

    # `_row_key` only lets slices split tied rows. It is null for versions, so they sort before rows of the same time.
    ordering = Series(series.keys, ("_time", "_row_key"))
    matched = with_preceding_aggregates(
        timeline, ordering, {"_met": running_max(F.col("_version"))}, min_slice_rows
    )
    age = F.unix_micros("_time") - F.unix_micros(F.col("_met")[version_time_col])
    version = (
        F.col("_met")
        if max_age is None
        else F.when(age <= micros(max_age), F.col("_met"))
    )
    return matched.where(F.isnotnull("_row")).select("_row.*", version.alias(name))


def _prune_versions(
    versions: DataFrame, series: Series, left: DataFrame, bucket_width: timedelta
) -> DataFrame:
    """Return (keys, time, version), keeping only the latest version before and after each bucket's `left` time range."""
    version_time = F.col(series.order[0])
    value_columns = [
        column
        for column in versions.columns
        if column not in (*series.keys, *series.order)
    ]
    time_ranges = left.groupBy(
        interval_index("_time", bucket_width).alias("_bucket")
    ).agg(F.min("_time").alias("_first_asked"), F.max("_time").alias("_last_asked"))
    earliest_match_time = F.when(
        version_time <= F.col("_last_asked"), F.greatest(version_time, "_first_asked")
    )
    return (
        versions.dropna(subset=[*series.keys, series.order[0]])
        .withColumn("_bucket", interval_index(version_time, bucket_width))
        .join(lookup_side(time_ranges), "_bucket", "left")
        .groupBy(*series.keys, "_bucket", earliest_match_time)
        .agg(F.max(F.struct(*series.order, *value_columns)).alias("_version"))
        .select(
            *series.keys, F.col("_version")[series.order[0]].alias("_time"), "_version"
        )
    )
