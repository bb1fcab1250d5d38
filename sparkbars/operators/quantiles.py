"""Approximate quantiles from mergeable sketches, which avoid sorting a group or collecting it in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

# An estimate's rank error is about the number of values divided by this accuracy.
SKETCH_ACCURACY = 5_000


def percentile_name(percentile: int) -> str:
    """Return the column name for a percentile, such as 'p05'."""
    return f"p{percentile:02d}"


def quantile_profile(
    grouped: GroupedData, value: Column, percentiles: Sequence[int], *extra_aggs: Column
) -> DataFrame:
    """Return `extra_aggs` and one column per percentile (such as `p05`) for each group, without interpolation."""
    estimates = F.percentile_approx(
        value, [percentile / 100 for percentile in percentiles], SKETCH_ACCURACY
    )
    percentile_cols = {
        percentile_name(percentile): F.col("_estimates")[index]
        for index, percentile in enumerate(percentiles)
    }
    return (
        grouped.agg(*extra_aggs, estimates.alias("_estimates"))
        .withColumns(percentile_cols)
        .drop("_estimates")
    )
