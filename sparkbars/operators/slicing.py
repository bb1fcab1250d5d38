"""Order-dependent computations on series that are too large for a single task.

A long series is range-partitioned into consecutive slices of similar size. Window functions run per slice, and state
from preceding slices is carried over through a table with one row per slice boundary. The number of boundaries scales
with the session's shuffle partitions, up to `MAX_SLICES`, rather than with the data, so that table is safe to
broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkbars.operators.series import Series
from sparkbars.session import get_shuffle_partitions
from sparkbars.sources.scratch import checkpoint_reliably

MIN_SLICE_ROWS = 10_000
MAX_SLICES = 200_000
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 20
_SEARCH_FAN_OUT = 16


@dataclass(frozen=True)
class Slices:
    """Slice boundaries. Each row of `cuts` is the last data row of a slice, with `slice` set to the next slice."""

    series: Series
    cuts: DataFrame
    most_cuts: int

    @classmethod
    def plan(
        cls,
        df: DataFrame,
        series: Series,
        min_slice_rows: int = MIN_SLICE_ROWS,
        most_rows: int | None = None,
    ) -> Slices:
        """Choose boundaries from a random sample of `df`. They affect how work is distributed, never the results.

        Pass `most_rows`, an upper bound on the row count, to avoid counting `df`.
        """
        row_count = df.count() if most_rows is None else most_rows
        target_slices = min(
            _SLICES_PER_PARTITION * get_shuffle_partitions(df.sparkSession), MAX_SLICES
        )
        rows_per_slice = max(min_slice_rows, row_count / target_slices)
        if row_count <= rows_per_slice:
            return cls(series, df.limit(0).withColumn("slice", F.lit(0)), 0)
        max_boundaries = 2 * math.ceil(row_count / rows_per_slice)
        samples_per_slice = min(_SAMPLES_PER_SLICE, int(rows_per_slice))
        samples = df.sample(samples_per_slice / rows_per_slice, seed=0).dropDuplicates(
            [*series.keys, *series.order]
        )
        numbered = samples.withColumn("slice", series.row_number() / samples_per_slice)
        boundaries = numbered.where(
            (F.col("slice") == F.floor("slice")) & (F.col("slice") <= max_boundaries)
        )
        return cls(
            series,
            checkpoint_reliably(
                boundaries.withColumn("slice", F.col("slice").cast("int"))
            ),
            max_boundaries,
        )

    @property
    def per_slice(self) -> Series:
        """Series definition that treats each slice as a separate series."""
        return Series((*self.series.keys, "slice"), self.series.order)

    @property
    def across_slices(self) -> Series:
        """Series definition for a table with one row per slice, ordered by slice."""
        return Series(self.series.keys, ("slice",))

    def only_cut_series(self, df: DataFrame) -> DataFrame:
        """Filter to series with more than one slice, since only these have state to carry over."""
        return df.join(F.broadcast(self.cuts), list(self.series.keys), "left_semi")

    def only_followed_slices(self, sliced: DataFrame) -> DataFrame:
        """Filter out the last slice of each series."""
        return self.attach(
            sliced,
            self.cuts.select(*self.series.keys, (F.col("slice") - 1).alias("slice")),
            "inner",
        )

    def attach(self, sliced: DataFrame, slice_lookup: DataFrame, how: str) -> DataFrame:
        """Broadcast join `slice_lookup`, which has at most one row per boundary, on the series keys and slice.

        The join is null-safe. With plain equality, Spark would push null filters down to the scan, which would prevent
        two uses of the same sliced rows from reusing their shuffle.
        """
        key_aliases = {key: f"_cut_{key}" for key in self.per_slice.keys}
        join_condition = [
            F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
        ]
        return sliced.join(
            F.broadcast(slice_lookup.withColumnsRenamed(key_aliases)),
            join_condition,
            how,
        ).drop(*key_aliases.values())

    def assign(self, df: DataFrame) -> DataFrame:
        """Add `slice`, the number of boundaries preceding each row in its series. Short series get slice 0."""
        sort_key = F.struct(*self.series.order)
        df = df.withColumn("slice", F.lit(0))
        # Traverse a search tree with one join per level, so each row is compared with only a few boundaries.
        for stride in _search_strides(self.most_cuts):
            offset = F.col("slice") % (stride * _SEARCH_FAN_OUT)
            nodes = (
                self.cuts.where((offset > 0) & (offset % stride == 0))
                .groupBy(*self.series.keys, (F.col("slice") - offset).alias("slice"))
                .agg(F.collect_list(sort_key).alias("_fences"))
            )
            child_index = F.coalesce(
                F.array_size(F.filter("_fences", lambda boundary: boundary < sort_key)),
                F.lit(0),
            )
            df = df.join(F.broadcast(nodes), list(self.per_slice.keys), "left")
            df = df.withColumn("slice", F.col("slice") + child_index * stride).drop(
                "_fences"
            )
        return df

    def assign_with_overlap(self, df: DataFrame) -> DataFrame:
        """Assign slices and prepend to each a copy of the preceding row, flagged `is_overlap`, for use by `lag`."""
        sliced = self.assign(df).withColumn("is_overlap", F.lit(False))
        return sliced.unionByName(self.cuts.withColumn("is_overlap", F.lit(True)))

    def assign_with_lead_in(
        self, df: DataFrame, value_col: str, lookback: int
    ) -> DataFrame:
        """Repartition `df` by slice and prepend the preceding `lookback` values to each, for use by window functions.

        The prepended rows are flagged `is_overlap`, and only their `value_col` is meaningful. `bar_no` numbers each
        slice starting from these rows, so a regular row has `bar_no <= lookback` only if it is among the first
        `lookback` rows of its series.
        """

        def take_last(array: Column) -> Column:
            return F.slice(
                array,
                F.greatest(F.array_size(array) - lookback + 1, F.lit(1)),
                lookback,
            )

        keys = self.per_slice.keys
        sliced = self.assign(df).repartition(*keys)
        newest_first = Window.partitionBy(*keys).orderBy(
            *map(F.desc, self.series.order)
        )
        lead_ins = (
            self.only_followed_slices(sliced)
            .withColumn("_age", F.row_number().over(newest_first))
            .where(F.col("_age") <= lookback)
            .groupBy(*keys)
            .agg(
                F.sort_array(F.collect_list(F.struct("_age", value_col)), asc=False)[
                    value_col
                ].alias("_tail")
            )
            .withColumn(
                "_tails",
                F.collect_list("_tail").over(self.across_slices.trailing(lookback)),
            )
            .select(
                *self.series.keys,
                (F.col("slice") + 1).alias("slice"),
                take_last(F.flatten("_tails")).alias("_lead_in"),
            )
        )
        row_no = F.col("_row_no")
        current_value = F.array(value_col)
        lead_in_size = F.coalesce(F.array_size("_lead_in"), F.lit(0))
        values = F.when(
            (row_no == 1) & (lead_in_size > 0), F.concat("_lead_in", current_value)
        ).otherwise(current_value)
        return (
            self.attach(
                sliced.withColumn("_row_no", self.per_slice.row_number()),
                lead_ins,
                "left",
            )
            .select("*", F.posexplode(values).alias("_place", "_value"))
            .withColumn(
                "bar_no",
                F.when(row_no == 1, F.col("_place") + 1).otherwise(
                    row_no + lead_in_size
                ),
            )
            .withColumns(
                {
                    value_col: F.col("_value"),
                    "is_overlap": F.col("bar_no") <= lead_in_size,
                }
            )
            .drop("_row_no", "_lead_in", "_place", "_value")
        )


class RunningAggregate(NamedTuple):
    """A running aggregate of `value`. `join` merges two partial aggregates, either of which may be null."""

    value: Column
    aggregate: Callable[[Column], Column]
    join: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    """Define a running sum of `value` for `with_preceding_aggregates`."""
    return RunningAggregate(
        value, F.sum, lambda left, right: F.coalesce(left + right, left, right)
    )


def running_min(value: Column) -> RunningAggregate:
    """Define a running minimum of `value` for `with_preceding_aggregates`."""
    return RunningAggregate(value, F.min, F.least)


def running_max(value: Column) -> RunningAggregate:
    """Define a running maximum of `value` for `with_preceding_aggregates`."""
    return RunningAggregate(value, F.max, F.greatest)


def with_preceding_aggregates(
    df: DataFrame,
    series: Series,
    aggregates: Mapping[str, RunningAggregate],
    min_slice_rows: int = MIN_SLICE_ROWS,
) -> DataFrame:
    """Add aggregates over all preceding rows in a series of any length. They are null on the first row."""
    df = checkpoint_reliably(df)
    slices = Slices.plan(df, series, min_slice_rows)
    keys = slices.per_slice.keys

    slice_aggs, prefix_aggs, output_cols = [], [], {}
    for name, (value, aggregate, merge) in aggregates.items():
        slice_aggs.append(aggregate(value).alias(name))
        prefix_aggs.append(
            aggregate(F.col(name)).over(slices.across_slices.so_far).alias(name)
        )
        output_cols[name] = merge(
            F.col(f"_opening.{name}"), aggregate(value).over(slices.per_slice.earlier)
        )

    carryover = (
        slices.assign(slices.only_cut_series(df))
        .groupBy(*keys)
        .agg(*slice_aggs)
        .select(*keys, F.struct(*prefix_aggs).alias("_opening"))
        .withColumn("slice", F.col("slice") + 1)
    )
    with_carryover = slices.assign(df).join(F.broadcast(carryover), list(keys), "left")
    return with_carryover.withColumns(output_cols).drop("slice", "_opening")


def _search_strides(max_boundaries: int) -> list[int]:
    strides = []
    while _SEARCH_FAN_OUT ** len(strides) <= max_boundaries:
        strides.insert(0, _SEARCH_FAN_OUT ** len(strides))
    return strides
