"""Ordered series in a long-format table, and shared window function helpers.

Each series is one window partition and is processed by a single task. This suits series whose size is bounded by the
calendar, such as one bar per symbol and day. Series that grow with trading activity are first split into slices by
`sparkbars.operators.slicing`.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

# Base-10 exponents: the maximum growth of weights within a block, and the point where a double underflows to zero.
_MAX_BLOCK_GROWTH = 200
_UNDERFLOW_EXPONENT = 324

# Maximum ratio of the fastest to the slowest decay rate among recurrences that share a block size.
_MAX_DECAY_RATE_RATIO = 4

# Indicators sort a task's rows several times, and each sort holds its memory until the task ends.
ROWS_PER_TASK = 250_000


@dataclass(frozen=True)
class Series:
    """A series definition: rows are partitioned by `keys` and sorted by `order`, ascending."""

    keys: tuple[str, ...]
    order: tuple[str, ...]

    @property
    def window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    @property
    def so_far(self) -> WindowSpec:
        """Window frame from the first row through the current row."""
        return self.window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    @property
    def earlier(self) -> WindowSpec:
        """Window frame of all preceding rows, excluding the current row."""
        return self.window.rowsBetween(Window.unboundedPreceding, -1)

    @property
    def whole(self) -> WindowSpec:
        """Window frame covering the entire series."""
        return self.window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    def trailing(self, window_size: int) -> WindowSpec:
        """Return a window frame of the last `window_size` rows, including the current row."""
        return self.window.rowsBetween(1 - window_size, Window.currentRow)

    def previous(self, value: Column | str, offset: int = 1) -> Column:
        return F.lag(value, offset).over(self.window)

    def row_number(self) -> Column:
        return F.row_number().over(self.window).cast("long")


DAILY = Series(("symbol",), ("bar_date",))
INTRADAY = Series(("symbol",), ("bar_start",))
PER_FILE = Series(("file_name",), ("bar_no",))

# For tables with one row per date, which are small enough for an unpartitioned window.
CALENDAR = Series((), ("bar_date",))

# A function that builds a window expression for a given series.
Windowed = Callable[[Series], Column]


class Smoothing(NamedTuple):
    """The recurrence `y[t] = decay * y[t-1] + term[t]`, starting from 0."""

    term: Column
    decay: float

    @property
    def reach(self) -> int:
        """Number of rows after which a term's weight underflows to zero in double precision."""
        return math.ceil(_UNDERFLOW_EXPONENT / -math.log10(self.decay))


def rolling(aggregate: Column, window_size: int) -> Windowed:
    """Apply `aggregate` over the last `window_size` rows, or fewer at the start of a series."""
    return lambda series: aggregate.over(series.trailing(window_size))


def cumulative(aggregate: Column) -> Windowed:
    """Apply `aggregate` over all rows up to and including the current row."""
    return lambda series: aggregate.over(series.so_far)


def get_task_count(df: DataFrame, estimated_rows: int = 0) -> int:
    """Return the number of tasks needed to process `df` at `ROWS_PER_TASK` rows each.

    A result above 1 is rounded up to a multiple of the core count. Pass `estimated_rows` to avoid counting `df`.
    """
    row_count = estimated_rows or df.count()
    min_tasks = math.ceil(row_count / ROWS_PER_TASK)
    cores = df.sparkSession.sparkContext.defaultParallelism
    return math.ceil(min_tasks / cores) * cores if min_tasks > 1 else 1


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the last row in `order`.

    Spark also applies the one-row limit before the shuffle, so each input task emits one row per key regardless of
    the number of duplicates.
    """
    newest_first = Window.partitionBy(*keys).orderBy(*(F.desc(name) for name in order))
    return (
        df.withColumn("_age", F.row_number().over(newest_first))
        .where("_age = 1")
        .drop("_age")
    )


def with_smoothed(
    df: DataFrame,
    series: Series,
    position_col: str,
    smoothings: Mapping[str, Smoothing],
    windows: Mapping[str, Windowed] | None = None,
) -> DataFrame:
    """Add one column per smoothing recurrence, using only window functions.

    `position_col` must number the rows of each series without gaps.

    Unrolled, `y[t]` is `decay**t` times a running sum of `term[i] / decay**i`. These weights would overflow on a long
    series, so the sum restarts in each block of rows. A second pass adds the final sums of the preceding blocks,
    decayed by their distance in rows, looking back as far as the largest `Smoothing.reach`.

    Additional `windows` over the series are computed in the second pass to avoid a separate one.
    """
    decays = [decay for _, decay in smoothings.values()]
    if not all(0 < decay < 1 for decay in decays):
        raise ValueError("every decay must lie strictly between 0 and 1")
    # Compute fast decays separately: their blocks are so short that slow decays would look back over hundreds of them.
    fast = {
        name: smoothing
        for name, smoothing in smoothings.items()
        if smoothing.decay < max(decays) ** _MAX_DECAY_RATE_RATIO
    }
    if fast:
        slow = {
            name: smoothing
            for name, smoothing in smoothings.items()
            if name not in fast
        }
        return with_smoothed(
            with_smoothed(df, series, position_col, fast),
            series,
            position_col,
            slow,
            windows,
        )

    block_size = int(_MAX_BLOCK_GROWTH / -math.log10(min(decays)))
    lookback_blocks = math.ceil(
        max(smoothing.reach for smoothing in smoothings.values()) / block_size
    )
    block_window = Series((*series.keys, "_block"), series.order).so_far
    across_blocks = Series(series.keys, ("_block", *series.order))
    position = F.col(position_col)

    block_sums = {}
    for name, (term, decay) in smoothings.items():
        weight = F.pow(decay, position % block_size)
        block_sums[name] = F.sum(term / weight).over(block_window) * weight

    # The slots form a ring buffer that holds the final sums of the last `lookback_blocks` blocks.
    block_state = F.struct(position_col, *smoothings)
    ring_offset = (position + 1) % (block_size * lookback_blocks)
    slots = {
        f"_closing_{slot}": F.last(
            F.when(ring_offset == slot * block_size, block_state), True
        ).over(across_blocks.earlier)
        for slot in range(lookback_blocks)
    }

    def add_carryover(name: str, decay: float) -> Column:
        terms = (
            f"coalesce({slot}.{name} * pow({decay!r}D, {position_col} - {slot}.{position_col}), 0D)"
            for slot in slots
        )
        return F.expr(" + ".join((name, *terms)))

    return (
        df.withColumn("_block", F.floor(position / block_size))
        .withColumns(block_sums)
        .withColumns(
            slots
            | {
                name: window_fn(across_blocks)
                for name, window_fn in (windows or {}).items()
            }
        )
        .withColumns(
            {
                name: add_carryover(name, decay)
                for name, (_, decay) in smoothings.items()
            }
        )
        .drop("_block", *slots)
    )
