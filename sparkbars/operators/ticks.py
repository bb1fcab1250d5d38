"""Bars, indicators and return quantiles from ticks. The input may be heavily skewed toward one symbol."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkbars.functions.clock import (
    MINUTE,
    in_trailing_period,
    interval_start,
    to_utc_date,
)
from sparkbars.functions.numeric import relative_change
from sparkbars.operators import indicators
from sparkbars.operators.bars import filter_by_tickers
from sparkbars.operators.quantiles import quantile_profile
from sparkbars.operators.series import Series, Smoothing, cumulative, with_smoothed
from sparkbars.operators.slicing import MIN_SLICE_ROWS, Slices

TICKS = Series(("symbol",), ("ts", "tick_id"))
INTRADAY_MINUTES = (5, 15, 30, 60)
EMA_SPANS = (12, 26)
RETURN_PERCENTILES = (1, 5, 50, 95, 99)


def filter_priced_ticks(ticks: DataFrame) -> DataFrame:
    """Return the ticks with a positive price and a non-null volume. Duplicates are not removed."""
    return ticks.where("price > 0 AND volume IS NOT NULL").select(
        "symbol", "ts", "tick_id", "price", "volume"
    )


def tick_sort_struct() -> Column:
    """Return a sortable tick struct whose min and max are the first and last tick."""
    return F.struct(*TICKS.order, "price")


def interval_bars(ticks: DataFrame, length: timedelta = MINUTE) -> DataFrame:
    """Aggregate ticks into one bar per symbol and non-empty UTC interval. Late ticks are bucketed by event time."""
    return finalize_bars(
        combine_bars(
            ticks_to_partial_bars(filter_priced_ticks(ticks).distinct(), length)
        )
    )


def requested_interval_bars(
    ticks: DataFrame,
    tickers: DataFrame,
    length: timedelta,
    period: str,
    as_of: date | None = None,
) -> DataFrame:
    """Return `interval_bars` for the symbols in `tickers` over the UTC days of a trailing `period` up to `as_of`.

    `as_of` defaults to the date of the latest tick across all symbols.
    """
    end_date = F.lit(as_of or ticks.agg(to_utc_date(F.max("ts"))).first()[0]).cast(
        "date"
    )
    return interval_bars(
        filter_by_tickers(
            ticks.where(in_trailing_period(to_utc_date("ts"), period, end_date)),
            tickers,
        ),
        length,
    )


def multi_interval_bars(
    ticks: DataFrame, minutes: Sequence[int] = INTRADAY_MINUTES
) -> DataFrame:
    """Build bars at several intervals, labeled like '15m' in `bar_interval`. Ticks are read once into shared base bars."""
    base_bars = combine_bars(
        ticks_to_partial_bars(
            filter_priced_ticks(ticks).distinct(), MINUTE * math.gcd(*minutes)
        )
    )
    buckets = [
        F.struct(F.lit(f"{count}m"), interval_start("bar_start", MINUTE * count))
        for count in minutes
    ]
    bucket = F.inline(F.array(*buckets)).alias("bar_interval", "bar_start")
    exploded = base_bars.select(*base_bars.drop("bar_start").columns, bucket)
    return finalize_bars(combine_bars(exploded, "bar_interval"), "bar_interval")


def ticks_to_partial_bars(ticks: DataFrame, length: timedelta) -> DataFrame:
    """Convert each priced tick to a single-tick partial bar."""
    return ticks.select(
        "symbol",
        interval_start("ts", length).alias("bar_start"),
        tick_sort_struct().alias("first_tick"),
        tick_sort_struct().alias("last_tick"),
        F.col("price").alias("high"),
        F.col("price").alias("low"),
        "volume",
        F.lit(1).cast("long").alias("tick_count"),
    )


def combine_bars(unfinished: DataFrame, *extra_keys: str) -> DataFrame:
    """Merge partial bars into one per symbol and interval."""
    aggregates = {
        "first_tick": F.min,
        "last_tick": F.max,
        "high": F.max,
        "low": F.min,
        "volume": F.sum,
    }
    return unfinished.groupBy("symbol", *extra_keys, "bar_start").agg(
        *(aggregate(name).alias(name) for name, aggregate in aggregates.items()),
        F.sum("tick_count").alias("tick_count"),
    )


def finalize_bars(unfinished: DataFrame, *extra_keys: str) -> DataFrame:
    """Replace each partial bar's first and last tick with its open and close prices."""
    open_price = F.col("first_tick.price").alias("open")
    close_price = F.col("last_tick.price").alias("close")
    return unfinished.select(
        "symbol",
        *extra_keys,
        "bar_start",
        open_price,
        "high",
        "low",
        close_price,
        "volume",
        "tick_count",
    )


def running_indicators(
    ticks: DataFrame, min_slice_rows: int = MIN_SLICE_ROWS
) -> DataFrame:
    """Compute `tick_no`, two EMAs, Wilder RSI, on-balance volume and drawdown for every distinct tick.

    Each slice of a series is first computed from a zero initial state. The recurrences are linear, so adding the
    slice's true initial state, decayed by the number of ticks elapsed, matches a single pass over the whole series.
    The initial states are aggregated from the same shuffle as the slices.
    """
    slices, sliced_ticks = _partition_ticks(ticks, min_slice_rows)
    price, tick_no = F.col("price"), F.col("tick_no")
    change = price - F.col("prev_price")
    signed_volume = indicators.signed_volume(change)
    smoothings = {
        **{
            f"ema_{span}": indicators.exponential_smoothing(
                price, span, F.isnull("prev_price")
            )
            for span in EMA_SPANS
        },
        "mean_gain": indicators.wilder_smoothing(
            indicators.gain_of(change), indicators.RSI_PERIOD
        ),
        "mean_loss": indicators.wilder_smoothing(
            indicators.loss_of(change), indicators.RSI_PERIOD
        ),
    }

    numbered_ticks = _with_previous_tick(slices, sliced_ticks).withColumn(
        "tick_no", slices.per_slice.row_number()
    )
    running_aggs = {
        "obv": cumulative(F.sum(signed_volume)),
        "peak": cumulative(F.max(price)),
    }
    local_indicators = with_smoothed(
        numbered_ticks, slices.per_slice, "tick_no", smoothings, running_aggs
    )
    initial_states = _initial_slice_states(
        slices,
        _with_previous_tick(slices, slices.only_followed_slices(sliced_ticks)),
        smoothings,
        signed_volume,
    )

    def add_initial_state(name: str, weight: Column | int = 1) -> Column:
        return F.col(name) + F.coalesce(F.col(f"opening.{name}") * weight, F.lit(0))

    global_indicators = slices.attach(
        local_indicators, initial_states, "left"
    ).withColumns(
        {
            **{
                name: add_initial_state(name, F.pow(decay, tick_no))
                for name, (_, decay) in smoothings.items()
            },
            "tick_no": add_initial_state("tick_no"),
            "obv": add_initial_state("obv"),
            "peak": F.greatest("peak", "opening.peak"),
        }
    )
    rsi = indicators.strength_index(F.col("mean_gain"), F.col("mean_loss"))
    return global_indicators.select(
        "tick_id",
        "symbol",
        "tick_no",
        *(
            F.when(tick_no >= span, F.col(f"ema_{span}")).alias(f"ema_{span}")
            for span in EMA_SPANS
        ),
        F.when(tick_no >= indicators.RSI_PERIOD, rsi).alias("rsi"),
        "obv",
        relative_change("price", "peak").alias("drawdown"),
    )


def return_quantiles(
    ticks: DataFrame, min_slice_rows: int = MIN_SLICE_ROWS
) -> DataFrame:
    """Compute the count and `RETURN_PERCENTILES` of each symbol's tick-to-tick returns within a UTC day."""
    lagged_ticks = _with_previous_tick(*_partition_ticks(ticks, min_slice_rows))
    by_symbol = lagged_ticks.where(to_utc_date("ts") == to_utc_date("prev_ts")).groupBy(
        "symbol"
    )
    tick_return = relative_change("price", "prev_price")
    periods = F.count("*").alias("periods")
    return quantile_profile(by_symbol, tick_return, RETURN_PERCENTILES, periods)


def _partition_ticks(ticks: DataFrame, min_slice_rows: int) -> tuple[Slices, DataFrame]:
    """Return the slice plan and the deduplicated priced ticks, repartitioned into overlapping slices."""
    priced_ticks = filter_priced_ticks(ticks)
    # Use the unfiltered count as an upper bound: unlike the filtered count, it needs no column scan.
    slices = Slices.plan(priced_ticks, TICKS, min_slice_rows, most_rows=ticks.count())
    return slices, slices.assign_with_overlap(priced_ticks.distinct()).repartition(
        *slices.per_slice.keys
    )


def _with_previous_tick(slices: Slices, sliced_ticks: DataFrame) -> DataFrame:
    """Add the previous tick's price and timestamp, then drop the overlap rows."""
    lag_columns = {
        f"prev_{name}": slices.per_slice.previous(name) for name in ("price", "ts")
    }
    return sliced_ticks.withColumns(lag_columns).where("NOT is_overlap")


def _initial_slice_states(
    slices: Slices,
    lagged_ticks: DataFrame,
    smoothings: Mapping[str, Smoothing],
    signed_volume: Column,
) -> DataFrame:
    """Compute each slice's initial state (`opening`) from the earlier slices. The first slice of a series has none."""
    keys = slices.per_slice.keys
    remaining_ticks = (
        F.count("*").over(slices.per_slice.whole) - slices.per_slice.row_number()
    )
    slice_summaries = (
        lagged_ticks.withColumn("to_come", remaining_ticks)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("ticks"),
            F.sum(signed_volume).alias("obv"),
            F.max("price").alias("peak"),
            *(
                F.sum(term * F.pow(decay, "to_come")).alias(name)
                for name, (term, decay) in smoothings.items()
            ),
        )
    )

    def fold_history(name: str, decay: float) -> Column:
        return F.aggregate(
            "history",
            F.lit(0.0),
            lambda acc, summary: acc * F.pow(decay, summary["ticks"]) + summary[name],
        )

    cumulative_window = slices.across_slices.so_far
    lookback = max(smoothing.reach for smoothing in smoothings.values())
    lookback_window = (
        Window.partitionBy(*slices.series.keys)
        .orderBy("tick_no")
        .rangeBetween(-lookback, Window.currentRow)
    )
    initial_state = F.struct(
        "tick_no",
        "obv",
        "peak",
        *(
            fold_history(name, decay).alias(name)
            for name, (_, decay) in smoothings.items()
        ),
    )
    running_aggs = {
        "tick_no": F.sum("ticks"),
        "obv": F.sum("obv"),
        "peak": F.max("peak"),
    }
    return (
        slice_summaries.withColumns(
            {name: agg.over(cumulative_window) for name, agg in running_aggs.items()}
        )
        .withColumn(
            "history",
            F.collect_list(F.struct("ticks", *smoothings)).over(lookback_window),
        )
        .select(*keys, initial_state.alias("opening"))
        .withColumn("slice", F.col("slice") + 1)
    )
