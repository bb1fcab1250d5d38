"""Point-in-time account valuation at arbitrary timestamps, using as-of prices.

An active account has both many trades and many valuation times, so the two are not joined pairwise. A trade is priced
once per day on which its account is valued, and that value applies to all of the day's valuation times. The account's
net position is priced at each valuation time only if the symbol traded between those times.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkbars.functions.clock import (
    DAY,
    HOUR,
    interval_index,
    interval_start,
    micros,
    utc_midnight,
)
from sparkbars.operators.as_of import as_of_join
from sparkbars.operators.joins import lookup_side
from sparkbars.operators.series import Series
from sparkbars.operators.slicing import (
    MIN_SLICE_ROWS,
    running_sum,
    with_preceding_aggregates,
)
from sparkbars.operators.ticks import filter_priced_ticks
from sparkbars.operators.trades import direction
from sparkbars.sources.scratch import checkpoint_reliably, write_scratch_table

# A daily close has a null tick_id, so it sorts before any tick with the same timestamp.
QUOTES = Series(("symbol",), ("quoted_at", "tick_id"))
VALUATION_COLUMNS = ("open_trades", "unpriced", "market_value", "unrealized_pnl")

# Event types on an account's timeline, in tie-break order for equal timestamps.
_ENTRY, _EXIT, _DAY, _MOMENT = range(4)
_MAX_POSITION = 2**63 - 1
_AMOUNT_COLUMNS = ("trades", "shares", "cost")


def market_quotes(ticks: DataFrame, bars: DataFrame) -> DataFrame:
    """Return (symbol, quoted_at, tick_id, price) for priced ticks and daily closes, the latter at UTC end of day."""
    tick_quotes = filter_priced_ticks(ticks).select(
        "symbol", F.col("ts").alias("quoted_at"), "tick_id", "price"
    )
    day_end = utc_midnight(F.date_add("bar_date", 1)).alias("quoted_at")
    return tick_quotes.unionByName(
        bars.select("symbol", day_end, F.col("close").alias("price")),
        allowMissingColumns=True,
    )


def entry_and_hourly_valuation_times(trades: DataFrame, ticks: DataFrame) -> DataFrame:
    """Return (account_id, valued_at) for each account's trade entries and the end of every UTC hour with priced ticks."""
    hour_end = F.timestamp_micros((interval_index("ts", HOUR) + 1) * micros(HOUR))
    hour_ends = filter_priced_ticks(ticks).agg(F.collect_set(hour_end)).scalar()
    accounts = trades.select("account_id").distinct().withColumn("hour_ends", hour_ends)
    hourly_times = accounts.select(
        "account_id", F.explode("hour_ends").alias("valued_at")
    )
    return hourly_times.union(trades.select("account_id", "entry_date"))


def value_open_trades(
    trades: DataFrame,
    quotes: DataFrame,
    moments: DataFrame,
    min_slice_rows: int = MIN_SLICE_ROWS,
) -> DataFrame:
    """Compute `VALUATION_COLUMNS` for each distinct (account_id, valued_at) in `moments` that has an open trade.

    A trade is open from its entry (inclusive) to its exit (exclusive), and short unless its side is exactly 'long'. It
    is marked at its symbol's latest quote, however stale; without a quote it counts as `unpriced` and adds no value or
    PnL. Rows of `moments` with a null key are ignored.
    """
    timeline = _build_event_timeline(trades, moments, min_slice_rows)
    indexed_times = timeline.where(F.col("event") == _MOMENT).select(
        "account_id",
        F.col("moments").alias("position"),
        F.timestamp_micros("time").alias("valued_at"),
    )
    spans = write_scratch_table(
        _split_spans_on_quotes(_split_spans_by_day(timeline), quotes, indexed_times),
        "pieces",
    )
    quoted_spans = as_of_join(
        spans, "valued_at", quotes, QUOTES, "quote", min_slice_rows=min_slice_rows
    )
    market_value = F.col("shares") * F.col("quote.price")
    metrics = (
        F.col("trades"),
        F.when(F.isnull("quote"), F.col("trades")),
        market_value,
        market_value - F.col("cost"),
    )
    valued_spans = quoted_spans.withColumns(
        {
            name: F.coalesce(metric, F.lit(0))
            for name, metric in zip(VALUATION_COLUMNS, metrics)
        }
    )
    totals = range_totals(valued_spans, ["account_id"], VALUATION_COLUMNS)
    return indexed_times.join(totals, ["account_id", "position"]).drop("position")


def range_totals(
    ranges: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Sum `values` per key and `position` over the non-empty ranges [first, end) that cover the position.

    Each range is decomposed into a few aligned power-of-two blocks, which are summed before being exploded into
    positions. Nothing is subtracted, so a very large value causes no floating-point error outside its own range.
    """

    def blocks_at_level(level: Column) -> Column:
        length = F.call_function("shiftleft", F.lit(1).cast("long"), level)
        low, high = (
            F.call_function("shiftright", bound, level)
            for bound in (F.col("first") + length - 1, F.col("end"))
        )
        return F.array_compact(
            F.array(
                F.when((low < high) & (low % 2 == 1), F.struct(low * length, length)),
                F.when(
                    (low < high) & (high % 2 == 1),
                    F.struct((high - 1) * length, length),
                ),
            )
        )

    levels = F.sequence(F.lit(0), F.length(F.bin(F.col("end") - F.col("first"))) - 1)
    return (
        ranges.groupBy(*keys, "first", "end")
        .agg(*_sum_columns(values))
        .select(
            *keys,
            *values,
            F.inline(F.flatten(F.transform(levels, blocks_at_level))).alias(
                "start", "length"
            ),
        )
        .groupBy(*keys, "start", "length")
        .agg(*_sum_columns(values))
        .withColumn(
            "position",
            F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)),
        )
        .groupBy(*keys, "position")
        .agg(*_sum_columns(values))
    )


def _build_event_timeline(
    trades: DataFrame, moments: DataFrame, min_slice_rows: int
) -> DataFrame:
    """Build each account's events, with counts of the preceding valuation times (`moments`) and valuation `days`."""

    def to_events(
        df: DataFrame, event_type: int, time_col: str, *columns: Column | str
    ) -> DataFrame:
        event_time = F.coalesce(F.unix_micros(time_col), F.lit(_MAX_POSITION)).alias(
            "time"
        )
        return df.select(
            "account_id", event_time, F.lit(event_type).alias("event"), *columns
        )

    moments = checkpoint_reliably(
        moments.select("account_id", "valued_at").dropna().distinct()
    )
    valuation_days = moments.groupBy(
        "account_id", interval_index("valued_at", DAY)
    ).agg(
        F.min("valued_at").alias("valued_at"),
        F.max("valued_at").alias("last_valued_at"),
        F.count("*").alias("size"),
    )
    shares = direction() * F.col("quantity").cast("double")
    trade_columns = (
        "trade_id",
        "symbol",
        shares.alias("shares"),
        (shares * F.col("entry_price")).alias("cost"),
    )
    event_dfs = (
        to_events(trades, _ENTRY, "entry_date", *trade_columns),
        to_events(trades, _EXIT, "exit_date", *trade_columns),
        to_events(valuation_days, _DAY, "valued_at", "last_valued_at", "size"),
        to_events(moments, _MOMENT, "valued_at"),
    )
    events = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), event_dfs
    )
    counted_events = {"days": _DAY, "moments": _MOMENT}
    counts = {
        name: running_sum((F.col("event") == event_type).cast("long"))
        for name, event_type in counted_events.items()
    }
    event_series = Series(("account_id",), ("time", "event", "trade_id"))
    return checkpoint_reliably(
        with_preceding_aggregates(events, event_series, counts, min_slice_rows).fillna(
            0, list(counted_events)
        )
    )


def _split_spans_by_day(timeline: DataFrame) -> DataFrame:
    """Split `_open_trade_spans` at day boundaries and add the account's first and last valuation time for each day."""
    valuation_days = timeline.where(F.col("event") == _DAY).select(
        "account_id",
        F.col("days").alias("day_no"),
        F.timestamp_micros("time").alias("valued_at"),
        "last_valued_at",
        F.col("moments").alias("day_first"),
        (F.col("moments") + F.col("size")).alias("day_end"),
    )
    return (
        _open_trade_spans(timeline)
        .withColumn(
            "day_no",
            F.explode(F.sequence(F.greatest("first_day", F.lit(0)), "last_day")),
        )
        .join(valuation_days, ["account_id", "day_no"])
        .withColumns(
            {
                "first": F.greatest("first", "day_first"),
                "end": F.least("end", "day_end"),
            }
        )
        .where("first < end")
    )


def _split_spans_on_quotes(
    daily_spans: DataFrame, quotes: DataFrame, indexed_times: DataFrame
) -> DataFrame:
    """Split daily spans into one row per valuation time where the symbol may have been quoted between those times."""
    intraday_quotes = quotes.where(
        F.col("quoted_at") > interval_start("quoted_at", DAY)
    )
    quote_ranges = intraday_quotes.groupBy(
        "symbol", interval_index("quoted_at", DAY).alias("day")
    ).agg(
        F.min("quoted_at").alias("first_quote"), F.max("quoted_at").alias("last_quote")
    )
    spans_with_day = daily_spans.withColumn("day", interval_index("valued_at", DAY))
    joined = spans_with_day.join(lookup_side(quote_ranges), ["symbol", "day"], "left")
    price_may_change = F.expr(
        "(last_quote > valued_at AND first_quote <= last_valued_at) IS TRUE"
    )
    point_spans = (
        joined.where(price_may_change)
        .withColumn("position", F.explode(F.sequence("first", F.col("end") - 1)))
        .groupBy("account_id", "symbol", "position")
        .agg(*_sum_columns(_AMOUNT_COLUMNS))
        .join(indexed_times, ["account_id", "position"])
        .withColumns({"first": F.col("position"), "end": F.col("position") + 1})
    )
    columns = ["account_id", "symbol", "valued_at", "first", "end", *_AMOUNT_COLUMNS]
    return (
        joined.where(~price_may_change)
        .select(columns)
        .union(point_spans.select(columns))
    )


def _open_trade_spans(timeline: DataFrame) -> DataFrame:
    """Aggregate trades by account, symbol and the range [first, end) of valuation indexes at which they are open."""

    def count_at_event(event_type: int, count_col: str) -> Column:
        return F.max(F.when(F.col("event") == event_type, F.col(count_col)))

    bounds = {
        "first": count_at_event(_ENTRY, "moments"),
        "end": count_at_event(_EXIT, "moments"),
        "first_day": count_at_event(_ENTRY, "days") - 1,
        "last_day": count_at_event(_EXIT, "days") - 1,
    }
    return (
        timeline.where(F.col("event").isin(_ENTRY, _EXIT))
        .groupBy("account_id", "trade_id", "symbol", "shares", "cost")
        .agg(*(bound.alias(name) for name, bound in bounds.items()))
        .where("first < end")
        .groupBy("account_id", "symbol", *bounds)
        .agg(F.count("*").alias("trades"), *_sum_columns(["shares", "cost"]))
    )


def _sum_columns(names: Sequence[str]) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]
