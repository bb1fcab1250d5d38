"""Stateful strategies evaluated over a whole series, where a signal may depend on the rule's earlier results.

Such rules cannot be written as column expressions, so they run as a Python UDTF over bars partitioned by series and
ordered by time. The upstream indicators and the downstream backtest share the same partitioning. Each task holds one
series in memory at a time, and the size of a series is bounded by the calendar.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from pyspark.sql.udtf import UserDefinedTableFunction

from sparkbars.functions.numeric import is_below_scalar
from sparkbars.operators.indicators import ATR_PERIOD
from sparkbars.operators.series import DAILY, Series
from sparkbars.operators.signals import EXIT_REASONS, RULE_INPUTS, with_rule_inputs
from sparkbars.settings import DEFAULT_THRESHOLDS, Thresholds

ATR_MULTIPLE = 2.0


@dataclass(frozen=True)
class SeriesRule:
    """A rule whose `signals(bars)` maps one series, as a time-indexed pandas DataFrame, to a signal per bar.

    `signals` returns either a sequence or a DataFrame with a `signal` column and any additional `outputs`, which are
    declared in DDL, e.g. 'line double'. The result must have one row per bar, in input order. Null indicators are
    passed as NaN, and NaN signals become null. `columns` lists the rule's inputs so that unused indicators are not
    computed; it defaults to the bar columns and everything added by `signals.with_rule_inputs`. Rules are not
    prevented from reading future bars; use `detect_lookahead_bias` to check for this.
    """

    signals: Callable[[pd.DataFrame], ArrayLike | pd.DataFrame]
    columns: Sequence[str] | None = None
    outputs: Sequence[str] = ()

    def table_function(
        self, schema: StructType, time_col: str = "bar_date"
    ) -> UserDefinedTableFunction:
        """Build a UDTF that appends the rule's output columns to a partitioned, ordered table with this `schema`.

        Register it with `spark.udtf.register` to use it in SQL: `FROM rule(TABLE(bars) PARTITION BY ... ORDER BY ...)`.
        """
        output_schema = StructType.fromDDL(", ".join(["signal double", *self.outputs]))
        passthrough_fields = [
            field
            for field in schema.toNullable()
            if field.name not in output_schema.names
        ]
        evaluate = partial(
            self._evaluate,
            time_col,
            [field.name for field in passthrough_fields],
            to_arrow_schema(output_schema),
        )

        class WholeSeries:
            def __init__(self) -> None:
                self.stretches = []

            def eval(self, bars: pa.RecordBatch) -> Iterator[pa.Table]:
                self.stretches.append(bars)
                return iter(())

            def terminate(self) -> Iterator[pa.Table]:
                if self.stretches:
                    yield evaluate(
                        pa.Table.from_batches(self.stretches).combine_chunks()
                    )

        return F.arrow_udtf(
            WholeSeries, returnType=StructType([*passthrough_fields, *output_schema])
        )

    def _evaluate(
        self,
        time_col: str,
        passthrough_cols: list[str],
        output_schema: pa.Schema,
        bars: pa.Table,
    ) -> pa.Table:
        index = pd.Index(bars[time_col].to_pandas(date_as_object=False), name=time_col)
        result = self.signals(
            bars.select(self.columns or bars.column_names).to_pandas().set_index(index)
        )
        columns = result if isinstance(result, pd.DataFrame) else {"signal": result}
        if len(result) != len(index) or any(
            name not in columns for name in output_schema.names
        ):
            raise ValueError(
                f"the rule must give {output_schema.names} for each of the {len(index)} bars of a series"
            )
        if isinstance(
            getattr(result, "index", None), pd.DatetimeIndex
        ) and not result.index.equals(index):
            raise ValueError("the rule must leave the bars in their order")

        signals = bars.select(passthrough_cols)
        for field in output_schema:
            values = pa.array(pd.Series(columns[field.name]), from_pandas=True)
            signals = signals.append_column(field, values.cast(field.type))
        return signals


def with_series_signals(
    bars: DataFrame,
    rule: SeriesRule,
    series: Series = DAILY,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Add the inputs and outputs of `rule`, the exit flags, and any indicators in `extra_cols` to numbered `bars`.

    Each series is returned sorted and within a single partition.
    """
    default_cols = (
        *RULE_INPUTS,
        f"sma_{thresholds.sma_short}",
        f"sma_{thresholds.sma_long}",
        "signal",
    )
    required_cols = dict.fromkeys(
        [*bars.columns, *EXIT_REASONS, *(rule.columns or default_cols)]
    )
    inputs = with_rule_inputs(bars, series, thresholds)
    inputs = inputs.select(
        *required_cols,
        *(
            name
            for name in extra_cols
            if name in inputs.columns and name not in required_cols
        ),
    )
    time_col = next(
        (name for name in ("ts", "bar_start", "bar_date") if name in bars.columns),
        "bar_no",
    )
    table = inputs.asTable().partitionBy(*series.keys).orderBy(*series.order)
    return rule.table_function(inputs.schema, time_col)(table)


def detect_lookahead_bias(
    bars: DataFrame,
    rule: SeriesRule,
    series: Series = DAILY,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return the bars whose `signal` differs from `signal_then`, computed on only the first half of their series.

    Any returned row means the rule uses future data, so its backtest cannot be reproduced in live trading.
    """
    is_first_half = 2 * F.col("bar_no") <= F.count("*").over(series.whole)
    first_half = (
        bars.withColumn("_is_early", is_first_half).where("_is_early").drop("_is_early")
    )
    join_keys = [*series.keys, *series.order]
    full_signals = with_series_signals(bars, rule, series, thresholds).select(
        *join_keys, "signal"
    )
    truncated_signals = with_series_signals(
        first_half, rule, series, thresholds
    ).select(*join_keys, F.col("signal").alias("signal_then"))
    return full_signals.join(truncated_signals, join_keys).where(
        "NOT signal <=> signal_then"
    )


def trailing_stop_rule(
    atr_multiple: float = ATR_MULTIPLE, first_bar: int = ATR_PERIOD
) -> SeriesRule:
    """Build a rule that is long in a strong trend while the close stays above a trailing stop, output as `line`.

    The stop trails the close by `atr_multiple` times the ATR. It only tightens, and flips sides when the close crosses
    it. It starts above the close on `first_bar`, once the ATR has warmed up.
    """

    def compute_signals(bars: pd.DataFrame) -> pd.DataFrame:
        closes = bars["close"].tolist()
        stop_distances = (bars["atr"] * atr_multiple).tolist()
        stops = np.full(len(bars), np.nan)
        uptrend_mask = np.zeros(len(bars), bool)
        stop, is_uptrend = np.nan, False
        for i in range(first_bar - 1, len(bars)):
            close = closes[i]
            is_reversal = (
                is_below_scalar(close, stop)
                if is_uptrend
                else is_below_scalar(stop, close)
            )
            is_uptrend ^= is_reversal
            candidate = (
                close - stop_distances[i] if is_uptrend else close + stop_distances[i]
            )
            stop = (
                candidate
                if is_reversal or i < first_bar
                else (max if is_uptrend else min)(candidate, stop)
            )
            stops[i], uptrend_mask[i] = stop, is_uptrend
        return bars.assign(
            signal=uptrend_mask & bars["strong_trend"] & bars["atr"].notna(), line=stops
        )

    return SeriesRule(
        compute_signals, ("close", "atr", "strong_trend"), ["line double"]
    )
