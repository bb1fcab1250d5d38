"""Arbitrary stateful processing per key, with the map-side reduction that Spark provides only for aggregations."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sized
from itertools import islice
from typing import Any, NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sparkbars.session import clone_session

# One key's rows as a NumPy structured array with one field per column. Null doubles are NaN.
Records = np.ndarray

# A key's new state and its output rows in columnar form.
StateUpdate = tuple[tuple, Mapping[str, Sized]]

# Each input task buffers up to this many Arrow batches and reduces the keys that reach the row threshold within them.
_MAX_BUFFERED_CHUNKS = 3
_MIN_ROWS_TO_REDUCE = 100

# Spark supports initial state only with the RocksDB state store.
_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class InitialState(NamedTuple):
    """A static DataFrame with at most one row per key, and a function converting a row mapping to its initial state."""

    rows: DataFrame
    as_state: Callable[[Mapping[str, Any]], tuple]


def seeding_session(spark: SparkSession) -> SparkSession:
    """Clone the session with the RocksDB state store that `InitialState` requires. Streams on `spark` are unaffected."""
    return clone_session(spark, {_STATE_STORE_SETTING: _ROCKSDB_STORE})


def apply_with_state(
    df: DataFrame,
    key: str,
    reduce: Callable[[Records], Records],
    update: Callable[[Records, tuple | None], StateUpdate],
    state_schema: str,
    output_fields: str,
    initial_state: InitialState | None = None,
) -> DataFrame:
    """Call `update(records, state)` once per key and micro-batch, and emit the key column followed by its output.

    `reduce` drops records that cannot affect the result, and must be safe to apply to any subset of a key's records.
    Each input task applies it to its hot keys before the shuffle to limit skew. Records are shuffled as ordinary rows,
    so Spark's row limit on an Arrow batch also bounds its size in bytes. Rows with a null key are dropped.
    `initial_state` is read only by the query's first batch, and requires `df` to come from `seeding_session`.
    """
    if (
        initial_state
        and df.sparkSession.conf.get(_STATE_STORE_SETTING) != _ROCKSDB_STORE
    ):
        raise ValueError(
            "a stream that starts from stored state must be read through seeding_session"
        )
    key_field = f"{key} {df.schema[key].dataType.simpleString()}"
    value_columns = [name for name in df.columns if name != key]

    def to_records(pdf: pd.DataFrame) -> Records:
        return np.asarray(
            np.rec.fromarrays(
                [pdf[name].to_numpy() for name in value_columns], names=value_columns
            )
        )

    def reduce_hot_keys(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        while buffered := list(islice(chunks, _MAX_BUFFERED_CHUNKS)):
            pdf = pd.concat(buffered, ignore_index=True)
            codes, keys = pd.factorize(pdf[key])
            is_hot = np.bincount(codes) >= _MIN_ROWS_TO_REDUCE
            if not is_hot.all():
                yield pdf[~is_hot[codes]]
            if is_hot.any():
                records = to_records(pdf)
                reduced = [
                    reduce(records[codes == code]) for code in np.flatnonzero(is_hot)
                ]
                row_keys = keys[is_hot].repeat(list(map(len, reduced)))
                yield pd.DataFrame(np.concatenate(reduced)).assign(**{key: row_keys})[
                    pdf.columns
                ]

    def process_group(
        group_key: tuple,
        chunks: Iterator[pd.DataFrame],
        state: tuple | None,
        save_state: Callable[[tuple], None],
    ) -> Iterator[pd.DataFrame]:
        reduced = []
        for chunk in chunks:
            reduced = [reduce(np.concatenate([*reduced, to_records(chunk)]))]
        new_state, columns = update(reduced[0], state)
        if new_state is not state:
            save_state(new_state)
        if any(map(len, columns.values())):
            yield pd.DataFrame({key: group_key[0], **columns})

    def process_with_group_state(
        group_key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        return process_group(group_key, chunks, state.getOption, state.update)

    grouped = (
        df.where(F.isnotnull(key))
        .mapInPandas(reduce_hot_keys, df.schema.toNullable())
        .groupBy(key)
    )
    output_schema = f"{key_field}, {output_fields}"
    if not initial_state:
        return grouped.applyInPandasWithState(
            process_with_group_state,
            output_schema,
            state_schema,
            "append",
            GroupStateTimeout.NoTimeout,
        )
    processor = _KeyedStateProcessor(
        process_group, initial_state.as_state, state_schema
    )
    return grouped.transformWithStateInPandas(
        processor, output_schema, "Append", "None", initial_state.rows.groupBy(key)
    )


class _KeyedStateProcessor(StatefulProcessor):
    """Maintains one value state per key, optionally initialized before the key's first rows are processed."""

    def __init__(
        self,
        process_group: Callable[..., Iterator[pd.DataFrame]],
        as_state: Callable,
        state_schema: str,
    ) -> None:
        self._advance = process_group
        self._as_state = as_state
        self._fields = state_schema

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._state = handle.getValueState("state", self._fields)

    def handleInitialState(
        self, key: tuple, initialState: pd.DataFrame, timerValues: object
    ) -> None:
        self._state.update(self._as_state(initialState.iloc[0]))

    def handleInputRows(
        self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: object
    ) -> Iterator[pd.DataFrame]:
        return self._advance(key, rows, self._state.get(), self._state.update)
