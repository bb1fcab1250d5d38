"""Helpers for comparing results against DuckDB or pure Python reference implementations."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sparkbars.sources.tables import SCHEMAS

RELATIVE_TOLERANCE = 1e-9
ABSOLUTE_TOLERANCE = 1e-8


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in `data_dir` and return the result."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns and rows, ignoring row order. Doubles are compared with a tolerance; null never equals NaN."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} are not {expected.column_names}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name].cast(actual[name].type)
        if name in float_columns:
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col,
                expected_col,
                RELATIVE_TOLERANCE,
                ABSOLUTE_TOLERANCE,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            differences = [
                pair
                for pair in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if pair[0] != pair[1]
            ]
            raise AssertionError(
                f"{len(differences)} values differ in {name}, such as {differences[:3]}"
            )


def collect_column(df: DataFrame, name: str, *order_by: str) -> list:
    """Collect the values of one column, sorted by `order_by`."""
    return [row[name] for row in (df.orderBy(*order_by) if order_by else df).collect()]


def list_partition_folders(table_folder: Path) -> set[Path]:
    """List every partition folder ever written to a versioned table. New entries show which partitions were rewritten."""
    return set(table_folder.glob("data-*/part=*"))


@contextmanager
def counting_rows(spark: SparkSession) -> Iterator[Counter]:
    """Count the rows `read` from and `written` to files by the block's tasks. The counter is populated on exit."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    counts = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, sc.statusTracker().getJobIdsForGroup(job_group)
    )
    # In a long-running session, skipped stages are the first to be evicted from the status store.
    for stage_id in filter(
        sc.statusTracker().getStageInfo,
        {stage_id for job in jobs for stage_id in job.stageIds},
    ):
        metrics = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        counts.update(read=metrics.inputRecords(), written=metrics.outputRecords())


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
