"""Builders for test input DataFrames."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sparkbars.operators.bars import number_bars

FIRST_DAY = date(2001, 1, 1)
BAR_FIELDS = (
    "symbol string, bar_date date, high double, low double, close double, volume bigint"
)


def table(spark: SparkSession, rows: Sequence[Sequence], schema_ddl: str) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def day(offset: int) -> date:
    return FIRST_DAY + timedelta(days=offset)


def make_bars(
    spark: SparkSession,
    closes: Sequence[float],
    highs: Sequence[float | None] | None = None,
    lows: Sequence[float | None] | None = None,
    volumes: Sequence[int] | None = None,
) -> DataFrame:
    """Build numbered daily bars for one symbol. Highs and lows default to the closes."""
    values = zip(highs or closes, lows or closes, closes, volumes or [1] * len(closes))
    return number_bars(
        table(
            spark,
            [("S", day(offset), *bar) for offset, bar in enumerate(values)],
            BAR_FIELDS,
        )
    )


def make_multi_symbol_bars(
    spark: SparkSession, closes: dict[str, Sequence[float]]
) -> DataFrame:
    """Build numbered daily bars for several symbols that all start on the same day."""
    rows = [
        (symbol, day(offset), close, close, close, 1)
        for symbol, series in closes.items()
        for offset, close in enumerate(series)
    ]
    return number_bars(table(spark, rows, BAR_FIELDS))
