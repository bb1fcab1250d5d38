from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterator
from datetime import date

import pytest
from pyspark.sql import SparkSession

from sparkbars.session import build_session
from tests import odd_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session with a large UTC offset, since results must not depend on the time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Marquesas",
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small version of every input table, filled with edge-case rows."""
    return odd_tables.write_tables(tmp_path_factory.mktemp("odd"), odd_tables.build())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return odd_tables.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def set_conf(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides a Spark config value for the duration of the test."""
    originals = {}

    def override(name: str, value: object) -> None:
        originals.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, str(value))

    yield override
    for name, value in originals.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def accepted_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write only the edge-case daily bars that a live feed accepts."""
    accepted, last_day = [], {}
    for row in sorted(
        odd_tables.build()["daily_bars"], key=lambda row: (row[-1], row[2], row[0])
    ):
        _, symbol, day, *_, close, volume, _ = row
        if (
            close is not None
            and not math.isnan(close)
            and volume is not None
            and day > last_day.get(symbol, date.min)
        ):
            accepted.append(row)
            last_day[symbol] = day
    return odd_tables.write_tables(
        tmp_path_factory.mktemp("accepted"), {"daily_bars": accepted}
    )
