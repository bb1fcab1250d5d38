"""Registry of all named queries, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sparkbars.plans import (
    indicators,
    ingestion,
    learning,
    performance,
    positions,
    research,
    runs,
    strategies,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: member
    for module in (
        ingestion,
        indicators,
        strategies,
        research,
        positions,
        performance,
        learning,
        runs,
        streams,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
