"""Test that as-of joins and valuations match reference results regardless of partitioning."""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from sparkbars.cli import main
from sparkbars.functions.clock import DAY, HOUR, MINUTE
from sparkbars.operators import valuation
from sparkbars.operators.as_of import as_of_join
from sparkbars.operators.series import Series
from sparkbars.plans.inputs import load_series
from sparkbars.plans.sql import load_query_sql
from sparkbars.sources.stored_table import read_versioned_table
from sparkbars.sources.tables import SCHEMAS, load_table
from tests.builders import table
from tests.comparing import assert_same_rows, collect_column, run_sql
from tests.odd_tables import write_tables

MIDNIGHT = datetime(2024, 9, 13, tzinfo=UTC)
VERSION_SERIES = Series(("key",), ("since", "number"))
QUOTE_FIELDS = "symbol string, quoted_at timestamp, tick_id bigint, price double"
VALUATION_TIME_FIELDS = "account_id bigint, valued_at timestamp"


def at_minute(minutes):
    return MIDNIGHT + minutes * MINUTE


@pytest.mark.parametrize(
    ("bucket", "max_age"), [(MINUTE, None), (HOUR, 20 * MINUTE), (1000 * DAY, None)]
)
def test_as_of_join_matches_brute_force_lookup(spark, bucket, max_age):
    rng = random.Random(1)

    def random_key_and_time():
        return rng.choice([None, 0, 0, rng.randrange(30)]), rng.choice(
            [None, *[at_minute(rng.randrange(900) / 2)] * 20]
        )

    versions = [
        (*random_key_and_time(), version_number, rng.random())
        for version_number in range(1500)
    ]
    rows = [(row_id, *random_key_and_time(), "extra") for row_id in range(600)] * 2

    def find_value_as_of(key, time):
        candidates = [
            version
            for version in versions
            if None not in (key, time, version[1])
            and version[0] == key
            and version[1] <= time
        ]
        latest = max(candidates, default=None)
        return (
            latest[3]
            if latest and (max_age is None or time - latest[1] <= max_age)
            else None
        )

    joined_df = as_of_join(
        table(spark, rows, "id int, key int, time timestamp, row string"),
        "time",
        table(
            spark, versions * 2, "key int, since timestamp, number int, value double"
        ),
        VERSION_SERIES,
        "version",
        max_age,
        bucket,
        min_slice_rows=20,
    )
    assert joined_df.columns == ["id", "key", "time", "row", "version"]
    actual = joined_df.select("id", "version.value").orderBy("id").collect()
    assert actual == [
        (row_id, find_value_as_of(key, time))
        for row_id, key, time, _ in sorted(rows, key=lambda row: row[0])
    ]


@pytest.mark.parametrize("content", ["id", "map('all rows', 'equal') AS tags"])
def test_as_of_join_spreads_skewed_key_and_timestamp_across_partitions(
    spark, set_conf, content
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    skewed_df = (
        spark.range(6000)
        .selectExpr(content)
        .withColumns({"key": F.lit(0), "time": F.lit(at_minute(5))})
    )
    versions_df = table(
        spark,
        [(0, at_minute(i), i) for i in range(9)],
        "key int, since timestamp, number int",
    )
    joined_df = as_of_join(
        skewed_df, "time", versions_df, VERSION_SERIES, "version", min_slice_rows=100
    )
    partition_counts = (
        joined_df.groupBy(F.spark_partition_id(), "version.number").count().collect()
    )
    assert {version_number for _, version_number, _ in partition_counts} == {5} and max(
        count for *_, count in partition_counts
    ) < 6000 / 3
    assert sum(count for *_, count in partition_counts) == 6000


def test_range_totals_match_naive_sums_without_precision_loss_after_large_value(spark):
    rng = random.Random(2)
    ranges = [
        (rng.randrange(2), *sorted(rng.sample(range(140), 2)), rng.randrange(99) / 4)
        for _ in range(60)
    ]
    ranges += [(2, 0, 128, 0.25), (2, 3, 4, 1e300)]
    totals_df = valuation.range_totals(
        table(spark, ranges, "key int, first long, end long, v double"), ["key"], ["v"]
    )
    expected = {}
    for key, start, end, value in ranges:
        for position in range(start, end):
            expected[key, position] = expected.get((key, position), 0) + value
    assert {
        (key, position): total for key, position, total in totals_df.collect()
    } == expected


def test_valuations_match_reference_sql_with_small_slices(spark, odd_dir):
    trades_df, ticks_df = (
        load_table(spark, odd_dir, name) for name in ("trades", "ticks")
    )
    quotes_df = valuation.market_quotes(ticks_df, load_series(spark, odd_dir))
    valuation_times_df = valuation.entry_and_hourly_valuation_times(trades_df, ticks_df)
    valuations_df = valuation.value_open_trades(
        trades_df, quotes_df, valuation_times_df, min_slice_rows=10
    )
    assert_same_rows(
        valuations_df, run_sql(load_query_sql("open_trades_as_of"), odd_dir)
    )


def test_high_volume_account_avoids_price_lookup_per_trade_and_valuation_time(
    spark, monkeypatch
):
    join_input_counts = []

    def spy_as_of_join(df, *args, **kwargs):
        join_input_counts.append(df.count())
        return as_of_join(df, *args, **kwargs)

    monkeypatch.setattr(valuation, "as_of_join", spy_as_of_join)
    rows = [
        (i, 1, f"S{i}", "long", at_minute(i / 4), None, 1.0, None, 1)
        for i in range(5000)
    ]
    trades_df = table(spark, rows, SCHEMAS["trades"])
    quotes_df = table(
        spark, [(f"S{i}", MIDNIGHT, None, 3.0) for i in range(5000)], QUOTE_FIELDS
    )
    valuations_df = valuation.value_open_trades(
        trades_df, quotes_df, trades_df.withColumnRenamed("entry_date", "valued_at")
    )
    assert collect_column(valuations_df, "unrealized_pnl", "valued_at") == [
        2.0 * count for count in range(1, 5001)
    ]
    assert join_input_counts == [5000]


def test_value_trades_cli_matches_hand_computed_values_at_custom_times(spark, tmp_path):
    previous_day = MIDNIGHT.date() - timedelta(days=1)
    ticks = [(2, 0, 12.0), (1, 0, 11.0), (3, 30, 15.0)]
    tables = {
        "daily_bars": [
            (bar_id, symbol, previous_day, 1.0, 1.0, 1.0, 10.0, 1, MIDNIGHT)
            for bar_id, symbol in enumerate("AB")
        ],
        "ticks": [
            (tick_id, "A", at_minute(minute), price, 1, at_minute(999))
            for tick_id, minute, price in ticks
        ],
        "trades": [
            (1, 7, "A", "long", at_minute(-60), at_minute(40), 9.0, 20.0, 10),
            (2, 7, "B", "Long", at_minute(0), None, 8.0, None, 5),
            (3, 7, "unknown", "long", at_minute(20), at_minute(10), 1.0, 1.0, 1),
        ],
    }
    valuation_times = [
        (7, at_minute(minute)) for minute in (-61, -1, 0, 0, 30, 40, 500)
    ] + [(8, at_minute(0)), (7, None), (None, at_minute(0))]
    table(spark, valuation_times, VALUATION_TIME_FIELDS).write.parquet(
        f"{tmp_path}/moments"
    )
    options = ["--moments", f"{tmp_path}/moments"]
    main(
        [
            "value-trades",
            "--data-dir",
            write_tables(tmp_path, tables),
            "--output",
            str(tmp_path),
            *options,
        ]
    )
    valuations_df = (
        read_versioned_table(spark, f"{tmp_path}/valuations")
        .orderBy("valued_at")
        .select(*valuation.VALUATION_COLUMNS)
    )
    assert valuations_df.collect() == [
        (1, 1, 0, 0),
        (2, 0, 70, 20),
        (2, 0, 100, 50),
        (1, 0, -50, -10),
        (1, 0, -50, -10),
    ]
