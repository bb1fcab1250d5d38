"""Tests that skew handling distributes hot keys evenly without changing results."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkbars.ml import dataset
from sparkbars.operators import positions, sizing, ticks
from sparkbars.operators.joins import lookup_side, salted_join
from sparkbars.operators.series import Series
from sparkbars.operators.slicing import (
    Slices,
    running_max,
    running_min,
    running_sum,
    with_preceding_aggregates,
)
from sparkbars.plans.sql import load_query_sql
from sparkbars.sources.tables import load_table
from tests.builders import table
from tests.comparing import assert_same_rows, collect_column, run_sql

EVENT_SERIES = Series(("key",), ("moment", "id"))


@pytest.fixture(scope="module")
def events(spark):
    """Build skewed events: about half have key 0, and about half of those share one `moment` value."""
    rng = random.Random(3)
    rows = []
    for event_id in range(6_000):
        key = rng.choice([0, rng.randrange(300)])
        event_time = rng.choice([50, rng.randrange(100)])
        rows.append((key, event_time, event_id, rng.choice([None, event_id % 97])))
    return table(spark, rows, "key int, moment int, id bigint, value bigint")


def test_slices_are_contiguous_and_balanced(events):
    sliced = Slices.plan(events, EVENT_SERIES, min_slice_rows=200).assign(events)
    assert max(collect_column(sliced.groupBy("key", "slice").count(), "count")) < 500
    slice_ids = collect_column(sliced.where("key = 0"), "slice", *EVENT_SERIES.order)
    assert slice_ids == sorted(slice_ids)
    assert set(slice_ids) == set(range(slice_ids[-1] + 1))


@pytest.mark.parametrize(
    ("partitions", "min_slice_rows"), [(8, 10_000), (8, 100), (160, 2)]
)
def test_sliced_running_aggregates_match_single_window(
    events, set_conf, partitions, min_slice_rows
):
    value = F.col("value")
    expected = events.withColumns(
        {f.__name__: f(value).over(EVENT_SERIES.earlier) for f in (F.sum, F.min, F.max)}
    ).toArrow()
    set_conf("spark.sql.shuffle.partitions", partitions)
    aggregates = {
        "sum": running_sum(value),
        "min": running_min(value),
        "max": running_max(value),
    }
    assert_same_rows(
        with_preceding_aggregates(events, EVENT_SERIES, aggregates, min_slice_rows),
        expected,
    )


def test_tick_indicators_are_correct_across_slices(spark, odd_dir):
    result = ticks.running_indicators(
        load_table(spark, odd_dir, "ticks"), min_slice_rows=5
    )
    assert_same_rows(result, run_sql(load_query_sql("tick_indicators"), odd_dir))


def test_level_breaches_are_correct_across_slices(spark, odd_dir):
    holdings_df = load_table(spark, odd_dir, "holdings")
    ticks_df = load_table(spark, odd_dir, "ticks")
    result = positions.find_first_level_breaches(
        holdings_df, ticks_df, min_slice_rows=5
    )
    assert_same_rows(result, run_sql(load_query_sql("intraday_stop_hits"), odd_dir))


def test_fold_assignments_are_correct_across_slices(spark):
    folds = dataset.with_folds(spark.range(20), ["id"], min_slice_rows=3)
    assert collect_column(folds, "row_no", "id") == list(range(20))
    assert collect_column(folds, "fold_train_rows", "id") == [None] * 5 + sorted(
        [5, 8, 11, 14, 17] * 3
    )


def test_salted_join_distributes_hot_key_and_matches_unsalted_join(spark, events):
    names = spark.range(200).select(
        F.col("id").cast("int").alias("key"), F.hex("id").alias("name")
    )
    joined = salted_join(events, names, ["key"], ["id"], rows_per_salt=50)
    assert_same_rows(joined, events.join(names, "key"))
    assert (
        max(collect_column(joined.groupBy(F.spark_partition_id()).count(), "count"))
        < joined.count() / 4
    )


@pytest.mark.parametrize(
    ("max_rows", "strategy"),
    [(1_000, "BroadcastHashJoin"), (10, "SortMergeJoin(skew=true)")],
)
def test_lookup_uses_broadcast_or_skew_join_depending_on_size(
    events, set_conf, max_rows, strategy
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionFactor", 2)
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    joined = events.repartition(8).join(
        lookup_side(events.groupBy("key").count(), max_rows), "key", "left"
    )
    assert len(joined.collect()) == events.count()
    assert strategy in joined._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("worst", [-0.05, -0.6])
def test_aggregating_hot_account_trades_preserves_kelly_fraction(spark, worst):
    returns = np.append(
        np.random.default_rng(5).normal(0.004, 0.02, 60_000).clip(-0.05), worst
    )
    low, high = 0.0, -1 / worst
    for _ in range(80):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if (returns / (1 + mid * returns)).sum() > 0 else (low, mid)
        )

    constant_columns = {
        "account_id": F.lit(1),
        "side": F.lit("long"),
        "entry_price": F.lit(1.0),
        "exit_date": F.now(),
    }
    trades = table(
        spark, [(1 + ret,) for ret in returns], "exit_price double"
    ).withColumns(constant_columns)
    assert sizing.kelly_stakes(trades).first().kelly == pytest.approx(low, rel=1e-9)
