"""Tests that the number of bars per task stays bounded as the dataset grows."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from sparkbars.operators import research, series
from sparkbars.operators.backtests import backtest_signal_rule
from sparkbars.operators.indicators import with_features
from sparkbars.operators.series_rules import trailing_stop_rule
from sparkbars.plans.inputs import load_series
from tests.comparing import assert_same_rows, collect_column, get_executed_plan


def rule_ledger(bars):
    return backtest_signal_rule(bars, trailing_stop_rule()).trades()


def test_series_are_partitioned_by_row_count_regardless_of_shuffle_partitions(
    spark, data_dir, set_conf, monkeypatch
):
    set_conf("spark.sql.shuffle.partitions", 1)
    baseline_df = load_series(spark, data_dir)
    monkeypatch.setattr(series, "ROWS_PER_TASK", 1_000)
    repartitioned_df = load_series(spark, data_dir)
    assert (
        max(
            collect_column(
                repartitioned_df.groupBy(F.spark_partition_id()).count(), "count"
            )
        )
        < baseline_df.count() / 4
    )
    assert_same_rows(repartitioned_df, baseline_df)


@pytest.mark.parametrize(
    "work", [with_features, rule_ledger, research.sweep_settings, research.walk_forward]
)
def test_indicators_and_ledgers_reuse_series_partitioning(
    spark, data_dir, monkeypatch, work
):
    monkeypatch.setattr(series, "ROWS_PER_TASK", 1_000)
    bars = load_series(spark, data_dir)
    (num_partitions,) = re.findall(
        r"Exchange hashpartitioning\(symbol#\d+, (\d+)\)", get_executed_plan(work(bars))
    )
    assert int(num_partitions) >= bars.count() / 1_000
