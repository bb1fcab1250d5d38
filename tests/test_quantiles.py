"""Tests that approximate quantiles are observed values within the rank error tolerance."""

from __future__ import annotations

import numpy as np
import pytest
from sparkbars.operators.indicators import FEATURES
from sparkbars.operators.quantiles import percentile_name
from sparkbars.operators.ticks import RETURN_PERCENTILES, return_quantiles
from sparkbars.plans.learning import approx_feature_quantiles
from sparkbars.sources.tables import load_table
from tests.comparing import run_sql

INTRADAY_RETURNS_SQL = """
    SELECT symbol, price / lag(price) OVER day - 1 AS ret
    FROM (SELECT DISTINCT * FROM ticks WHERE price > 0 AND volume IS NOT NULL)
    WINDOW day AS (PARTITION BY symbol, epoch_us(ts) // 86400000000 ORDER BY ts, tick_id)
"""


def assert_rank_error_within_tolerance(row, values, percentiles):
    values, tolerance = np.sort(values), 0.002 * len(values) + 1
    for percentile in percentiles:
        ranks = (
            np.flatnonzero(
                np.isclose(
                    values, row[percentile_name(percentile)], rtol=1e-9, atol=1e-12
                )
            )
            + 1
        )
        assert np.abs(ranks - percentile / 100 * len(values)).min() <= tolerance


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_tick_return_quantiles(spark, request, tables):
    folder = request.getfixturevalue(tables)
    returns = (
        run_sql(INTRADAY_RETURNS_SQL, folder)
        .to_pandas()
        .dropna()
        .groupby("symbol")["ret"]
    )
    rows = return_quantiles(
        load_table(spark, folder, "ticks"), min_slice_rows=50
    ).collect()
    assert {row.symbol: row.periods for row in rows} == returns.size().to_dict()
    for row in rows:
        assert_rank_error_within_tolerance(
            row, returns.get_group(row.symbol), RETURN_PERCENTILES
        )
