"""Check correlated symbol pairs and groups against a full correlation matrix."""

from __future__ import annotations

import random
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkbars.operators.components import find_connected_components
from sparkbars.operators.correlation import (
    CorrelationSearch,
    build_exhaustive_tiles,
    find_correlated_pairs,
    find_correlated_groups,
)
from tests.builders import make_multi_symbol_bars, table

SEARCH_CONFIG = CorrelationSearch(lookback=80, min_returns=40, block_size=16)


@pytest.fixture(scope="module")
def returns():
    """Generate returns: a third of the symbols track one fund, some form a correlated chain, and the rest are noise."""
    rng = np.random.default_rng(2)
    fund = rng.normal(size=80)
    noise = rng.normal(size=(80, 80))
    pct_returns = {f"COPY{i}": fund + 0.01 * (i % 2) * noise[i] for i in range(30)}
    pct_returns |= {f"CHAIN{i}": noise[i : i + 10].sum(axis=0) / 3 for i in range(20)}
    pct_returns |= {f"Ñoise{i}": noise[i] for i in range(40, 80)}
    return {symbol: values / 100 for symbol, values in sorted(pct_returns.items())}


@pytest.fixture(scope="module")
def bars(spark, returns):
    closes = {
        symbol: [7.0, 3.0, 100.0, *(100 * np.cumprod(1 + values))]
        for symbol, values in returns.items()
    }
    return make_multi_symbol_bars(
        spark, closes | {"FLAT": [5.0] * 83, "DELISTED": closes["COPY0"][:30]}
    )


@pytest.fixture(scope="module")
def true_pairs(returns):
    symbols = list(returns)
    matrix = np.corrcoef(list(returns.values()))
    return {
        (symbols[a], symbols[b]): matrix[a, b]
        for a, b in zip(*np.nonzero(np.triu(matrix, 1) >= SEARCH_CONFIG.threshold))
    }


def test_lsh_has_high_recall_without_duplicates_or_false_positives(bars, true_pairs):
    rows = find_correlated_pairs(bars, SEARCH_CONFIG).collect()
    actual = {(row.symbol_a, row.symbol_b): row.correlation for row in rows}
    assert len(actual) == len(rows)
    assert actual == pytest.approx({pair: true_pairs[pair] for pair in actual})
    borderline = [
        pair for pair, correlation in true_pairs.items() if correlation < 0.95
    ]
    assert sum(pair in actual for pair in borderline) >= 0.95 * len(borderline) > 0


def test_groups_are_connected_components_of_correlated_pairs(bars, returns, true_pairs):
    groups = {symbol: {symbol} for symbol in returns}
    for symbol_a, symbol_b in true_pairs:
        merged = groups[symbol_a] | groups[symbol_b]
        groups.update(dict.fromkeys(merged, merged))
    degrees = {symbol: sum(symbol in pair for pair in true_pairs) for symbol in groups}
    expected = [
        (symbol, min(group), len(group), degrees[symbol])
        for symbol, group in groups.items()
    ]
    assert (
        find_correlated_groups(bars, SEARCH_CONFIG).orderBy("symbol").collect()
        == expected
    )


def test_tiling_prunes_cross_sector_blocks_without_missing_pairs(spark):
    """Use twelve sector clusters, plus a few symbols interpolated between two of them."""
    rng = np.random.default_rng(5)
    sectors = rng.normal(size=(12, 80))
    interpolated = np.linspace(sectors[0], sectors[1], 15)
    points = np.vstack(
        [sectors.repeat(30, axis=0) + 0.45 * rng.normal(size=(360, 80)), interpolated]
    )
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    vectors_df = table(
        spark,
        list(enumerate(point.tobytes() for point in points)),
        "symbol int, vector binary",
    )

    tiles = (
        build_exhaustive_tiles(vectors_df, SEARCH_CONFIG)
        .agg(F.collect_set("symbol"))
        .collect()
    )
    n_blocks = len({tile.high_block for tile in tiles})
    assert len(tiles) < n_blocks * (n_blocks + 1) / 2 / 3
    candidate_pairs = {
        (a, b) for *_, symbols in tiles for a in symbols for b in symbols
    }
    assert candidate_pairs >= set(
        zip(*np.nonzero(points @ points.T >= SEARCH_CONFIG.threshold))
    )


def test_connected_components_label_long_chains_with_min_node(spark):
    nodes = random.Random(4).sample(range(200), 200)
    chains = (nodes[:150], nodes[150:])
    edges_df = table(
        spark,
        [edge for chain in chains for edge in pairwise([chain[0], *chain])],
        "one int, other int",
    )
    expected = {
        node: min(chain) for chain in chains for node in chain if node != min(chain)
    }
    assert sorted(find_connected_components(edges_df).collect()) == sorted(
        expected.items()
    )
