"""Find symbols with correlated daily returns.

Each symbol is represented as a mean-centred unit vector, so correlation reduces to a dot product. Vectors are compared
by matrix multiplication in tiles of bounded size, and each tile only emits results that pass the threshold.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from sparkbars.operators import indicators
from sparkbars.operators.components import find_connected_components
from sparkbars.operators.joins import lookup_side
from sparkbars.operators.series import DAILY
from sparkbars.settings import BARS_PER_YEAR
from sparkbars.sources.scratch import checkpoint_reliably

_BUCKET_SIZE = 512
_MIN_HASH_BITS = 2
_MAX_CELLS = 1_024
_SAMPLE_PER_CELL = 32
_KMEANS_ITERATIONS = 8
_MAX_QUANTIZED_VALUE = 127

# Safety margin on the pruning bounds, well above their floating-point error.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class CorrelationSearch:
    """Match criteria and tuning parameters for a correlation search.

    A symbol needs at least `min_returns` returns in the market's last `lookback` trading dates. `miss_rate` is the
    false negative rate of hashing for a pair exactly at `threshold`; it is lower for more correlated pairs. Each tile
    compares two blocks of about `block_size` symbols.
    """

    threshold: float = 0.8
    lookback: int = BARS_PER_YEAR
    min_returns: int = BARS_PER_YEAR // 2
    miss_rate: float = 0.002
    block_size: int = 4_096
    seed: int = 42


DEFAULT_SEARCH = CorrelationSearch()


def build_return_vectors(
    bars: DataFrame, config: CorrelationSearch = DEFAULT_SEARCH
) -> DataFrame:
    """Encode each eligible symbol's returns as a centred unit `vector` of packed doubles, using 0 for missing ones."""
    # A symbol's rows in the market's last N dates are always among its own last N, so one pass over the bars is enough.
    daily_returns = F.collect_list(
        F.struct(F.unix_date("bar_date").alias("day"), "return_1d")
    )
    recent_returns = checkpoint_reliably(
        indicators.add_indicators(bars, DAILY, indicators.returns(1))
        .groupBy("symbol")
        .agg(
            F.slice(F.sort_array(daily_returns, asc=False), 1, config.lookback).alias(
                "steps"
            )
        )
    )
    days = recent_returns.select(F.explode("steps.day").alias("day")).distinct()
    calendar = np.sort(
        [day for (day,) in days.orderBy(F.desc("day")).limit(config.lookback).collect()]
    )

    @F.pandas_udf("binary")
    def to_unit_vector(days: pd.Series, returns: pd.Series) -> pd.Series:
        vectors = np.zeros((len(days), len(calendar)))
        row_indices = np.arange(len(days)).repeat(days.map(len))
        vectors[row_indices, calendar.searchsorted(np.concatenate(days.values))] = (
            np.concatenate(returns.values)
        )
        has_variance = np.ptp(vectors, axis=1) > 0
        vectors -= vectors.mean(axis=1, keepdims=True)
        return pd.Series(
            [
                (row / np.linalg.norm(row)).tobytes() if ok else None
                for row, ok in zip(vectors, has_variance)
            ]
        )

    first_day = int(min(calendar, default=0))
    valid_returns = F.filter(
        "steps", lambda x: (x["day"] >= first_day) & x["return_1d"].isNotNull()
    )
    return (
        recent_returns.withColumn("known", valid_returns)
        .where(F.array_size("known") >= config.min_returns)
        .select(
            "symbol",
            to_unit_vector.asNondeterministic()("known.day", "known.return_1d").alias(
                "vector"
            ),
        )
        .dropna()
    )


def find_correlated_pairs(
    bars: DataFrame, config: CorrelationSearch = DEFAULT_SEARCH
) -> DataFrame:
    """Return nearly all distinct pairs at or above the threshold, with their exact correlations.

    Uses random-hyperplane locality-sensitive hashing (Charikar, STOC 2002), comparing only symbols that share a bucket
    in some band. Bits per band grow with the symbol count to keep buckets small, and `miss_rate` determines the number
    of bands. Candidates come from int8-quantized vectors, with a margin for that error, and are then verified exactly.
    """
    vectors = checkpoint_reliably(build_return_vectors(bars, config))
    num_bits = max(_MIN_HASH_BITS, (vectors.count() // _BUCKET_SIZE).bit_length())
    collision_prob = (1 - math.acos(config.threshold) / math.pi) ** num_bits
    num_bands = (
        math.ceil(math.log(config.miss_rate) / math.log1p(-collision_prob))
        if collision_prob < 1
        else 1
    )

    @F.pandas_udf("buckets array<bigint>, code binary, error float")
    def build_sketch(packed: pd.Series) -> pd.DataFrame:
        matrix = _unpack_vectors(packed)
        hyperplanes = np.random.default_rng(config.seed).standard_normal(
            (matrix.shape[1], num_bands * num_bits)
        )
        buckets = (matrix @ hyperplanes > 0).reshape(-1, num_bands, num_bits) @ (
            1 << np.arange(num_bits)
        )
        codes = np.rint(
            matrix * (_MAX_QUANTIZED_VALUE / np.abs(matrix).max(axis=1, keepdims=True))
        ).astype(np.int8)
        errors = np.linalg.norm(matrix - _normalize_rows(codes), axis=1)
        return pd.DataFrame(
            {
                "buckets": list(buckets),
                "code": [code.tobytes() for code in codes],
                "error": errors,
            }
        )

    def find_candidates(tile: pd.DataFrame) -> pd.DataFrame:
        # The error in a dot product is at most the sum of the two vectors' quantization errors.
        threshold = config.threshold - 2 * float(tile["error"].max()) - _TOLERANCE
        left, right = _find_tile_pairs(
            tile, _normalize_rows(_unpack_vectors(tile["code"], np.int8)), threshold
        )
        symbols = tile["symbol"].to_numpy()
        return pd.DataFrame({"one": symbols[left], "other": symbols[right]})

    @F.pandas_udf("double")
    def correlate(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series(
            np.minimum(
                np.einsum("ij,ij->i", _unpack_vectors(left), _unpack_vectors(right)),
                1.0,
            )
        )

    hashed = checkpoint_reliably(
        vectors.select("symbol", build_sketch("vector").alias("sketch")).select(
            "symbol", "sketch.*"
        )
    )
    members = hashed.select(
        "symbol", "code", "error", F.posexplode("buckets").alias("band", "bucket")
    )
    block_counts = members.groupBy("band", "bucket").agg(
        F.ceil(F.count("*") / config.block_size).alias("blocks")
    )
    with_counts = members.join(
        lookup_side(block_counts.where("blocks > 1")), ["band", "bucket"], "left"
    ).fillna(1, "blocks")
    with_blocks = with_counts.withColumn(
        "block", F.pmod(F.xxhash64("symbol"), "blocks")
    )
    tiles = _group_into_tiles(
        with_blocks, F.sequence(F.lit(0), F.col("blocks") - 1), "band", "bucket"
    )
    pairs = (
        tiles.applyInPandas(find_candidates, "one string, other string")
        .selectExpr("least(one, other) AS symbol_a", "greatest(one, other) AS symbol_b")
        .distinct()
        .join(vectors.toDF("symbol_a", "vector_a"), "symbol_a")
        .join(vectors.toDF("symbol_b", "vector_b"), "symbol_b")
        .select(
            "symbol_a",
            "symbol_b",
            correlate.asNondeterministic()("vector_a", "vector_b").alias("correlation"),
        )
    )
    return pairs.where(F.col("correlation") >= config.threshold)


def find_correlated_groups(
    bars: DataFrame, config: CorrelationSearch = DEFAULT_SEARCH
) -> DataFrame:
    """Return each eligible symbol's connected component in the correlation graph, its size, and the symbol's degree.

    This needs every pair, which hashing cannot guarantee, so it uses `build_exhaustive_tiles`. However many pairs a
    tile finds, it emits at most one row per symbol, with its partner count and an edge to its local component's root.
    """
    vectors = checkpoint_reliably(build_return_vectors(bars, config))

    def find_local_components(tile: pd.DataFrame) -> pd.DataFrame:
        left, right = _find_tile_pairs(
            tile, _unpack_vectors(tile["vector"]), config.threshold
        )
        symbols = tile["symbol"].to_numpy()
        degrees = np.bincount(left, minlength=len(tile)) + np.bincount(
            right, minlength=len(tile)
        )
        local_roots = symbols[_local_component_roots(len(tile), left, right)]
        return pd.DataFrame(
            {"symbol": symbols, "link": local_roots, "partners": degrees}
        )[degrees > 0]

    tiles = build_exhaustive_tiles(vectors, config)
    edges = checkpoint_reliably(
        tiles.applyInPandas(
            find_local_components, "symbol string, link string, partners bigint"
        )
    )
    roots = find_connected_components(edges.select("symbol", "link")).toDF(
        "symbol", "group_symbol"
    )
    group_sizes = roots.groupBy("group_symbol").agg(
        (F.count("*") + 1).alias("group_size")
    )
    return (
        vectors.join(roots, "symbol", "left")
        .join(
            edges.groupBy("symbol").agg(F.sum("partners").alias("partners")),
            "symbol",
            "left",
        )
        .withColumn("group_symbol", F.coalesce("group_symbol", "symbol"))
        .join(lookup_side(group_sizes), "group_symbol", "left")
        .fillna({"group_size": 1, "partners": 0})
        .select("symbol", "group_symbol", "group_size", "partners")
    )


def build_exhaustive_tiles(
    vectors: DataFrame, config: CorrelationSearch = DEFAULT_SEARCH
) -> GroupedData:
    """Group vectors into block pairs so that every symbol pair at or above the threshold is compared exactly once.

    Each symbol is assigned to the Voronoi cell of its nearest centroid. The threshold bounds the distance between
    matching vectors, so if they are in different cells, one is within half that distance of its cell's border. The
    remaining symbols form the cell cores, and different cores need not be compared. How well the market clusters into
    sectors affects how much work is pruned, but not the result.
    """
    centroids = _fit_centroids(vectors, config)
    border_margin = math.sqrt(2 - 2 * config.threshold) / 2 + _TOLERANCE

    @F.pandas_udf("int")
    def assign_core_cell(packed: pd.Series) -> pd.Series:
        similarity = _unpack_vectors(packed) @ centroids.T
        cells = similarity.argmax(axis=1)
        centroid_distances = (
            np.sqrt(np.maximum(2 - 2 * centroids @ centroids.T, 0)) + _TOLERANCE
        )
        near_borders = (
            similarity.max(axis=1, keepdims=True) - similarity
            <= border_margin * centroid_distances[cells]
        )
        return pd.Series(np.where(near_borders.sum(axis=1) == 1, cells, -1))

    with_cells = checkpoint_reliably(
        vectors.withColumn("cell", assign_core_cell("vector"))
    )
    cell_sizes = dict(with_cells.groupBy("cell").count().collect())

    # Border blocks come first. Small cores share a block; a large core spans several, all compared with each other.
    num_border_blocks = math.ceil(cell_sizes.pop(-1, 0) / config.block_size)
    layout = [(-1, 0, num_border_blocks)]
    total_blocks = num_border_blocks
    free_capacity = 0
    for cell, size in sorted(cell_sizes.items()):
        if size > free_capacity:
            first_block = total_blocks
            num_blocks = math.ceil(size / config.block_size)
            total_blocks = total_blocks + num_blocks
            free_capacity = config.block_size
        layout.append((cell, first_block, num_blocks))
        free_capacity -= size
    layout = vectors.sparkSession.createDataFrame(
        layout, "cell int, first_block int, blocks int"
    )

    def block_range(start: Column, length: Column) -> Column:
        return F.slice(F.sequence(start, start + length), 1, length)

    with_blocks = with_cells.join(F.broadcast(layout), "cell")
    with_blocks = with_blocks.withColumn(
        "block", F.col("first_block") + F.pmod(F.xxhash64("symbol"), "blocks")
    )
    nearby_blocks = F.concat(
        block_range(F.lit(0), F.lit(num_border_blocks)),
        block_range(F.col("first_block"), F.col("blocks")),
    )
    return _group_into_tiles(
        with_blocks,
        F.when(F.col("cell") < 0, block_range(F.lit(0), F.lit(total_blocks))).otherwise(
            nearby_blocks
        ),
    )


def _fit_centroids(vectors: DataFrame, config: CorrelationSearch) -> np.ndarray:
    """Fit unit-length centroids to a bounded sample using spherical k-means with farthest-point initialization."""
    sample = (
        vectors.orderBy(F.xxhash64(F.lit(config.seed), "symbol"))
        .limit(_MAX_CELLS * _SAMPLE_PER_CELL)
        .toArrow()
    )
    if not len(sample):
        return np.zeros((0, config.lookback))
    points = _unpack_vectors(sample["vector"].to_pandas())
    centroids, similarity = [points[0]], points @ points[0]
    # Centroids that are too close together would split a sector into two cells with empty cores.
    while (
        len(centroids) < min(_MAX_CELLS, 4 * math.sqrt(len(points)))
        and similarity.min() < config.threshold**3
    ):
        centroids.append(points[similarity.argmin()])
        similarity = np.maximum(similarity, points @ centroids[-1])
    for _ in range(_KMEANS_ITERATIONS):
        cells = np.concatenate(
            [
                (chunk @ np.transpose(centroids)).argmax(axis=1)
                for chunk in np.array_split(points, 16)
            ]
        )
        sums = pd.DataFrame(points).groupby(cells).sum().to_numpy()
        centroids = _normalize_rows(sums[np.abs(sums).max(axis=1) > 0])
    return centroids


def _group_into_tiles(
    members: DataFrame, paired_blocks: Column, *bucket_keys: str
) -> GroupedData:
    """Replicate each row once per entry in `paired_blocks`, then group by bucket and unordered block pair."""
    replicated = members.withColumn("opposite", F.explode(paired_blocks))
    tile_keys = {
        "low_block": F.least("block", "opposite"),
        "high_block": F.greatest("block", "opposite"),
    }
    return (
        replicated.withColumns(tile_keys)
        .drop("blocks", "opposite")
        .groupBy(*bucket_keys, *tile_keys)
    )


def _find_tile_pairs(
    tile: pd.DataFrame, matrix: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the tile's distinct pairs whose `matrix` rows have a dot product >= `threshold`."""
    low_indices, high_indices = (
        np.flatnonzero(tile["block"] == tile[key])
        for key in ("low_block", "high_block")
    )
    is_match = matrix[low_indices] @ matrix[high_indices].T >= threshold
    if tile["low_block"].iat[0] == tile["high_block"].iat[0]:
        is_match = np.triu(is_match, 1)
    rows, columns = np.nonzero(is_match)
    return low_indices[rows], high_indices[columns]


def _local_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the root of each node's connected component, given the edges (left, right)."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _unpack_vectors(packed: pd.Series, dtype: type = np.float64) -> np.ndarray:
    return np.frombuffer(b"".join(packed), dtype).reshape(len(packed), -1)
