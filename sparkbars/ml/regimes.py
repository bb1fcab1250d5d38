"""Market regime detection by k-means clustering of momentum and volatility features."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkbars.ml.dataset import compute_scaling_params, scaling_sql
from sparkbars.ml.models import SEED
from sparkbars.ml.training import side_by_side
from sparkbars.operators.bars import BAR_KEY
from sparkbars.sources.scratch import checkpoint_reliably

REGIME_FEATURES = ("rsi", "volatility_20d", "bb_width")
REGIME_SORT_FEATURE = "volatility_20d"


class Regimes(NamedTuple):
    """`labels` holds each bar's regime and distance to its centroid; `means` holds each regime's size and centroid."""

    labels: DataFrame
    means: DataFrame


def find_regimes(df: DataFrame, num_regimes: int = 4, restarts: int = 2) -> Regimes:
    """Cluster all symbols' bars on the standardized `REGIME_FEATURES`, numbering regimes by ascending volatility."""
    scaling_exprs = scaling_sql(compute_scaling_params(df, REGIME_FEATURES))
    scaled_columns = {
        f"scaled_{name}": F.expr(sql) for name, sql in scaling_exprs.items()
    }
    scaled_df = df.select(*BAR_KEY, *REGIME_FEATURES).withColumns(scaled_columns)
    clustered_df = _fit_best_kmeans(
        scaled_df, list(scaled_columns), num_regimes, restarts
    )

    centroids = clustered_df.groupBy("cluster").agg(
        F.count("*").alias("bars"),
        *(
            F.avg(name).alias(f"mean_{name}")
            for name in (*REGIME_FEATURES, *scaled_columns)
        ),
    )
    regime = (
        F.row_number().over(Window.orderBy(f"mean_{REGIME_SORT_FEATURE}", "cluster"))
        - 1
    )
    centroids = checkpoint_reliably(centroids.select(regime.alias("regime"), "*"))
    distance = F.sqrt(
        sum((F.col(name) - F.col(f"mean_{name}")) ** 2 for name in scaled_columns)
    )
    labels = clustered_df.join(F.broadcast(centroids), "cluster").select(
        *BAR_KEY, "regime", distance.alias("distance")
    )
    return Regimes(labels, centroids.drop("cluster"))


def _fit_best_kmeans(
    df: DataFrame, features: Sequence[str], num_clusters: int, restarts: int
) -> DataFrame:
    """Add `cluster` from the lowest-cost k-means run, since a few outliers can trap a single run in a local optimum."""
    if df.isEmpty():
        return df.withColumn("cluster", F.lit(0))
    vectors = df.withColumn("features", array_to_vector(F.array(*features)))
    seeds = range(SEED, SEED + restarts)
    estimators = [
        KMeans(
            k=num_clusters, predictionCol="cluster", maxIter=200, tol=2e-3, seed=seed
        )
        for seed in seeds
    ]
    models = side_by_side(
        df.sparkSession, [partial(estimator.fit, vectors) for estimator in estimators]
    )
    return min(models, key=lambda model: model.summary.trainingCost).transform(vectors)
