"""Cluster symbols into tiers by volatility and traded volume."""

import math
import sys

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotebars.functions.numbers import has_multiple_values
from quotebars.operators.indicators import with_daily_returns
from quotebars.operators.market import MIN_RETURNS
from quotebars.session import checkpoint

_FEATURES = ("volatility", "log_volume")
_MAX_STARTS = 8


def compute_symbol_features(
    daily_bars: DataFrame, min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Compute `volatility` and mean `log_volume` for symbols with at least `min_returns` returns.

    Expects daily bars with valid prices. Returns are scaled down before squaring to avoid overflow, so the
    volatility is infinite only if a return is.
    """
    daily_return = F.col("daily_return")
    scale = F.col("scale")
    return (
        with_daily_returns(daily_bars)
        .withColumn(
            "scale",
            F.greatest(
                F.max(daily_return).over(Window.partitionBy("symbol")), F.lit(1.0)
            ),
        )
        .groupBy("symbol")
        .agg(
            F.count(daily_return).alias("returns"),
            F.nanvl(
                F.stddev_samp(daily_return / scale) * F.max(scale), F.lit(math.inf)
            ).alias("volatility"),
            F.avg(F.log1p("volume_sum")).alias("log_volume"),
        )
        .filter(F.col("returns") >= min_returns)
        .drop("returns")
    )


def assign_tiers(features: DataFrame, n_tiers: int = 4) -> DataFrame:
    """Add `cluster` using k-means on the standardised features, numbered from 0 by ascending volatility.

    Infinite values are capped at the largest finite float, and nulls are imputed with the mean.
    """
    features = checkpoint(features)
    capped = [
        F.when(F.col(name) == math.inf, sys.float_info.max).otherwise(F.col(name))
        for name in _FEATURES
    ]
    max_values = features.agg(*map(F.max, capped)).first()
    scaled = [
        feature / max(max_value or 0, 1)
        for feature, max_value in zip(capped, max_values, strict=True)
    ]
    moments = [
        F.when(
            has_multiple_values(feature), F.array(F.avg(feature), F.stddev_pop(feature))
        )
        for feature in scaled
    ]
    feature_stats = features.agg(*moments).first()
    standardised = [
        (
            F.lit(0.0)
            if stats is None
            else F.coalesce(
                F.try_divide(feature - stats[0], F.lit(stats[1])), F.lit(0.0)
            )
        )
        for feature, stats in zip(scaled, feature_stats, strict=True)
    ]
    n_tiers = features.select(F.array(*standardised)).distinct().limit(n_tiers).count()
    if n_tiers < 2:
        return features.withColumn("cluster", F.lit(0))

    points = features.withColumn("features", array_to_vector(F.array(*standardised)))
    model = _fit_clusters(points, n_tiers)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    tier_by_cluster = F.lit(
        [sorted(centroids).index(centroid) for centroid in centroids]
    )
    return model.transform(points).select(
        *features.columns, F.get(tier_by_cluster, "prediction").alias("cluster")
    )


def _fit_clusters(points: DataFrame, n_clusters: int) -> KMeansModel:
    """Fit k-means and return the best of up to `_MAX_STARTS` runs.

    Restarts if a cluster is empty or more than half of the variance is unexplained.
    """

    def fit_cost(model: KMeansModel) -> tuple[int, float]:
        sizes = model.summary.clusterSizes
        return n_clusters - sum(
            size > 0 for size in sizes
        ), model.summary.trainingCost / sum(sizes) / len(_FEATURES)

    models = []
    for attempt in range(_MAX_STARTS):
        models.append(
            KMeans(
                k=n_clusters, maxIter=200, tol=1e-3, initSteps=2 + attempt, seed=attempt
            ).fit(points)
        )
        if fit_cost(models[-1]) <= (0, 0.5):
            break
    return min(models, key=fit_cost)
