"""Return profiles and their common market factor.

A symbol's profile is a vector with one entry per day on which any symbol has a return. It holds the symbol's
mean-centred returns, with 0 for missing days, normalised to unit length. The dot product of two profiles
approximates their correlation.
"""

import threading

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotebars.functions.arrays import array_literal, densify
from quotebars.functions.numbers import is_valid_price
from quotebars.operators.market import MIN_RETURNS
from quotebars.schemas import DOUBLE, INT
from quotebars.session import checkpoint

# The iterative solver keeps its state in static fields, so it is not thread-safe.
_SOLVER_LOCK = threading.Lock()


def build_return_profiles(
    returns: DataFrame, min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Build a `profile` and `returns` count for each `symbol` with at least `min_returns` returns, not all equal."""
    daily_return = F.col("daily_return")
    by_symbol = Window.partitionBy("symbol")
    norm = F.stddev_pop(daily_return).over(by_symbol) * F.sqrt(
        F.count(daily_return).over(by_symbol)
    )
    is_eligible = (F.count(daily_return).over(by_symbol) >= min_returns) & (
        F.min(daily_return).over(by_symbol) < F.max(daily_return).over(by_symbol)
    )
    normalised = checkpoint(
        returns.select(
            "symbol",
            F.unix_date("day").alias("day"),
            F.when(
                is_eligible & is_valid_price(norm),
                (daily_return - F.avg(daily_return).over(by_symbol)) / norm,
            ).alias("value"),
        ).dropna()
    )
    # Safe to collect: the size is bounded by the date range, regardless of the number of symbols.
    days = sorted(row.day for row in normalised.select("day").distinct().collect()) or [
        0
    ]
    positions = {day: position for position, day in enumerate(days)}
    position_by_day = array_literal(
        [positions.get(day) for day in range(days[0], days[-1] + 1)], INT
    )

    entry = F.struct(
        F.get(position_by_day, F.col("day") - days[0]).alias("position"), "value"
    )
    dense_values = densify(F.col("entries"), F.lit(0), F.lit(0.0))
    padding = F.array_repeat(
        F.lit(0.0), len(days) - 1 - F.element_at("entries", -1)["position"]
    )
    return checkpoint(
        normalised.groupBy("symbol")
        .agg(
            F.count("*").alias("returns"),
            F.sort_array(F.collect_list(entry)).alias("entries"),
        )
        .select("symbol", "returns", F.concat(dense_values, padding).alias("profile"))
    )


def factor_loadings(profiles: DataFrame, max_gramian_days: int = 3_000) -> DataFrame:
    """Compute each symbol's `loading` on the leading factor, and the share of total variance that factor explains.

    The factor is the first right singular vector of the profiles, signed so that the loadings have a
    non-negative sum. Histories of up to `max_gramian_days` use a day-by-day Gramian matrix computed in one pass.
    Longer histories use an iterative solver, for which only vectors with one entry per day leave the executors.
    """
    factor = (
        [] if profiles.isEmpty() else _first_singular_vector(profiles, max_gramian_days)
    )
    loading = F.col("loading")
    loadings = checkpoint(
        profiles.select(
            "symbol",
            "returns",
            _dot(F.col("profile"), array_literal(factor, DOUBLE)).alias("loading"),
        )
    )
    loading_sum, explained_share = loadings.agg(
        F.coalesce(F.sum(loading), F.lit(0.0)), F.avg(loading * loading)
    ).first()
    signed_loading = loading if loading_sum >= 0 else -loading
    return loadings.withColumns(
        {
            "loading": signed_loading,
            "explained_share": F.lit(explained_share).cast("double"),
        }
    )


def _first_singular_vector(profiles: DataFrame, max_gramian_days: int) -> list[float]:
    vectors = profiles.select(array_to_vector(F.col("profile")).alias("vector"))
    matrix = RowMatrix(MLUtils.convertVectorColumnsFromML(vectors))
    if matrix.numCols() <= max_gramian_days:
        return (
            np.linalg.eigh(matrix.computeGramianMatrix().toArray())
            .eigenvectors[:, -1]
            .tolist()
        )
    # Request several singular vectors so the solver converges even when the leading singular values are close.
    with _SOLVER_LOCK:
        return matrix.computeSVD(5).V.toArray()[:, 0].tolist()


def _dot(left: Column, right: Column) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )
