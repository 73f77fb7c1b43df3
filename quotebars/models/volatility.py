"""A GARCH(1,1) model of each symbol's daily returns (Bollerslev, 1986).

The conditional variance is `variance[t + 1] = omega + alpha * residual[t]**2 + beta * variance[t]`. Variance
targeting derives `omega` from the symbol's overall variance, leaving two parameters to estimate by Gaussian
maximum likelihood.
"""

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotebars.functions.numbers import (
    finite_or_null,
    is_valid_price,
    has_multiple_values,
)
from quotebars.schemas import DOUBLE, build_schema
from quotebars.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Output columns of a fit, with their defaults under constant variance.
_FIT_DEFAULTS = {"alpha": 0.0, "beta": 0.0, "deviance": 0.0, "next_variance": 1.0}
_MAX_PERSISTENCE = 0.999
_GRID_SIZES = (9, 5, 5, 5, 5, 5, 5)
_SYMBOLS_PER_CHUNK = 256


def fit_volatility(returns: DataFrame, confidence: float = 0.99) -> DataFrame:
    """Fit a model for each symbol with at least one return and forecast its next-day volatility.

    `status` is `fitted`, or the reason for falling back to constant variance: `flat` if all returns are equal, or
    `overflow` if their variance is infinite. Both fallbacks have a null likelihood. `returns` is the sample size.
    `value_at_risk` is the fractional loss that the next return will not exceed at the given `confidence`. Each
    symbol's returns are collected into one array, bounded by the date range, and each task fits many symbols at once.
    """
    daily_return = F.col("daily_return")
    variance = F.col("variance")
    n_returns = F.col("returns")
    series = (
        returns.groupBy("symbol")
        .agg(
            F.count("*").alias("returns"),
            F.max("day").alias("last_day"),
            F.avg(daily_return).alias("mean_return"),
            F.when(
                has_multiple_values(daily_return),
                F.nanvl(F.var_pop(daily_return), F.lit(np.inf)),
            )
            .otherwise(0.0)
            .alias("variance"),
            F.sort_array(F.collect_list(F.struct("day", daily_return)))[
                "daily_return"
            ].alias("history"),
        )
        .withColumn(
            "status",
            F.when(is_valid_price(variance), "fitted")
            .when(variance == 0, "flat")
            .otherwise("overflow"),
        )
    )
    fitted = series.mapInArrow(
        _fit_batches,
        build_schema(
            series.drop("history").schema, **dict.fromkeys(_FIT_DEFAULTS, DOUBLE)
        ),
    )
    next_volatility = F.sqrt(F.col("next_variance") * variance)
    return fitted.select(
        "symbol",
        "status",
        n_returns,
        "last_day",
        "mean_return",
        (variance * (1 - F.col("alpha") - F.col("beta"))).alias("omega"),
        "alpha",
        "beta",
        finite_or_null(
            -(F.col("deviance") + n_returns * F.log(2 * np.pi * variance)) / 2
        ).alias("log_likelihood"),
        F.sqrt(variance).alias("long_run_volatility"),
        next_volatility.alias("next_volatility"),
        (
            next_volatility * NormalDist().inv_cdf(confidence) - F.col("mean_return")
        ).alias("value_at_risk"),
    )


def _fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _SYMBOLS_PER_CHUNK):
            chunk = batch.slice(start, _SYMBOLS_PER_CHUNK)
            lengths, means, variances = (
                chunk[name].to_numpy()
                for name in ("returns", "mean_return", "variance")
            )
            has_valid_variance = (variances > 0) & (variances < np.inf)
            with np.errstate(all="ignore"):
                residuals = chunk["history"].flatten().to_numpy() - means.repeat(
                    lengths
                )
                scaled = np.where(
                    has_valid_variance.repeat(lengths),
                    residuals**2 / variances.repeat(lengths),
                    1,
                )
            squared_residuals = np.full((len(chunk), lengths.max()), np.nan)
            squared_residuals[np.arange(lengths.max()) < lengths[:, None]] = scaled
            fitted = chunk.drop_columns("history")
            for (name, default), values in zip(
                _FIT_DEFAULTS.items(), _grid_search(squared_residuals), strict=True
            ):
                fitted = fitted.append_column(
                    name, pa.array(np.where(has_valid_variance, values, default))
                )
            yield fitted


def _grid_search(squared_residuals: np.ndarray) -> list[np.ndarray]:
    """Fit each row by coarse-to-fine grid search over persistence and alpha's share of it.

    Returns one array per key of `_FIT_DEFAULTS`, in the same order.
    """
    rows = np.arange(len(squared_residuals))
    centre = np.full((2, len(rows), 1), 0.5)
    radius = 0.5
    for size in _GRID_SIZES:
        offsets = np.reshape(
            np.meshgrid(*[np.linspace(-radius, radius, size)] * 2), (2, 1, -1)
        )
        grid = np.clip(centre + offsets, 0, 1)
        # Squaring makes the grid finest where fits usually lie: high persistence with a small alpha share.
        persistence = _MAX_PERSISTENCE * (1 - grid[0] ** 2)
        alpha = persistence * grid[1] ** 2
        beta = persistence - alpha
        deviance, next_variance = _evaluate_garch(squared_residuals, alpha, beta)
        best = deviance.argmin(axis=1)
        centre = grid[:, rows, best, None]
        radius = 2 * radius / (size - 1)
    return [values[rows, best] for values in (alpha, beta, deviance, next_variance)]


def _evaluate_garch(
    squared_residuals: np.ndarray, alpha: np.ndarray, beta: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the deviance and next-step variance for each candidate parameter pair.

    Each row of `squared_residuals` is scaled to mean 1. Shorter rows are padded with NaN.
    """
    omega = 1 - alpha - beta
    variance = np.ones_like(alpha)
    deviance = np.zeros_like(alpha)
    for squared_residual in squared_residuals.T[:, :, None]:
        is_observed = ~np.isnan(squared_residual)
        deviance += np.where(
            is_observed, np.log(variance) + squared_residual / variance, 0
        )
        variance = np.where(
            is_observed, omega + alpha * squared_residual + beta * variance, variance
        )
    return deviance, variance
