"""Anomaly scores for minute bars, relative to baselines per symbol and time of day.

Price range, volume and quote count are compared on a log scale, where they are roughly normally distributed.
"""

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotebars.functions.numbers import finite_or_null, is_valid_price
from quotebars.functions.times import period_number
from quotebars.operators.skew import join_lookup
from quotebars.session import checkpoint
from quotebars.settings import DAY

SLOT_SECONDS = 1_800
METRICS = ("range", "volume", "count")

_SLOT_KEY = ["symbol", "slot"]
# Lower bound on the spread, so that a constant metric does not produce infinite scores.
_MIN_SPREAD = 0.1
# The spread is estimated from this quantile of the absolute deviations, so outliers beyond it have no effect.
_SPREAD_QUANTILE = 0.8


def fit_baselines(bars: DataFrame, prior_bars: int = 10) -> DataFrame:
    """Estimate each metric's median (`usual_`) and `spread_` per symbol and half-hour `slot` of the UTC day.

    Both are quantile-based, so training outliers do not distort them. Sparse slots are shrunk toward the symbol's
    all-day estimate, which has a weight of one bar for the median and `prior_bars` for the spread.
    """
    metrics_df = _compute_bar_metrics(bars)
    medians = _smoothed_slot_quantiles(metrics_df, 0.5, prior_bars=1)
    baselines = checkpoint(
        medians.withColumnsRenamed({name: f"usual_{name}" for name in METRICS})
    )
    abs_deviations = {
        name: F.abs(F.col(name) - F.col(f"usual_{name}")) for name in METRICS
    }
    deviations_df = join_lookup(metrics_df, baselines, _SLOT_KEY).withColumns(
        abs_deviations
    )
    normal_quantile = NormalDist().inv_cdf((1 + _SPREAD_QUANTILE) / 2)
    # Small counts are subject to sampling noise, and their integer steps are large on a log scale.
    count_noise = F.exp(-F.col("usual_count") / 2) / 2
    min_spreads = dict.fromkeys(METRICS, F.lit(_MIN_SPREAD)) | {
        "count": _MIN_SPREAD + count_noise
    }
    spreads = {
        f"spread_{name}": F.greatest(F.col(name) / normal_quantile, min_spreads[name])
        for name in METRICS
    }
    deviation_quantiles = _smoothed_slot_quantiles(
        deviations_df, _SPREAD_QUANTILE, prior_bars
    )
    return (
        baselines.join(deviation_quantiles, _SLOT_KEY)
        .withColumns(spreads)
        .drop(*METRICS)
    )


def score_bars(
    bars: DataFrame, baselines: DataFrame, threshold: float = 4.0
) -> DataFrame:
    """Compute each bar's z-score per metric against `baselines`, with the largest absolute value as its `score`.

    A bar is `unusual` if its score exceeds `threshold` or its price range is invalid. `reason` names the most
    anomalous metric. Scores are null for a symbol and slot without a baseline.
    """
    z_scores = {
        f"{name}_z": (F.col(name) - F.col(f"usual_{name}")) / F.col(f"spread_{name}")
        for name in METRICS
    }
    top_metric = F.greatest(
        *[
            F.struct(F.abs(f"{name}_z").alias("z"), F.lit(name).alias("name"))
            for name in METRICS
        ]
    )
    has_invalid_prices = F.col("range").isNull()
    return (
        join_lookup(_compute_bar_metrics(bars), baselines, _SLOT_KEY, "left")
        .withColumns(z_scores)
        .select(
            "symbol",
            "window_start",
            *z_scores,
            top_metric["z"].alias("score"),
            F.when(has_invalid_prices, "prices")
            .when(top_metric["z"].isNotNull(), top_metric["name"])
            .alias("reason"),
            (
                has_invalid_prices
                | F.coalesce(top_metric["z"] > threshold, F.lit(False))
            ).alias("unusual"),
        )
    )


def _smoothed_slot_quantiles(
    df: DataFrame, quantile: float, prior_bars: int
) -> DataFrame:
    """Compute a quantile of each metric per symbol and slot, shrunk toward the symbol's all-day quantile."""
    agg_exprs = [
        F.struct(
            F.count(name).alias("n"),
            F.percentile_approx(name, quantile, 500).alias("at"),
        ).alias(name)
        for name in METRICS
    ]
    grouped = df.groupingSets([_SLOT_KEY, ["symbol"]], *_SLOT_KEY).agg(*agg_exprs)
    smoothed = {}
    for name in METRICS:
        count = F.col(f"{name}.n")
        estimate = F.col(f"{name}.at")
        prior = F.max(F.when(F.col("slot").isNull(), estimate)).over(
            Window.partitionBy("symbol")
        )
        smoothed[name] = (count * F.coalesce(estimate, prior) + prior_bars * prior) / (
            count + prior_bars
        )
    return grouped.withColumns(smoothed).filter(F.col("slot").isNotNull())


def _compute_bar_metrics(bars: DataFrame) -> DataFrame:
    slot = F.pmod(
        period_number("window_start", SLOT_SECONDS), F.lit(DAY.seconds // SLOT_SECONDS)
    )
    return bars.select(
        "symbol",
        "window_start",
        slot.alias("slot"),
        F.log1p(_range_in_basis_points()).alias("range"),
        F.log1p("volume_sum").alias("volume"),
        F.log("count").alias("count"),
    )


def _range_in_basis_points() -> Column:
    high, low = F.col("high"), F.col("low")
    return F.when(
        is_valid_price(low) & (high >= low),
        finite_or_null(F.try_divide(high - low, low) * 10_000),
    )
