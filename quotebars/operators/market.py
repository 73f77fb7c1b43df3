"""Market-wide statistics over the output of `indicators.compute_daily_returns`."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotebars.functions.numbers import has_multiple_values
from quotebars.operators.skew import join_lookup

# Minimum number of returns per symbol for a meaningful regression or correlation.
MIN_RETURNS = 10


def compute_market_breadth(returns: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute daily advancer and decliner counts, mean and exact median returns, and a base-100 index.

    An exact median holds all distinct values of its group in one task. To limit them, approximate percentiles
    at the given `accuracy` first bound the median, and values are clamped to those bounds, which leaves the
    median unchanged.
    """
    daily_return = F.col("daily_return")
    close = F.col("close")
    previous_close = F.col("previous_close")
    margin = min(0.5, 3 / accuracy)
    median_bounds = F.percentile_approx(
        daily_return, [0.5 - margin, 0.5 + margin], accuracy
    )
    clamped = F.least(
        F.greatest(daily_return, F.col("bracket")[0]), F.col("bracket")[1]
    )
    daily_stats = (
        join_lookup(
            returns, returns.groupBy("day").agg(median_bounds.alias("bracket")), ["day"]
        )
        .groupBy("day")
        .agg(
            F.count_if(close > previous_close).alias("advancers"),
            F.count_if(close < previous_close).alias("decliners"),
            F.count_if(close == previous_close).alias("unchanged"),
            F.avg(daily_return).alias("mean_return"),
            F.median(clamped).alias("median_return"),
        )
    )
    # The unpartitioned window is safe because there is only one row per calendar day.
    return daily_stats.withColumn(
        "index_level",
        F.product(F.col("mean_return") + 1).over(Window.orderBy("day")) * 100,
    )


def compute_market_betas(
    returns: DataFrame, min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Fit a least-squares regression of each symbol's returns on the same-day mean return of all symbols.

    The fit is null if the market return is constant over the symbol's days. `r_squared` is also null if the
    symbol's return is constant.
    """
    return_col = "daily_return"
    market_col = "market_return"
    market_returns = returns.groupBy("day").agg(F.avg(return_col).alias(market_col))
    return (
        join_lookup(returns, market_returns, ["day"])
        .groupBy("symbol")
        .agg(
            F.count("*").alias("returns"),
            F.when(
                has_multiple_values(market_col),
                F.regr_intercept(return_col, market_col),
            ).alias("alpha"),
            F.when(
                has_multiple_values(market_col), F.regr_slope(return_col, market_col)
            ).alias("beta"),
            F.when(
                has_multiple_values(market_col) & has_multiple_values(return_col),
                F.regr_r2(return_col, market_col),
            ).alias("r_squared"),
        )
        .filter(F.col("returns") >= min_returns)
    )
