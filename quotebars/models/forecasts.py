"""Next-day forecasts, trained on earlier days and applied to a test period at the end of the table.

One model is shared by all symbols. Features use only bars before the forecast day to avoid look-ahead bias.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quotebars.functions.times import utc_date
from quotebars.operators.indicators import compute_daily_returns
from quotebars.operators.versions import get_current_bars, get_priced_bars
from quotebars.session import checkpoint

TEST_DAYS = 14

# Clip changes in log volume to this bound, since a single bad value can be a million times the typical volume.
_MAX_LOG_STEP = 1.5


def forecast_volumes(stored: DataFrame, test_days: int = TEST_DAYS) -> DataFrame:
    """Return the `actual`, previous (`baseline`) and `predicted` log volume for each test bar with a previous bar.

    The forecast starts from the median of the symbol's last 20 bars. A ridge regression predicts the next day's
    deviation from that level using recent deviations.
    """
    actual, level = F.col("actual"), F.col("level")

    def clipped_deviation(value: Column) -> Column:
        return F.greatest(
            F.least(value - level, F.lit(_MAX_LOG_STEP)), F.lit(-_MAX_LOG_STEP)
        )

    lookbacks = (1, 3, 7, 60)
    features_df = checkpoint(
        get_current_bars(stored)
        .select(
            "symbol",
            utc_date("window_start").alias("day"),
            F.log1p("volume_sum").alias("actual"),
        )
        .withColumn(
            "past",
            F.reverse(F.collect_list(actual).over(_trailing_window(max(lookbacks)))),
        )
        .filter(F.size("past") > 0)
        .withColumn("level", _median_of_first("past", 20))
        .select(
            "symbol",
            "day",
            actual,
            F.get("past", 0).alias("baseline"),
            level,
            clipped_deviation(actual).alias("label"),
            F.array(
                *[
                    clipped_deviation(_median_of_first("past", n_bars))
                    for n_bars in lookbacks
                ]
            ).alias("features"),
            _is_test_day(stored, test_days).alias("test"),
        )
    )
    train_df = _training_set(features_df)
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    # With fewer than two distinct labels, predict the only observed label, or 0 if there is none.
    deviation = F.lit(min_label or 0.0)
    if min_label != max_label:
        # The features share a unit. Standardizing would amplify any that have near-zero variance over a short history.
        model = LinearRegression(
            solver="normal", regParam=0.01, standardization=False
        ).fit(train_df)
        deviation = _predict_linear(model.intercept, model.coefficients)
    return features_df.filter("test").select(
        "symbol", "day", actual, "baseline", (level + deviation).alias("predicted")
    )


def forecast_large_moves(
    stored: DataFrame, threshold: float = 0.02, test_days: int = TEST_DAYS
) -> DataFrame:
    """Predict the `probability` that each absolute test return exceeds `threshold`, with the outcome as `large_move`.

    To capture volatility clustering, a logistic regression uses the symbol's mean absolute return over short and long
    windows. Each mean is smoothed with one pseudo-observation equal to `threshold` to handle new symbols.
    """
    abs_return = F.abs("daily_return")
    clipped = F.least(abs_return, F.lit(10 * threshold))
    features = [
        F.log(
            (F.coalesce(F.sum(clipped).over(window), F.lit(0.0)) / threshold + 1)
            / (F.count("*").over(window) + 1)
        )
        for window in map(_trailing_window, (5, 20, 250))
    ]
    features_df = checkpoint(
        compute_daily_returns(get_priced_bars(stored)).select(
            "symbol",
            "day",
            (abs_return > threshold).cast("double").alias("label"),
            F.array(*features).alias("features"),
            _is_test_day(stored, test_days).alias("test"),
        )
    )
    train_df = _training_set(features_df)
    n_examples, n_positive = train_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    probability = F.lit((n_positive + 1) / (n_examples + 2))
    if 0 < n_positive < n_examples:
        model = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-5).fit(train_df)
        probability = 1 / (
            1 + F.exp(-_predict_linear(model.intercept, model.coefficients))
        )
    return features_df.filter("test").select(
        "symbol",
        "day",
        (F.col("label") == 1).alias("large_move"),
        probability.alias("probability"),
    )


def _trailing_window(bars: int) -> WindowSpec:
    return Window.partitionBy("symbol").orderBy("day").rowsBetween(-bars, -1)


def _median_of_first(array_col: str, count: int) -> Column:
    sorted_values = F.sort_array(F.slice(array_col, 1, count))
    size = F.least(F.size(array_col), F.lit(count))
    return (
        F.get(sorted_values, F.shiftright(size - 1, 1))
        + F.get(sorted_values, F.shiftright(size, 1))
    ) / 2


def _is_test_day(stored: DataFrame, test_days: int) -> Column:
    return (
        F.col("day")
        > stored.agg(F.date_sub(utc_date(F.max("window_start")), test_days)).scalar()
    )


def _training_set(df: DataFrame) -> DataFrame:
    return df.filter(~F.col("test")).select(
        "label", array_to_vector(F.col("features")).alias("features")
    )


def _predict_linear(intercept: float, coefficients: Sequence[float]) -> Column:
    """Apply the linear model to `features`, rounding its parameters to remove noise from task summation order."""
    terms = [
        F.get("features", index) * round(float(coef), 6)
        for index, coef in enumerate(coefficients)
    ]
    return sum(terms, F.lit(round(intercept, 6)))
