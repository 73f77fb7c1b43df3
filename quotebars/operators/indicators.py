"""Technical indicators over priced bars (see `versions.get_priced_bars`).

A symbol has at most one such bar per time window, so group sizes are bounded by the date range. Daily series
are small enough for one window partition per symbol. Minute series are partitioned into blocks of about a day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotebars.functions.numbers import sum_volumes
from quotebars.functions.times import add_seconds, period_number, utc_date
from quotebars.operators.smoothing import ExponentialAverage, with_exponential_averages
from quotebars.settings import DAY, MINUTE


def compute_close_emas(
    minute_bars: DataFrame, spans: Sequence[int] = (12, 26)
) -> DataFrame:
    """Compute `ema_<span>` of the close for each span. Each bar is one step, regardless of time gaps."""
    closes = minute_bars.select(
        "symbol", period_number("window_start", MINUTE.seconds).alias("minute"), "close"
    )
    averages = [
        ExponentialAverage(f"ema_{span}", "close", 2 / (span + 1)) for span in spans
    ]
    return (
        with_exponential_averages(closes, "minute", averages)
        .withColumn("minute", F.timestamp_seconds(F.col("minute") * MINUTE.seconds))
        .withColumnRenamed("minute", "window_start")
    )


def compute_bollinger_bands(
    minute_bars: DataFrame, minutes: int = 20, deviations: float = 2.0
) -> DataFrame:
    """Compute the moving average close over `minutes`, with bands at `deviations` population standard deviations.

    The window is partitioned by symbol and day. Each day's last bars are replicated into the next day's partition,
    so frames are not truncated at midnight.
    """
    lookback_seconds = (minutes - 1) * MINUTE.seconds
    bar_day = period_number("window_start", DAY.seconds)
    last_overlap_day = period_number(
        add_seconds("window_start", lookback_seconds), DAY.seconds
    )
    rolling_window = (
        Window.partitionBy("symbol", "day")
        .orderBy("second")
        .rangeBetween(-lookback_seconds, 0)
    )
    mean = F.col("moving_mean")
    band_offset = F.col("deviation") * deviations
    return (
        minute_bars.withColumn("second", F.unix_seconds("window_start"))
        .withColumn("day", F.explode(F.sequence(bar_day, last_overlap_day)))
        .withColumns(
            {
                "bars": F.count("*").over(rolling_window),
                "moving_mean": F.avg("close").over(rolling_window),
                "deviation": F.stddev_pop("close").over(rolling_window),
            }
        )
        .filter(F.col("day") == bar_day)
        .select(
            "symbol",
            "window_start",
            "close",
            "bars",
            mean,
            (mean + band_offset).alias("upper_band"),
            (mean - band_offset).alias("lower_band"),
        )
    )


def compute_running_vwap(minute_bars: DataFrame) -> DataFrame:
    """Compute the running volume-weighted average close per symbol and UTC day; null until there is volume."""
    running_window = Window.partitionBy("symbol", "day").orderBy("window_start")
    volume = F.col("volume_sum").cast("double")
    return minute_bars.withColumn("day", utc_date("window_start")).select(
        "symbol",
        "window_start",
        "close",
        sum_volumes("volume_sum", running_window).alias("running_volume"),
        F.try_divide(
            F.sum(F.col("close") * volume).over(running_window),
            F.sum(volume).over(running_window),
        ).alias("vwap"),
    )


def with_daily_returns(daily_bars: DataFrame) -> DataFrame:
    """Add `day`, plus `previous_close`, `daily_return` and `gap_days` relative to the symbol's previous bar."""
    symbol_window = Window.partitionBy("symbol").orderBy("day")
    lag_columns = {
        "previous_close": F.lag("close").over(symbol_window),
        "gap_days": F.datediff("day", F.lag("day").over(symbol_window)),
    }
    return (
        daily_bars.withColumn("day", utc_date("window_start"))
        .withColumns(lag_columns)
        .withColumn("daily_return", F.col("close") / F.col("previous_close") - 1)
    )


def compute_daily_returns(daily_bars: DataFrame) -> DataFrame:
    """Apply `with_daily_returns` and drop each symbol's first bar, which has no return."""
    return with_daily_returns(daily_bars).filter(F.col("previous_close").isNotNull())


def compute_rolling_volatility(daily_bars: DataFrame, periods: int = 20) -> DataFrame:
    """Compute the sample standard deviation of the last `periods` daily returns; null until there are enough."""
    rolling_window = (
        Window.partitionBy("symbol").orderBy("day").rowsBetween(1 - periods, 0)
    )
    has_full_window = F.count("daily_return").over(rolling_window) == periods
    volatility = F.when(
        has_full_window, F.stddev_samp("daily_return").over(rolling_window)
    )
    return with_daily_returns(daily_bars).select(
        "symbol",
        "day",
        "close",
        "daily_return",
        "gap_days",
        volatility.alias(f"volatility_{periods}"),
    )


def compute_rsi(daily_bars: DataFrame, periods: int = 14) -> DataFrame:
    """Compute Wilder's relative strength index and its smoothed average gains and losses.

    Smoothing is seeded with the simple mean of the first `periods` changes; earlier rows are null.
    """
    symbol_window = Window.partitionBy("symbol").orderBy("day")
    unbounded_window = symbol_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    change = F.col("close") - F.col("previous_close")
    change_count = F.col("changes")
    gain_loss_columns = {
        "gain": F.greatest(change, F.lit(0.0)),
        "loss": F.greatest(F.lit(0.0), -change),
    }
    # Set every warm-up row to the simple mean, so the exponential average equals that mean when warm-up ends.
    is_warmup = change_count <= periods
    seeded_columns = {
        name: F.when(
            is_warmup, F.sum(F.when(is_warmup, value)).over(unbounded_window) / periods
        ).otherwise(value)
        for name, value in gain_loss_columns.items()
    }
    inputs = (
        with_daily_returns(daily_bars)
        .withColumn("changes", F.row_number().over(symbol_window) - 1)
        .withColumns(seeded_columns)
    )
    averages = [
        ExponentialAverage(f"avg_{name}", name, 1 / periods)
        for name in gain_loss_columns
    ]
    rsi = F.try_divide("avg_gain", F.col("avg_gain") + F.col("avg_loss")) * 100
    return (
        with_exponential_averages(inputs, "changes", averages)
        .withColumns(
            {
                average.name: F.when(change_count >= periods, F.col(average.name))
                for average in averages
            }
        )
        .select("symbol", "day", "avg_gain", "avg_loss", rsi.alias("rsi"))
    )


def compute_max_drawdowns(daily_bars: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown, with its peak, trough and recovery days."""
    close = F.col("close")
    day = F.col("day")
    trough = F.col("worst")
    symbol_window = Window.partitionBy("symbol").orderBy("day")
    unbounded_window = symbol_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    drawdown = (F.col("peak") - close) / F.col("peak")

    def find_first_day(condition: Column) -> Column:
        return F.min(F.when((trough["fall"] > 0) & condition, day))

    return (
        daily_bars.select("symbol", utc_date("window_start").alias("day"), close)
        .withColumn("peak", F.max(close).over(symbol_window))
        .withColumn(
            "worst",
            F.min_by(
                F.struct(drawdown.alias("fall"), day, "peak"), F.struct(-drawdown, day)
            ).over(unbounded_window),
        )
        .groupBy("symbol")
        .agg(
            F.max(trough["fall"]).alias("max_drawdown"),
            find_first_day(close == trough["peak"]).alias("peak_day"),
            find_first_day(day == trough["day"]).alias("trough_day"),
            find_first_day((day > trough["day"]) & (close >= trough["peak"])).alias(
                "recovery_day"
            ),
        )
    )
