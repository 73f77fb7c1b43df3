"""Queries that compute technical indicators per symbol."""

from pyspark.sql import DataFrame, SparkSession

from quotebars.operators import indicators
from quotebars.plans.inputs import read_priced_bars


def close_moving_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bollinger Bands: the 20-minute moving average of the close, plus and minus two standard deviations."""
    return indicators.compute_bollinger_bands(
        read_priced_bars(spark, data_dir, "minute_bars")
    )


def intraday_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running volume-weighted average price (VWAP) within each day."""
    return indicators.compute_running_vwap(
        read_priced_bars(spark, data_dir, "minute_bars")
    )


def close_ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12-bar and 26-bar exponential moving averages (EMA) of the minute closes."""
    return indicators.compute_close_emas(
        read_priced_bars(spark, data_dir, "minute_bars")
    )


def daily_returns_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily returns and their 20-period rolling standard deviation."""
    return indicators.compute_rolling_volatility(
        read_priced_bars(spark, data_dir, "daily_bars")
    )


def daily_rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar relative strength index (RSI) of the daily closes."""
    return indicators.compute_rsi(read_priced_bars(spark, data_dir, "daily_bars"))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown and its recovery date."""
    return indicators.compute_max_drawdowns(
        read_priced_bars(spark, data_dir, "daily_bars")
    )
