"""Readers for the cleaned input tables shared across queries."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from quotebars.operators.indicators import compute_daily_returns
from quotebars.operators.quotes import clean_quotes, normalize_quotes
from quotebars.operators.versions import get_current_bars, get_priced_bars
from quotebars.sources.dataset import read_table, stream_table

# Fallback event time for quotes without a parseable timestamp. Fixed so that query results are reproducible.
AS_OF = datetime(2024, 2, 1, tzinfo=UTC)


def read_clean_ticks(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Read and normalize the valid quotes in `quote_ticks`."""
    return clean_quotes(read_table(spark, data_dir, "quote_ticks"), now)


def read_tick_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and normalize all of `quote_ticks`. Skipping validation lets counts and samples prune most columns."""
    return normalize_quotes(read_table(spark, data_dir, "quote_ticks"), AS_OF)


def stream_clean_ticks(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the streaming equivalent of `read_clean_ticks`."""
    return clean_quotes(stream_table(spark, data_dir, "quote_ticks"), now)


def read_current_bars(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the latest version of each bar in a bar table."""
    return get_current_bars(read_table(spark, data_dir, table_name))


def read_priced_bars(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the latest version of each bar in a bar table, keeping only those with a finite, positive close."""
    return get_priced_bars(read_table(spark, data_dir, table_name))


def read_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `daily_bars` and compute close-to-close returns."""
    return compute_daily_returns(read_priced_bars(spark, data_dir, "daily_bars"))
