"""Row-level queries on messages and quotes, and aggregate quote statistics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotebars.jobs.maintenance import split_quotes_by_validity
from quotebars.operators import sketches, snapshots
from quotebars.operators.clipping import find_outlier_quotes
from quotebars.operators.payloads import decode_quotes
from quotebars.plans.inputs import (
    AS_OF,
    read_clean_ticks,
    read_priced_bars,
    read_tick_log,
)
from quotebars.schemas import QUOTE_SCHEMA
from quotebars.session import new_temp_path
from quotebars.sources.dataset import read_table


def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message into a typed quote, or report its decoding error."""
    return decode_quotes(read_table(spark, data_dir, "quote_messages")).select(
        "seq", "error", *QUOTE_SCHEMA.names
    )


def quote_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split quotes into valid and rejected outputs and return each quote's validity flag and error."""
    validated = split_quotes_by_validity(
        read_table(spark, data_dir, "quote_ticks"), new_temp_path(spark, "validated")
    )
    return validated.select("seq", (F.col("side") == "valid").alias("valid"), "error")


def quote_normalize(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the valid quotes with upper-case symbols and with source, numeric fields and event time populated."""
    return read_clean_ticks(spark, data_dir, now)


def quote_vs_previous_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each valid quote with its symbol's previous daily close and the percentage change from it."""
    quotes = read_clean_ticks(spark, data_dir).select(
        "seq", "symbol", "record_ts", "close"
    )
    enriched = snapshots.with_previous_close(
        quotes, read_priced_bars(spark, data_dir, "daily_bars")
    )
    return enriched.select(
        *quotes.columns, "previous_day", "previous_close", "pct_change"
    )


def source_price_divergence(
    spark: SparkSession, data_dir: str, anchor_source: str = "feed-amber"
) -> DataFrame:
    """Compute price divergence per symbol and source against `anchor_source` closes from the preceding minute."""
    return snapshots.compute_source_divergence(
        read_clean_ticks(spark, data_dir),
        anchor_source,
        log=read_tick_log(spark, data_dir),
    )


def bad_tick_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the valid quotes whose close is an outlier for their symbol and day."""
    return find_outlier_quotes(read_clean_ticks(spark, data_dir))


def approx_active_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct symbols and snapshots per hour and per day."""
    return sketches.estimate_active_symbols(read_clean_ticks(spark, data_dir))


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the lag from event time to send time per source and day, to choose which to window on."""
    return sketches.estimate_lag_quantiles(read_clean_ticks(spark, data_dir))


def approx_heavy_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters: symbols that account for roughly 1% or more of a day's quotes."""
    return sketches.find_frequent_symbols(read_clean_ticks(spark, data_dir))
