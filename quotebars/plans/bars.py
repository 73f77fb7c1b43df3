"""Queries that build bars from quotes, messages or finer-grained bars."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quotebars.jobs.aggregation import BarStore, replay_messages
from quotebars.operators import bars, lateness, resample, snapshots
from quotebars.plans.inputs import (
    AS_OF,
    read_clean_ticks,
    read_current_bars,
    read_tick_log,
)
from quotebars.schemas import BAR_SCHEMA
from quotebars.session import new_temp_path
from quotebars.sources.dataset import read_table


def bars_1m(spark: SparkSession, data_dir: str, now: datetime = AS_OF) -> DataFrame:
    """Build minute bars from all valid quotes, windowed by send time."""
    return bars.minute_bars(read_clean_ticks(spark, data_dir, now))


def bars_1d(spark: SparkSession, data_dir: str, now: datetime = AS_OF) -> DataFrame:
    """Build daily bars from all valid quotes, windowed by send time."""
    return bars.daily_bars(read_clean_ticks(spark, data_dir, now))


def bars_quote_clock(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Build minute and daily bars from all valid quotes, windowed by event time."""
    return bars.build_bars(read_clean_ticks(spark, data_dir, now), clock="quote")


def bars_without_repeats(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Build minute bars after deduplicating consecutive identical snapshots."""
    tick_log = read_tick_log(spark, data_dir)
    return bars.minute_bars(
        snapshots.drop_repeated_snapshots(
            read_clean_ticks(spark, data_dir, now), tick_log
        )
    )


def traded_volume_bars(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Compute the volume traded per minute for feeds that report cumulative daily volume."""
    return snapshots.compute_traded_volumes(read_clean_ticks(spark, data_dir, now))


def closed_bars_replay(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Replay the message log to reproduce the bars of a record-at-a-time aggregator with one global stream time."""
    store = BarStore(spark, new_temp_path(spark, "replay"))
    replay_messages(read_table(spark, data_dir, "quote_messages"), store, now=now)
    return store.read_bars().select(*BAR_SCHEMA.names)


def late_quote_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quotes dropped for arriving after each grain's grace period, tracking stream time per topic partition."""
    tick_log = read_tick_log(spark, data_dir)
    late_quotes = lateness.find_late_quotes(
        read_clean_ticks(spark, data_dir), scope=["topic_partition"], log=tick_log
    )
    return late_quotes.select(
        "seq",
        "window_label",
        "topic_partition",
        "symbol",
        "record_ts",
        "window_start",
        "stream_time",
    )


def grace_period_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare six grace periods by their cost in dropped quotes, volume and bars."""
    return lateness.evaluate_grace_periods(
        read_clean_ticks(spark, data_dir), scope=["topic_partition"]
    )


def bar_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the stored minute bars to 5-minute, 15-minute and hourly bars."""
    return resample.resample_minutes(read_current_bars(spark, data_dir, "minute_bars"))


def calendar_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the stored daily bars to calendar weeks and months."""
    return resample.resample_days(read_current_bars(spark, data_dir, "daily_bars"))


def bar_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a continuous minute series for each symbol and day, forward-filling gaps with the last close."""
    return resample.fill_gaps(read_current_bars(spark, data_dir, "minute_bars"))
