"""The shifted event-time column used for watermarking.

Spark initializes every watermark to the epoch, so it would drop rows at or before the epoch as late, including
timestamp 0, the sentinel for "unset". The `clock` column is therefore shifted forward by 2,000 years. The calendar
repeats over that interval, so progress reports still show the correct day and time, with 2024 appearing as 4024.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotebars.functions.times import SECONDS_PER_DAY, add_seconds

_CLOCK_OFFSET_SECONDS = 730_485 * SECONDS_PER_DAY


def with_watermarked_clock(
    df: DataFrame, event_time: Column | str, delay: str
) -> DataFrame:
    """Add a `clock` column derived from `event_time` and watermark it with the given `delay`."""
    return df.withColumn(
        "clock", add_seconds(event_time, _CLOCK_OFFSET_SECONDS)
    ).withWatermark("clock", delay)


def clock_window(seconds: int) -> Column:
    """Return tumbling windows over `clock` whose bounds are epoch-aligned after `clock_to_timestamp`."""
    return F.window(
        "clock",
        f"{seconds} seconds",
        startTime=f"{_CLOCK_OFFSET_SECONDS % seconds} seconds",
    )


def clock_to_timestamp(clock: Column | str) -> Column:
    """Convert a shifted `clock` value back to the original timestamp."""
    return add_seconds(clock, -_CLOCK_OFFSET_SECONDS)
