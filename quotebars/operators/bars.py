"""Aggregate quotes into open, high, low, close and volume (OHLCV) bars.

Open and close are determined by arrival order (`seq`), not by timestamp. A *partial bar* stores its first and
last `seq`, so merging is associative and commutative. This allows map-side aggregation before the shuffle:
even a skewed symbol with a third of all quotes shuffles only one row per task and window.
"""

from collections.abc import Sequence
from datetime import datetime
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotebars.functions.numbers import sum_volumes
from quotebars.functions.times import add_seconds, floor_time, instant
from quotebars.schemas import BAR_SCHEMA
from quotebars.settings import DAY, GRAINS, MINUTE, Grain

Clock = Literal["record", "quote"]

WINDOW_COLUMNS = ("window_start", "window_end", "window_label", "closes_at")
WINDOW_KEY = ("symbol", "window_start", "window_end", "window_label")


def windowing_time(clock: Clock) -> Column:
    """Return the timestamp used to assign a quote to a window.

    `record` uses the send time, which suits a live stream. `quote` uses the event time if it is after the
    epoch and the send time otherwise, which suits historical backfills.
    """
    if clock == "record":
        return F.col("record_ts")
    if clock == "quote":
        event_time_ms = F.col("event_time_ms")
        return F.when(event_time_ms > 0, F.timestamp_millis(event_time_ms)).otherwise(
            F.col("record_ts")
        )
    raise ValueError(f"clock must be 'record' or 'quote', got {clock!r}")


def window_struct(time_col: str, grain: Grain) -> Column:
    """Return a `WINDOW_COLUMNS` struct for the window containing `time_col`.

    `closes_at` is the window end plus the grace period.
    """
    start = floor_time(time_col, grain.seconds)
    return F.struct(
        start.alias("window_start"),
        add_seconds(start, grain.seconds).alias("window_end"),
        F.lit(grain.label).alias("window_label"),
        add_seconds(start, grain.seconds + grain.grace_seconds).alias("closes_at"),
    )


def assign_windows(
    df: DataFrame, grains: Sequence[Grain], time_col: str = "record_ts"
) -> DataFrame:
    """Explode each row into one row per grain, adding the columns from `window_struct`."""
    windows = F.array(*[window_struct(time_col, grain) for grain in grains])
    return df.drop(*WINDOW_COLUMNS).select("*", F.inline(windows))


def to_partial_bars(quotes: DataFrame) -> DataFrame:
    """Convert each valid quote to a single-quote partial bar."""
    return quotes.withColumns(
        {
            "volume_sum": F.col("volume"),
            "count": F.lit(1).cast("bigint"),
            "first_event_time_ms": F.col("event_time_ms"),
            "last_event_time_ms": F.col("event_time_ms"),
            "first_seq": F.col("seq"),
            "last_seq": F.col("seq"),
            "latest_ts": F.col("record_ts"),
        }
    )


def bar_merge_aggregates(
    open_order_col: str, close_order_col: str
) -> dict[str, Column]:
    """Return aggregate expressions that merge bars.

    Opening values come from the bar with the smallest `open_order_col`, and closing values from the bar with
    the largest `close_order_col`.
    """
    return {
        "open": F.min_by("open", open_order_col),
        "high": F.max("high"),
        "low": F.min("low"),
        "close": F.max_by("close", close_order_col),
        "volume_sum": sum_volumes("volume_sum"),
        "count": F.sum("count"),
        "source": F.min_by("source", open_order_col),
        "first_event_time_ms": F.min_by("first_event_time_ms", open_order_col),
        "last_event_time_ms": F.max_by("last_event_time_ms", close_order_col),
    }


def merge_partial_bars(
    partial_bars: DataFrame, keys: Sequence[str] = WINDOW_KEY
) -> DataFrame:
    """Merge partial bars with the same `keys` into one partial bar. Supports batch and streaming DataFrames."""
    aggregates = {
        **bar_merge_aggregates("first_seq", "last_seq"),
        "first_seq": F.min("first_seq"),
        "last_seq": F.max("last_seq"),
        "latest_ts": F.max("latest_ts"),
    }
    return partial_bars.groupBy(*keys).agg(
        *[expr.alias(name) for name, expr in aggregates.items() if name not in keys]
    )


def aggregate_partial_bars(
    windowed: DataFrame, keys: Sequence[str] = WINDOW_KEY
) -> DataFrame:
    """Aggregate the windowed quotes from `assign_windows` into partial bars.

    Selecting the first `source` aggregates a string column, which forces a sort-based aggregation. Quotes are
    therefore hash-aggregated per source first, so only the resulting rows are sorted.
    """
    return merge_partial_bars(
        merge_partial_bars(to_partial_bars(windowed), (*keys, "source")), keys
    )


def build_bars(
    quotes: DataFrame, grains: Sequence[Grain] = GRAINS, clock: Clock = "record"
) -> DataFrame:
    """Build one bar per symbol and non-empty window of each grain in a single scan.

    Late quotes and windows that are still open are included.
    """
    windowed = assign_windows(
        quotes.withColumn("clock", windowing_time(clock)), grains, "clock"
    )
    return aggregate_partial_bars(windowed).select(*BAR_SCHEMA.names)


def minute_bars(quotes: DataFrame, clock: Clock = "record") -> DataFrame:
    """Build one bar per symbol and UTC minute that has quotes."""
    return build_bars(quotes, [MINUTE], clock)


def daily_bars(quotes: DataFrame, clock: Clock = "record") -> DataFrame:
    """Build one bar per symbol and UTC day that has quotes."""
    return build_bars(quotes, [DAY], clock)


def with_ingest_ts(df: DataFrame, now: datetime | None = None) -> DataFrame:
    """Set `ingest_ts`, the time at which a bar or dead letter is emitted."""
    return df.withColumn("ingest_ts", instant(now))
