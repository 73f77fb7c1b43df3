"""Data quality reports on records rejected, lost, duplicated or corrupted upstream of the serving tables."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotebars.functions.numbers import is_finite, sum_volumes
from quotebars.functions.text import digest
from quotebars.functions.times import utc_date
from quotebars.operators.bars import assign_windows
from quotebars.operators.dashboard import get_latest_day
from quotebars.operators.feed import explode_watchlist_symbols
from quotebars.operators.lateness import (
    is_closed,
    is_late,
    assign_windows_with_closing_seq,
)
from quotebars.operators.quotes import split_valid
from quotebars.operators.skew import RangeSlices
from quotebars.schemas import PRICE_COLUMNS
from quotebars.settings import GRAINS, Grain


def summarize_dead_letters(dead_letters: DataFrame) -> DataFrame:
    """Count dead letters and distinct payloads per UTC day and reason code, with each reason's daily share."""
    reasons = dead_letters.groupBy(
        utc_date("ingest_ts").alias("day"),
        F.substring_index("error", ":", 1).alias("reason"),
    ).agg(
        F.count("*").alias("letters"),
        F.count_distinct(digest(F.col("raw"))).alias("payloads"),
        F.min("ingest_ts").alias("first_seen"),
        F.max("ingest_ts").alias("last_seen"),
    )
    share = F.col("letters") / F.sum("letters").over(Window.partitionBy("day"))
    return reasons.select(
        "day",
        "reason",
        "letters",
        "payloads",
        share.alias("share"),
        "first_seen",
        "last_seen",
    )


def count_message_outcomes(
    messages: DataFrame, grains: Sequence[Grain] = GRAINS
) -> DataFrame:
    """Count message outcomes per UTC send date and grain, assuming an aggregator with a single global watermark.

    Each message is `refused` by validation, `late`, `withheld` in a window that is still open, or `emitted`
    in a bar. `messages` must include the validation `error` column and is scanned several times.
    """
    quotes, rejects = split_valid(messages.select("seq", "record_ts", "error"))
    outcome = (
        F.when(is_late(), "late").when(is_closed(), "emitted").otherwise("withheld")
    )
    classified = assign_windows_with_closing_seq(quotes, grains).select(
        "record_ts", "window_label", outcome.alias("fate")
    )
    rejected = assign_windows(rejects, grains).select(
        "record_ts", "window_label", F.lit("refused")
    )
    counts = [
        F.count_if(F.col("fate") == name).alias(name)
        for name in ("refused", "late", "withheld", "emitted")
    ]
    return (
        classified.union(rejected)
        .groupBy(utc_date("record_ts").alias("day"), "window_label")
        .agg(F.count("*").alias("messages"), *counts)
    )


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Report the offset range, redeliveries and gaps for each topic partition.

    Offsets are packed into 64-bit bitmap words before the shuffle. Gaps within a word are its interior runs of
    zeros. Gaps between words come from a range-partitioned scan, so no topic partition is sorted in a single task.
    """
    partition_keys = ("topic", "topic_partition")
    bucketed = records.withColumn("word", F.shiftright("topic_offset", 6))
    bitmaps = bucketed.groupBy(*partition_keys, "word").agg(
        F.bit_or(F.expr("shiftleft(1L, int(topic_offset & 63))")).alias("bits"),
        F.min("topic_offset").alias("first"),
        F.max("topic_offset").alias("last"),
        F.count("*").alias("rows"),
    )
    inner_gaps = F.transform(
        F.regexp_extract_all(F.bin("bits"), F.lit("0++(?=1)"), 0),
        lambda run: F.length(run),
    )
    gap_before = F.coalesce(F.col("first") - F.col("previous") - 1, F.lit(0))
    n_distinct_offsets = F.sum(F.bit_count("bits"))
    return (
        RangeSlices.of(bucketed, partition_keys, [F.col("word")])
        .with_earlier(bitmaps, "previous", F.max, F.col("last"))
        .withColumn(
            "lengths",
            F.array_remove(
                F.array_append(inner_gaps.cast("array<bigint>"), gap_before), 0
            ),
        )
        .groupBy(*partition_keys)
        .agg(
            F.min("first").alias("first_offset"),
            F.max("last").alias("last_offset"),
            n_distinct_offsets.alias("records"),
            (F.sum("rows") - n_distinct_offsets).alias("redelivered"),
            F.sum(F.size("lengths")).alias("gaps"),
            (F.max("last") - F.min("first") - n_distinct_offsets + 1).alias("missing"),
            F.coalesce(F.max(F.array_max("lengths")), F.lit(0)).alias("longest_gap"),
        )
    )


def reconcile_grains(minute_bars: DataFrame, daily_bars: DataFrame) -> DataFrame:
    """Reconcile daily bars with aggregated minute bars per symbol and UTC day. Both inputs must be deduplicated."""
    day = utc_date("window_start").alias("day")
    minute_totals = minute_bars.groupBy("symbol", day).agg(
        F.sum("count").alias("minute_count"),
        sum_volumes("volume_sum").alias("minute_volume"),
        F.max("high").alias("minute_high"),
        F.min("low").alias("minute_low"),
    )
    daily_totals = daily_bars.select(
        "symbol",
        day,
        F.col("count").alias("daily_count"),
        F.col("volume_sum").alias("daily_volume"),
        "high",
        "low",
    )
    first_minute_day = minute_bars.agg(utc_date(F.min("window_start"))).scalar()
    state = (
        F.when(
            F.coalesce(F.col("day") < first_minute_day, F.lit(True)), "before_minutes"
        )
        .when(F.col("daily_count").isNull(), "no_daily")
        .when(F.col("minute_count").isNull(), "no_minutes")
        .when(F.col("minute_count") != F.col("daily_count"), "count_differs")
        .when(F.col("minute_volume") != F.col("daily_volume"), "volume_differs")
        .when(
            (F.col("minute_high") != F.col("high"))
            | (F.col("minute_low") != F.col("low")),
            "range_differs",
        )
        .otherwise("match")
    )
    return minute_totals.join(daily_totals, ["symbol", "day"], "full").select(
        "symbol",
        "day",
        "minute_count",
        "daily_count",
        "minute_volume",
        "daily_volume",
        state.alias("state"),
    )


def find_bar_issues(bars: DataFrame) -> DataFrame:
    """Return one row per bar and data quality issue not caught by validation. Bars without issues are omitted."""
    prices = [F.col(name) for name in PRICE_COLUMNS]
    high, low = F.col("high"), F.col("low")
    checks = {
        "not_positive": F.least(*prices) <= 0,
        "not_finite": reduce(or_, [~is_finite(price) for price in prices]),
        "inverted": high < low,
        "outside_range": (F.greatest("open", "close") > high)
        | (F.least("open", "close") < low),
        "time_reversed": F.col("last_event_time_ms") < F.col("first_event_time_ms"),
    }
    issues = F.array(*[F.when(failed, issue) for issue, failed in checks.items()])
    exploded = bars.select(
        "window_label", "symbol", "window_start", F.explode(issues).alias("issue")
    )
    return exploded.filter(F.col("issue").isNotNull())


def audit_volume_overflow(
    quotes: DataFrame, grains: Sequence[Grain] = GRAINS
) -> DataFrame:
    """Return each bar's `volume_sum`, its exact total as a string, and a `wrapped` flag for 64-bit overflow."""
    exact_volume = F.sum(F.col("volume").cast("decimal(28, 0)"))
    return (
        assign_windows(quotes, grains)
        .groupBy("window_label", "symbol", "window_start")
        .agg(
            sum_volumes("volume").alias("volume_sum"),
            exact_volume.cast("string").alias("exact_volume"),
            exact_volume.try_cast("bigint").isNull().alias("wrapped"),
        )
    )


def audit_watchlist_coverage(watchlists: DataFrame, bars: DataFrame) -> DataFrame:
    """Classify every symbol in `watchlists` or `bars` as `current`, `stale`, `never` or `unwatched`."""
    watchlist_counts = (
        explode_watchlist_symbols(watchlists)
        .groupBy("symbol")
        .agg(F.count("*").alias("watchlists"))
    )
    last_bar_times = bars.groupBy("symbol").agg(F.max("window_start").alias("last_bar"))
    state = (
        F.when(F.col("watchlists").isNull(), "unwatched")
        .when(F.col("last_bar").isNull(), "never")
        .when(F.col("last_bar") >= get_latest_day(bars).scalar(), "current")
        .otherwise("stale")
    )
    return watchlist_counts.join(last_bar_times, "symbol", "full").select(
        "symbol",
        F.coalesce("watchlists", F.lit(0)).alias("watchlists"),
        "last_bar",
        state.alias("state"),
    )
