"""Traffic statistics from fixed-size, mergeable sketches. Individual quotes are never shuffled.

Each task builds partial sketches. These are merged in two stages, first within bundles of tasks, so that a
day spanning a hundred thousand tasks does not bottleneck on a single reducer.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from quotebars.functions.times import floor_time, utc_date
from quotebars.operators.bars import assign_windows
from quotebars.settings import DAY, HOUR, Grain

TASKS_PER_BUNDLE = 256


def estimate_active_symbols(
    quotes: DataFrame, grains: Sequence[Grain] = (HOUR, DAY), log2_entries: int = 14
) -> DataFrame:
    """Return the exact quote count and approximate distinct symbol and snapshot counts per window.

    A theta sketch is exact up to `2 ** log2_entries` values. Beyond that its standard error is 0.8% by default,
    regardless of input order or duplicates. Longer windows merge the sketches of shorter ones.
    """
    distinct_columns = {
        "symbols": F.col("symbol"),
        "snapshots": F.xxhash64("symbol", "event_time_ms"),
    }
    bucket_seconds = math.gcd(*[grain.seconds for grain in grains])
    sketches = _group_by_partition_bundle(
        quotes, floor_time("record_ts", bucket_seconds).alias("part")
    ).agg(
        F.count("*").alias("quotes"),
        *[
            F.theta_sketch_agg(expr, log2_entries).alias(name)
            for name, expr in distinct_columns.items()
        ],
    )
    return (
        assign_windows(sketches, grains, "part")
        .groupBy("window_label", "window_start")
        .agg(
            F.sum("quotes").alias("quotes"),
            *[
                F.theta_sketch_estimate(F.theta_union_agg(name, log2_entries)).alias(
                    name
                )
                for name in distinct_columns
            ],
        )
    )


def estimate_lag_quantiles(
    quotes: DataFrame, percentiles: Sequence[int] = (50, 90, 99), size: int = 8_000
) -> DataFrame:
    """Estimate quantiles of the lag from quote time to send time, in milliseconds, per source and UTC day.

    A KLL sketch is exact up to `size` values. Beyond that, each quantile is an observed lag with a normalized
    rank error of at most about `3 / size`, and can vary between runs. The minimum and maximum are exact.
    """
    lag_ms = F.unix_millis("record_ts") - F.col("event_time_ms")
    timestamped_quotes = quotes.filter(F.col("time_origin") == "quote")
    sketches = _group_by_partition_bundle(
        timestamped_quotes, "source", utc_date("record_ts").alias("day")
    ).agg(
        F.count("*").alias("quotes"),
        F.min(lag_ms).alias("min_ms"),
        F.max(lag_ms).alias("max_ms"),
        F.kll_sketch_agg_bigint(lag_ms, size).alias("sketch"),
    )
    merged_sketch = F.kll_merge_agg_bigint("sketch", size)
    return sketches.groupBy("source", "day").agg(
        F.sum("quotes").alias("quotes"),
        F.min("min_ms").alias("min_ms"),
        *[
            F.kll_sketch_get_quantile_bigint(merged_sketch, F.lit(p / 100)).alias(
                f"p{p}_ms"
            )
            for p in percentiles
        ],
        F.max("max_ms").alias("max_ms"),
    )


def find_frequent_symbols(
    quotes: DataFrame, share: float = 0.01, error: float = 0.001
) -> DataFrame:
    """Find heavy hitters per UTC day: all symbols with at least `share` of the quotes and none below `share - error`.

    A frequent-items sketch with m counters has an error below 3.5 / m of its input count. The sketch is sized
    for `error / 2`, and the threshold is midway between `share - error` and `share`.
    """
    threshold = share - error / 2
    num_counters = F.lit(math.ceil(7 / error))
    sketch = F.call_function("approx_top_k_accumulate", F.col("symbol"), num_counters)
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), num_counters
    )
    top_k = F.call_function(
        "approx_top_k_estimate", F.col("merged"), F.lit(math.ceil(2 / threshold))
    )
    return (
        _group_by_partition_bundle(quotes, utc_date("record_ts").alias("day"))
        .agg(sketch.alias("sketch"), F.count("*").alias("day_quotes"))
        .groupBy("day")
        .agg(merged_sketch.alias("merged"), F.sum("day_quotes").alias("day_quotes"))
        .select("day", F.inline(top_k).alias("symbol", "quotes"), "day_quotes")
        .filter(F.col("quotes") >= F.col("day_quotes") * threshold)
    )


def _group_by_partition_bundle(quotes: DataFrame, *keys: Column | str) -> GroupedData:
    return quotes.withColumn(
        "bundle", F.floor(F.spark_partition_id() / TASKS_PER_BUNDLE)
    ).groupBy(*keys, "bundle")
