"""Resampling and gap filling for deduplicated bars.

Roll-ups first repartition the bars by a span that no window crosses and whose size is bounded by the calendar.
Each bar is then shuffled once, not once per grain.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotebars.functions.times import add_seconds, utc_midnight, period_number, utc_date
from quotebars.operators.bars import WINDOW_KEY, assign_windows, bar_merge_aggregates
from quotebars.schemas import PRICE_COLUMNS
from quotebars.settings import HOUR, MINUTE, Grain

INTRADAY_GRAINS = (Grain("5m", 300), Grain("15m", 900), HOUR)


def resample_minutes(
    bars: DataFrame, grains: Sequence[Grain] = INTRADAY_GRAINS
) -> DataFrame:
    """Roll up minute bars to each grain. `minutes` counts the input bars in each window."""
    span = period_number("part", math.lcm(*[grain.seconds for grain in grains]))
    partitioned_bars = (
        _to_rollup_input(bars).withColumn("span", span).repartition("symbol", "span")
    )
    return _roll_up(
        assign_windows(partitioned_bars, grains, "part"),
        (*WINDOW_KEY, "span"),
        "minutes",
    ).drop("span")


def resample_days(bars: DataFrame) -> DataFrame:
    """Roll up daily bars to weeks starting on Monday (`1w`) and months (`1mo`). `days` counts the input bars."""
    week_start = F.trunc(utc_date("part"), "week")
    month_start = F.trunc(utc_date("part"), "month")
    periods = F.array(
        _period_struct("1w", week_start, F.date_add(week_start, 7)),
        _period_struct("1mo", month_start, F.add_months(month_start, 1)),
    )
    partitioned_bars = _to_rollup_input(bars).repartition("symbol")
    return _roll_up(partitioned_bars.select("*", F.inline(periods)), WINDOW_KEY, "days")


def fill_gaps(bars: DataFrame) -> DataFrame:
    """Forward-fill the last close into missing minutes between each symbol's first and last bar of the day.

    Each bar is exploded into the missing minutes that follow it, which avoids a join with a calendar table.
    """
    minute_index = period_number("window_start", MINUTE.seconds)
    stale_minutes = F.col("stale_minutes")
    day_window = Window.partitionBy("symbol", utc_date("window_start")).orderBy(
        "window_start"
    )
    gap_minutes = F.coalesce(
        F.lead(minute_index).over(day_window) - minute_index - 1, F.lit(0)
    ).cast("int")

    def fill_column(name: str, fill_value: Column) -> Column:
        return F.when(stale_minutes == 0, F.col(name)).otherwise(fill_value).alias(name)

    return (
        bars.withColumn("empty_after", gap_minutes)
        .withColumn("stale_minutes", F.explode(F.sequence(F.lit(0), "empty_after")))
        .select(
            "symbol",
            add_seconds("window_start", stale_minutes * MINUTE.seconds).alias(
                "window_start"
            ),
            *[fill_column(name, F.col("close")) for name in PRICE_COLUMNS],
            *[fill_column(name, F.lit(0)) for name in ("volume_sum", "count")],
            stale_minutes,
        )
    )


def _period_struct(
    label: str, start_date: Column, end_date_exclusive: Column
) -> Column:
    return F.struct(
        utc_midnight(start_date).alias("window_start"),
        utc_midnight(end_date_exclusive).alias("window_end"),
        F.lit(label).alias("window_label"),
    )


def _to_rollup_input(bars: DataFrame) -> DataFrame:
    return bars.withColumnRenamed("window_start", "part").drop(
        "window_end", "window_label"
    )


def _roll_up(bars: DataFrame, keys: Sequence[str], count_col: str) -> DataFrame:
    aggregates = [
        expr.alias(name) for name, expr in bar_merge_aggregates("part", "part").items()
    ]
    return bars.groupBy(*keys).agg(*aggregates, F.count("*").alias(count_col))
