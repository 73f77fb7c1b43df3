"""Late data handling with grace periods evaluated per quote.

A quote is late if its window had closed when it arrived: window end plus grace is at or before the
*stream time*, the maximum send time among earlier quotes. A streaming watermark only approximates that
rule, since it advances between micro-batches. These operators apply it exactly, tracking stream time
separately for each value of the `scope` columns.
"""

import math
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotebars.functions.numbers import sum_volumes
from quotebars.functions.times import floor_time
from quotebars.operators.bars import (
    WINDOW_COLUMNS,
    aggregate_partial_bars,
    assign_windows,
    window_struct,
)
from quotebars.operators.skew import RangeSlices, join_lookup
from quotebars.schemas import BAR_SCHEMA
from quotebars.session import ScratchDir
from quotebars.settings import GRAINS, Grain

CANDIDATE_GRACE_SECONDS = (0, 15, 60, 300, 900, 3_600)


def with_closing_seqs(
    quotes: DataFrame,
    grains: Sequence[Grain],
    scope: Sequence[str] = (),
    scratch: ScratchDir | None = None,
) -> DataFrame:
    """Add `closings`: for each grain in order, the `seq` that closed the quote's window, or null if still open.

    A window is closed by the first quote to arrive with a send time at or after window end plus grace. Detecting
    lateness therefore needs only a lookup with about one row per scope and minute, not a sort of the quotes. The
    lookup is materialized in `scratch` so Spark knows its size: a small one is broadcast, and no quotes are shuffled.
    """
    scratch = scratch or ScratchDir(quotes.sparkSession, "closings")
    bucket_seconds = math.gcd(
        *[
            duration
            for grain in grains
            for duration in (grain.seconds, grain.grace_seconds)
        ]
    )
    join_keys, seq = [*scope, "step"], F.col("seq")
    bucketed_quotes = quotes.withColumn("step", floor_time("record_ts", bucket_seconds))
    arrivals = scratch.land(
        bucketed_quotes.groupBy(*join_keys)
        .agg(F.min(seq).alias("seq"))
        .withColumn("time", F.col("step"))
    )

    closing_times = F.array(
        *[window_struct("step", grain)["closes_at"] for grain in grains]
    )
    deadlines = arrivals.select(
        *join_keys, F.posexplode(closing_times).alias("grain", "time")
    )
    # In descending time order, the running minimum seq is each deadline's closing seq. Arrivals sort first on ties.
    descending_slices = RangeSlices.of(
        arrivals, scope, [-F.unix_seconds("time"), seq.isNull()]
    )
    events = arrivals.unionByName(deadlines, allowMissingColumns=True)
    closing_seqs = descending_slices.with_earlier(events, "closed_by", F.min, seq)

    seqs_by_grain = [
        F.min(F.when(F.col("grain") == index, F.col("closed_by")))
        for index in range(len(grains))
    ]
    lookup = scratch.land(
        closing_seqs.groupBy(*join_keys).agg(F.array(*seqs_by_grain).alias("closings"))
    )
    return join_lookup(bucketed_quotes, lookup, join_keys).drop("step")


def assign_windows_with_closing_seq(
    quotes: DataFrame,
    grains: Sequence[Grain] = GRAINS,
    scope: Sequence[str] = (),
    scratch: ScratchDir | None = None,
) -> DataFrame:
    """Return one row per quote and grain, with its window and `closed_by`, the `seq` that closed the window."""
    windows = [
        window_struct("record_ts", grain).withField(
            "closed_by", F.get("closings", index)
        )
        for index, grain in enumerate(grains)
    ]
    quote_columns = [name for name in quotes.columns if name not in WINDOW_COLUMNS]
    return with_closing_seqs(quotes, grains, scope, scratch).select(
        *quote_columns, F.inline(F.array(*windows))
    )


def is_closed() -> Column:
    """Return whether the window of an `assign_windows_with_closing_seq` row has closed by the end of the input."""
    return F.col("closed_by").isNotNull()


def is_late() -> Column:
    """Return whether the quote in an `assign_windows_with_closing_seq` row arrived after its window closed."""
    return is_closed() & (F.col("closed_by") < F.col("seq"))


def drop_late_quotes(
    quotes: DataFrame,
    grains: Sequence[Grain] = GRAINS,
    scope: Sequence[str] = (),
    scratch: ScratchDir | None = None,
) -> DataFrame:
    """Return the rows of `assign_windows_with_closing_seq` that arrived on time."""
    return assign_windows_with_closing_seq(quotes, grains, scope, scratch).filter(
        ~is_late()
    )


def build_closed_bars(quotes: DataFrame, grains: Sequence[Grain] = GRAINS) -> DataFrame:
    """Build the bars an aggregator with one global stream time would emit, excluding late quotes and open windows."""
    return reduce(DataFrame.union, build_closed_bars_by_grain(quotes, grains).values())


def build_closed_bars_by_grain(
    quotes: DataFrame,
    grains: Sequence[Grain] = GRAINS,
    scratch: ScratchDir | None = None,
) -> dict[Grain, DataFrame]:
    """Build the bars of `build_closed_bars` as one DataFrame per grain, sharing a single lookup."""
    quotes_with_closings = with_closing_seqs(quotes, grains, scratch=scratch)
    bars = {}
    for index, grain in enumerate(grains):
        on_time_quotes = quotes_with_closings.withColumn(
            "closed_by", F.get("closings", index)
        ).filter(is_closed() & ~is_late())
        bars[grain] = aggregate_partial_bars(
            assign_windows(on_time_quotes, [grain])
        ).select(*BAR_SCHEMA.names)
    return bars


def find_late_quotes(
    quotes: DataFrame,
    grains: Sequence[Grain] = GRAINS,
    scope: Sequence[str] = (),
    log: DataFrame | None = None,
) -> DataFrame:
    """Return one row per quote and grain for which it is late, with the `stream_time` at its arrival.

    Computing the exact stream time requires a scan in arrival order. If available, pass `log` (`quotes`
    before rejected records were filtered out), which is cheaper to sample.
    """
    slices = RangeSlices.of(quotes if log is None else log, scope, [F.col("seq")])
    quotes_with_stream_time = slices.with_earlier(
        quotes, "stream_time", F.max, F.col("record_ts")
    )
    return assign_windows(quotes_with_stream_time, grains).filter(
        F.col("closes_at") <= F.col("stream_time")
    )


def evaluate_grace_periods(
    quotes: DataFrame,
    grace_periods: Sequence[int] = CANDIDATE_GRACE_SECONDS,
    grains: Sequence[Grain] = GRAINS,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Report dropped quotes, dropped volume and affected bars per grain and candidate grace period in seconds."""
    grace_periods, scenario_keys, seq = (
        sorted(set(grace_periods)),
        ("window_label", "grace_seconds"),
        F.col("seq"),
    )
    scenarios = [
        replace(grain, grace_seconds=grace)
        for grain in grains
        for grace in grace_periods
    ]
    scenario_windows = [
        window_struct("record_ts", scenario)
        .withField("grace_seconds", F.lit(scenario.grace_seconds))
        .withField("closed_by", F.get("closings", index))
        for index, scenario in enumerate(scenarios)
    ]
    dropped_per_bar = (
        with_closing_seqs(quotes, scenarios, scope)
        .filter(F.array_min("closings") < seq)
        .select(seq, "symbol", "volume", F.inline(F.array(*scenario_windows)))
        .filter(is_late())
        .groupBy(*scenario_keys, "symbol", "window_start")
        .agg(F.count("*").alias("dropped"), sum_volumes("volume").alias("volume"))
    )
    scenario_defaults = (
        quotes.agg(
            F.count("*").alias("quotes"),
            F.lit(0).alias("dropped"),
            F.lit(0).alias("volume"),
        )
        .withColumn("window_label", F.explode(F.lit([grain.label for grain in grains])))
        .withColumn("grace_seconds", F.explode(F.lit(grace_periods)))
    )
    return (
        dropped_per_bar.unionByName(scenario_defaults, allowMissingColumns=True)
        .groupBy(*scenario_keys)
        .agg(
            F.max("quotes").alias("quotes"),
            F.sum("dropped").alias("dropped"),
            sum_volumes("volume").alias("dropped_volume"),
            F.count("symbol").alias("bars_affected"),
        )
    )
