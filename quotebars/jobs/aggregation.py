"""Batch versions of the aggregator for bounded historical data."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from quotebars.operators.bars import Clock, build_bars, with_ingest_ts
from quotebars.operators.lateness import build_closed_bars_by_grain
from quotebars.operators.quotes import check_messages, split_valid
from quotebars.schemas import (
    DEAD_LETTER_SCHEMA,
    LONG,
    STORED_BAR_SCHEMA,
    STRING,
    build_schema,
)
from quotebars.session import ScratchDir, run_concurrently
from quotebars.settings import GRAINS, Grain
from quotebars.sources.lines import open_lines
from quotebars.sources.versioned import VersionedTable, by_day

KEYED_DEAD_LETTER = build_schema(
    build_schema(seq=LONG, msg_key=STRING), DEAD_LETTER_SCHEMA
)


@dataclass(frozen=True)
class BarStore:
    """The output tables of a batch job, stored under `path`. A rerun overwrites each table atomically."""

    spark: SparkSession
    path: str

    def bars(self, grain: Grain) -> VersionedTable:
        """Return the bar table for `grain`, partitioned by day."""
        return VersionedTable(
            self.spark,
            f"{self.path}/bars_{grain.label}",
            STORED_BAR_SCHEMA,
            by_day("window_start"),
        )

    def dead_letters(self) -> VersionedTable:
        """Return the dead-letter table of rejected messages."""
        return VersionedTable(
            self.spark, f"{self.path}/dead_letters", KEYED_DEAD_LETTER
        )

    def read_bars(self, grains: Sequence[Grain] = GRAINS) -> DataFrame:
        """Read and union the bar tables for `grains`."""
        return reduce(DataFrame.union, [self.bars(grain).read() for grain in grains])

    def write(
        self, bars: Mapping[Grain, DataFrame], rejects: DataFrame, now: datetime | None
    ) -> None:
        """Overwrite each grain's bar table and the dead-letter table."""
        writes = [(self.bars(grain), df) for grain, df in bars.items()] + [
            (self.dead_letters(), rejects)
        ]
        run_concurrently(
            self.spark,
            [partial(table.replace, with_ingest_ts(df, now)) for table, df in writes],
        )


def aggregate_messages(
    messages: DataFrame,
    store: BarStore,
    grains: Sequence[Grain] = GRAINS,
    clock: Clock = "record",
    now: datetime | None = None,
) -> None:
    """Write bars and dead letters for all `messages`, including late quotes and windows that are still open."""
    with ScratchDir(store.spark, "checked") as scratch:
        quotes, rejects = split_valid(scratch.land(check_messages(messages, now)))
        store.write(
            {grain: build_bars(quotes, [grain], clock) for grain in grains},
            rejects,
            now,
        )


def replay_messages(
    messages: DataFrame,
    store: BarStore,
    grains: Sequence[Grain] = GRAINS,
    now: datetime | None = None,
) -> None:
    """Write the dead letters and exactly the bars that a record-at-a-time aggregator would have emitted."""
    with ScratchDir(store.spark, "checked") as scratch:
        quotes, rejects = split_valid(scratch.land(check_messages(messages, now)))
        store.write(build_closed_bars_by_grain(quotes, grains, scratch), rejects, now)


def backfill_files(
    input_dir: str, store: BarStore, now: datetime, deliveries: DataFrame | None = None
) -> None:
    """Backfill bars by event time from a directory of quote files; see `open_lines` for the read order.

    `now` is the fallback for quotes with no parseable timestamp. Reruns with the same value produce the same tables.
    """
    with open_lines(store.spark, input_dir, deliveries) as lines:
        messages = lines.withColumnRenamed("file_name", "msg_key").drop("line_number")
        aggregate_messages(messages, store, clock="quote", now=now)
