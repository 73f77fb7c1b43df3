"""Batch commands that build or repair tables."""

from argparse import Namespace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quotebars.cli.options import Commands, topic_from_args
from quotebars.jobs import aggregation, maintenance
from quotebars.jobs.end_to_end import run_pipeline
from quotebars.operators.bars import build_bars
from quotebars.operators.quotes import clean_quotes
from quotebars.schemas import (
    FEED_RESPONSE_SCHEMA,
    STORED_BAR_SCHEMA,
    TICK_SCHEMA,
    TOPIC_RECORD_SCHEMA,
)
from quotebars.settings import GRAINS
from quotebars.sources.stored import read_stored
from quotebars.sources.versioned import VersionedTable

_GRAINS_BY_LABEL = {grain.label: grain for grain in GRAINS}


def run_all(spark: SparkSession, args: Namespace) -> None:
    """Run the producer, aggregator and loader on a table of feed responses."""
    run_pipeline(
        read_stored(spark, args.responses, FEED_RESPONSE_SCHEMA),
        args.app_id,
        args.target,
    )


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill bar tables by event time from a directory of quote files."""
    aggregation.backfill_files(
        args.folder, aggregation.BarStore(spark, args.target), args.now
    )


def replay(spark: SparkSession, args: Namespace) -> None:
    """Replay a message topic to rebuild the bars that a record-at-a-time aggregator would have emitted."""
    aggregation.replay_messages(
        topic_from_args(args.topic, args).read(spark),
        aggregation.BarStore(spark, args.target),
    )


def upsert(spark: SparkSession, args: Namespace) -> None:
    """Rebuild bars from a table of quotes and upsert them into a maintained table."""
    maintenance.upsert_bars(
        _build_bars_from_args(spark, args), _open_maintained_table(spark, args)
    )


def merge(spark: SparkSession, args: Namespace) -> None:
    """Incrementally merge a table of later quotes into the bars of a maintained table."""
    maintenance.merge_bars(
        _build_bars_from_args(spark, args),
        _open_maintained_table(spark, args),
        args.batch,
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a bar table into a new table with only the current row for each bar."""
    maintenance.compact_table(
        read_stored(spark, args.table, STORED_BAR_SCHEMA), args.target
    )


def archive(spark: SparkSession, args: Namespace) -> None:
    """Write a table of binary topic records to a new text archive."""
    maintenance.archive_records(
        read_stored(spark, args.records, TOPIC_RECORD_SCHEMA), args.target
    )


def add_commands(registry: Commands) -> None:
    """Register the batch commands."""
    parser = registry.add(run_all, "responses", "target")
    parser.add_argument(
        "--app-id", required=True, help="names the progress and state to resume from"
    )

    parser = registry.add(backfill, "folder", "target")
    parser.add_argument(
        "--now",
        type=datetime.fromisoformat,
        required=True,
        help="the instant for undated quotes",
    )

    registry.add(replay, "topic", "target", topics=True)

    upsert_parser = registry.add(upsert, "quotes", "target")
    merge_parser = registry.add(merge, "quotes", "target")
    merge_parser.add_argument(
        "--batch",
        required=True,
        help="a name for these quotes; each name is merged only once",
    )
    for parser in (upsert_parser, merge_parser):
        parser.add_argument("--grain", choices=_GRAINS_BY_LABEL, required=True)
        parser.add_argument(
            "--start-from",
            metavar="TABLE",
            help="stored bars with which a new target begins",
        )

    registry.add(compact, "table", "target")
    registry.add(archive, "records", "target")


def _build_bars_from_args(spark: SparkSession, args: Namespace) -> DataFrame:
    return build_bars(
        clean_quotes(read_stored(spark, args.quotes, TICK_SCHEMA)),
        [_GRAINS_BY_LABEL[args.grain]],
    )


def _open_maintained_table(spark: SparkSession, args: Namespace) -> VersionedTable:
    table = maintenance.open_maintained_table(
        spark, args.target, _GRAINS_BY_LABEL[args.grain]
    )
    if args.start_from:
        maintenance.initialize_table(
            read_stored(spark, args.start_from, STORED_BAR_SCHEMA), table
        )
    return table
