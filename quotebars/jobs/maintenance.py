"""Maintenance jobs that repair, compact and archive stored data."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotebars.functions.times import utc_date
from quotebars.operators.bars import with_ingest_ts
from quotebars.operators.quotes import validate_quotes
from quotebars.operators.versions import (
    compact_bars,
    get_current_bars,
    extend_bars,
    replace_bars,
)
from quotebars.schemas import (
    DATE,
    LONG,
    STORED_BAR_SCHEMA,
    STRING,
    TEXT_RECORD_SCHEMA,
    build_schema,
)
from quotebars.session import checkpoint
from quotebars.settings import DAY, Grain
from quotebars.sources.tables import DayPartitionedTable, rebalance_for_write
from quotebars.sources.topics import to_text_records
from quotebars.sources.versioned import BatchId, VersionedTable, by_day, by_month

# `action` is the last operation on a bar: `kept` (unchanged since the initial load), `inserted`, `replaced` or `merged`.
MAINTAINED_BAR = build_schema(STORED_BAR_SCHEMA, action=STRING)
COMPACTED_BAR = build_schema(STORED_BAR_SCHEMA, copies=LONG, versions=LONG)

_ARCHIVE_FORMAT = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "encoding": "UTF-8",
}


def open_maintained_table(
    spark: SparkSession, path: str, grain: Grain
) -> VersionedTable:
    """Open a versioned table with one row per bar of `grain`, for use with `upsert_bars` and `merge_bars`."""
    partitioner = by_day if grain.seconds < DAY.seconds else by_month
    return VersionedTable(spark, path, MAINTAINED_BAR, partitioner("window_start"))


def initialize_table(stored_bars: DataFrame, table: VersionedTable) -> None:
    """Load the current version of each stored bar into a maintained table. Do nothing if it already has data."""
    if not table.parts():
        table.replace(get_current_bars(stored_bars).withColumn("action", F.lit("kept")))


def upsert_bars(
    rebuilt_bars: DataFrame, table: VersionedTable, now: datetime | None = None
) -> None:
    """Replace matching bars with `rebuilt_bars` and insert new windows. Rerunning produces the same bars."""
    _apply_changes(rebuilt_bars, table, replace_bars, None, now)


def merge_bars(
    new_bars: DataFrame,
    table: VersionedTable,
    batch_name: str,
    now: datetime | None = None,
) -> None:
    """Merge bars built from later quotes into the stored bars, unless `batch_name` was already applied."""
    batch_id = BatchId(f"merge {batch_name}")
    if not table.has_applied(batch_id):
        _apply_changes(new_bars, table, extend_bars, batch_id, now)


def _apply_changes(
    changes: DataFrame,
    table: VersionedTable,
    combine: Callable[[DataFrame, DataFrame], DataFrame],
    batch_id: BatchId | None,
    now: datetime | None,
) -> None:
    """Rewrite only the table partitions affected by `changes`."""
    changes = checkpoint(with_ingest_ts(changes, now))
    partitions = table.parts_of(changes)
    table.replace(combine(table.read(partitions), changes), partitions, batch_id)


def compact_table(stored_bars: DataFrame, target: str) -> DayPartitionedTable:
    """Write the current version of each bar to a new table partitioned by day."""
    table = DayPartitionedTable(
        stored_bars.sparkSession, target, COMPACTED_BAR, "window_start"
    )
    if table.days():
        raise FileExistsError(f"{target} already holds a table")
    table.append(compact_bars(stored_bars))
    return table


def split_quotes_by_validity(quotes: DataFrame, target: str) -> DataFrame:
    """Write decoded quotes to the new partitions `target/side=valid` and `target/side=rejected` in one pass.

    Returns all written rows, including the `side` and `error` columns.
    """
    validated = validate_quotes(quotes)
    labeled = validated.withColumn(
        "side", F.when(F.col("error").isNull(), "valid").otherwise("rejected")
    )
    labeled.write.partitionBy("side").parquet(target)
    return quotes.sparkSession.read.schema(labeled.schema).parquet(target)


def archive_records(records: DataFrame, target: str) -> None:
    """Write deduplicated topic records to a new gzipped JSON Lines archive, partitioned by topic and day."""
    text_records = (
        to_text_records(records).distinct().withColumn("day", utc_date("record_ts"))
    )
    writer = rebalance_for_write(text_records, "topic", "day").write.partitionBy(
        "topic", "day"
    )
    writer.options(**_ARCHIVE_FORMAT).json(target, compression="gzip")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read archived records with their `day` column. Filters on `topic` or `day` prune partitions."""
    return (
        spark.read.schema(build_schema(TEXT_RECORD_SCHEMA, day=DATE))
        .options(**_ARCHIVE_FORMAT)
        .json(path)
    )
