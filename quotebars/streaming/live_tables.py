"""Tables maintained by streaming upserts. Results are independent of micro-batch boundaries and arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotebars.functions.times import add_seconds
from quotebars.operators.bars import (
    aggregate_partial_bars,
    assign_windows,
    merge_partial_bars,
)
from quotebars.schemas import (
    BOOLEAN,
    DOUBLE,
    TIMESTAMP,
    LONG,
    PARTIAL_BAR_SCHEMA,
    PRICE_COLUMNS,
    STRING,
    build_schema,
)
from quotebars.session import cached
from quotebars.settings import DAY
from quotebars.sources.versioned import BatchId, VersionedTable, by_day
from quotebars.streaming.app import StreamApp

LIVE_BAR_SCHEMA = build_schema(PARTIAL_BAR_SCHEMA, provisional=BOOLEAN)
LATEST_QUOTE_SCHEMA = build_schema(
    symbol=STRING,
    seq=LONG,
    record_ts=TIMESTAMP,
    **dict.fromkeys(PRICE_COLUMNS, DOUBLE),
    volume=LONG,
    source=STRING,
    event_time_ms=LONG,
)


def open_live_bar_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the table maintained by `start_live_bars`."""
    return VersionedTable(spark, path, LIVE_BAR_SCHEMA, by_day("window_start"))


def open_latest_quote_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the table maintained by `start_latest_quotes`."""
    return VersionedTable(spark, path, LATEST_QUOTE_SCHEMA)


def start_live_bars(app: StreamApp, quotes: DataFrame, target: str) -> StreamingQuery:
    """Upsert daily bars from a stream of clean quotes, marked `provisional` until the day's grace period ends.

    Late quotes are never dropped. The table is the only state, and each micro-batch rewrites only the day
    partitions that it has quotes for or may have finalized.
    """
    table = open_live_bar_table(app.spark, target)

    def upsert(batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(aggregate_partial_bars(assign_windows(batch_df, [DAY]))) as updates:
            # Only the latest day and, during its first minutes, the previous day can be provisional.
            provisional_bars = table.read(table.parts()[-2:]).filter("provisional")
            affected_days = table.parts_of(
                updates.select("window_start").union(
                    provisional_bars.select("window_start")
                )
            )
            partial_bars = updates.unionByName(
                table.read(affected_days).drop("provisional")
            )
            is_provisional = (
                add_seconds("window_end", DAY.grace_seconds)
                > partial_bars.agg(F.max("latest_ts")).scalar()
            )
            table.replace(
                merge_partial_bars(partial_bars).withColumn(
                    "provisional", is_provisional
                ),
                affected_days,
                batch_id,
            )

    return app.for_each_delivery("live_bars", quotes, upsert, owned=target)


def start_latest_quotes(
    app: StreamApp, quotes: DataFrame, target: str
) -> StreamingQuery:
    """Upsert the latest clean quote per symbol, by `record_ts` then `seq`. Late quotes never overwrite newer ones."""
    table = open_latest_quote_table(app.spark, target)
    latest_quote = F.max_by(
        F.struct(*LATEST_QUOTE_SCHEMA.names), F.struct("record_ts", "seq")
    ).alias("quote")

    def upsert(batch_df: DataFrame, batch_id: BatchId) -> None:
        candidates = batch_df.unionByName(table.read())
        table.replace(
            candidates.groupBy("symbol").agg(latest_quote).select("quote.*"),
            batch=batch_id,
        )

    return app.for_each_delivery(
        "latest_quotes", quotes.select(*LATEST_QUOTE_SCHEMA.names), upsert, owned=target
    )
