"""Streaming jobs that compare each quote with earlier ones. Micro-batches must arrive in `seq` order.

Keyed streaming state would route all rows of a hot partition or symbol through one task. These jobs instead run the
batch operators on each micro-batch and store their small state in a table. They write the output first,
idempotently, and commit the state last, so they can safely be interrupted at any point.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotebars.functions.numbers import LONG_MIN, is_valid_price
from quotebars.operators.bars import WINDOW_KEY, to_partial_bars, merge_partial_bars
from quotebars.operators.lateness import drop_late_quotes, is_closed
from quotebars.operators.snapshots import SERIES_KEY, find_price_jumps
from quotebars.schemas import (
    BAR_SCHEMA,
    DOUBLE,
    TIMESTAMP,
    INT,
    LONG,
    PARTIAL_BAR_SCHEMA,
    PRICE_COLUMNS,
    STRING,
    build_schema,
)
from quotebars.session import ScratchDir, cached
from quotebars.settings import MINUTE, Grain
from quotebars.sources.tables import DayPartitionedTable
from quotebars.sources.versioned import BatchId, VersionedTable
from quotebars.streaming.app import StreamApp

PARTITION_BAR_SCHEMA = build_schema(build_schema(topic_partition=INT), BAR_SCHEMA)

_OPEN_BAR_SCHEMA = build_schema(PARTIAL_BAR_SCHEMA, topic_partition=INT)
_LAST_CLOSE_SCHEMA = build_schema(
    seq=LONG, symbol=STRING, source=STRING, record_ts=TIMESTAMP, close=DOUBLE
)

ALERT_SCHEMA = build_schema(
    _LAST_CLOSE_SCHEMA, previous_seq=LONG, previous_close=DOUBLE, jump=DOUBLE
)


def open_partition_bar_table(spark: SparkSession, path: str) -> DayPartitionedTable:
    """Open the output table of `start_strict_bars`."""
    return DayPartitionedTable(spark, path, PARTITION_BAR_SCHEMA, "window_start")


def open_alert_table(spark: SparkSession, path: str) -> DayPartitionedTable:
    """Open the output table of `start_jump_alerts`."""
    return DayPartitionedTable(spark, path, ALERT_SCHEMA, "record_ts")


def start_strict_bars(
    app: StreamApp, quotes: DataFrame, target: str, grain: Grain = MINUTE
) -> StreamingQuery:
    """Append finalized bars per topic partition, advancing each partition's stream time quote by quote.

    Unlike with a Spark watermark, the result is independent of micro-batch boundaries. The open bars are the only
    state: a partition's latest quote is always in an open bar, so they also record its stream time.
    """
    output_table = open_partition_bar_table(app.spark, target)
    state_table = VersionedTable(
        app.spark, app.path("open_bars"), _OPEN_BAR_SCHEMA, private=True
    )
    partition_cols = ["topic_partition"]

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        if state_table.has_applied(batch_id):
            return
        with cached(batch_df), ScratchDir(app.spark, "strict_bars") as scratch:
            # Treat each open bar as a single quote that arrived before this micro-batch.
            open_bars = state_table.read().withColumns(
                {"seq": F.lit(LONG_MIN), "record_ts": F.col("latest_ts")}
            )
            partial_bars = to_partial_bars(batch_df).unionByName(
                open_bars, allowMissingColumns=True
            )
            on_time_df = drop_late_quotes(
                partial_bars, [grain], partition_cols, scratch
            )
            bars = scratch.land(
                merge_partial_bars(
                    on_time_df, [*WINDOW_KEY, *partition_cols, "closed_by"]
                )
            )
            output_table.append_new(
                bars.filter(is_closed()), ["symbol", "window_start", *partition_cols]
            )
            state_table.replace(bars.filter(~is_closed()), batch=batch_id)

    input_df = quotes.select(
        "seq",
        *partition_cols,
        "record_ts",
        *SERIES_KEY,
        *PRICE_COLUMNS,
        "volume",
        "event_time_ms"
    )
    return app.for_each_delivery("strict_bars", input_df, process_batch)


def start_jump_alerts(
    app: StreamApp, quotes: DataFrame, target: str, threshold: float = 0.05
) -> StreamingQuery:
    """Append an alert when a close moves more than `threshold` from the previous close for its symbol and source."""
    output_table = open_alert_table(app.spark, target)
    state_table = VersionedTable(
        app.spark, app.path("last_closes"), _LAST_CLOSE_SCHEMA, private=True
    )
    latest_aggs = [
        F.max_by(name, "seq").alias(name)
        for name in _LAST_CLOSE_SCHEMA.names
        if name not in SERIES_KEY
    ]

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        if state_table.has_applied(batch_id):
            return
        with cached(batch_df.unionByName(state_table.read())) as closes:
            with cached(find_price_jumps(closes, threshold)) as alerts:
                output_table.append_new(alerts, ["seq"])
            state_table.replace(
                closes.groupBy(*SERIES_KEY).agg(*latest_aggs), batch=batch_id
            )

    valid_closes = quotes.filter(is_valid_price(F.col("close"))).select(
        *_LAST_CLOSE_SCHEMA.names
    )
    return app.for_each_delivery("jump_alerts", valid_closes, process_batch)
