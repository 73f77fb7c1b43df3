"""Top-volume and top-mover leaderboards, updated incrementally from the minute-bar topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotebars.functions.numbers import rounded_percent_change, sum_volumes
from quotebars.functions.times import utc_date
from quotebars.operators.dashboard import build_leaderboards
from quotebars.operators.messages import BAR_SPEC, validate_records
from quotebars.schemas import DATE, DOUBLE, TIMESTAMP, INT, LONG, STRING, build_schema
from quotebars.session import cached
from quotebars.settings import LEADERBOARD_SIZE, MINUTE_TOPIC
from quotebars.sources.tables import DayPartitionedTable
from quotebars.sources.versioned import BatchId, VersionedTable
from quotebars.streaming.app import StreamApp

LEADERBOARD_SCHEMA = build_schema(
    day=DATE,
    symbol=STRING,
    total_volume=LONG,
    pct_change=DOUBLE,
    volume_rank=INT,
    mover_rank=INT,
)

_POSITION_SCHEMA = build_schema(
    topic_offset=LONG, topic_partition=INT, record_ts=TIMESTAMP
)
# A candidate for the day's opening or closing price. Fields are ordered so that max() selects the right one.
_PRICE_CANDIDATE_SCHEMA = build_schema(
    build_schema(precedence=LONG), _POSITION_SCHEMA, price=DOUBLE
)
_TOTAL_SCHEMA = build_schema(
    day=DATE,
    symbol=STRING,
    total_volume=LONG,
    opening=_PRICE_CANDIDATE_SCHEMA,
    closing=_PRICE_CANDIDATE_SCHEMA,
)
_PROCESSED_OFFSET_SCHEMA = build_schema(
    _POSITION_SCHEMA, window_start=TIMESTAMP, delivery=LONG
)


def open_leaderboard_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the table maintained by `start_leaderboards`."""
    return VersionedTable(spark, path, LEADERBOARD_SCHEMA)


def start_leaderboards(
    app: StreamApp,
    records: DataFrame,
    target: str,
    topic: str = MINUTE_TOPIC,
    size: int = LEADERBOARD_SIZE,
) -> StreamingQuery:
    """Overwrite the latest day's leaderboards after each micro-batch of topic records.

    The state consists of that day's running totals per symbol and the offsets already processed. Both reset
    when a later day arrives, so historical data is never reread.
    """
    leaderboard_table = open_leaderboard_table(app.spark, target)
    totals_table = VersionedTable(
        app.spark, app.path("day_totals"), _TOTAL_SCHEMA, private=True
    )
    offsets_table = DayPartitionedTable(
        app.spark, app.path("counted"), _PROCESSED_OFFSET_SCHEMA, "window_start"
    )

    def update_totals(bars: DataFrame, batch_id: BatchId) -> None:
        stored_totals = totals_table.read()
        dates_df = bars.select("day", "record_ts").unionByName(
            stored_totals.select("day"), allowMissingColumns=True
        )
        latest_day, min_record_micros = dates_df.agg(
            F.max("day").cast("string"), F.unix_micros(F.min("record_ts"))
        ).first()
        if min_record_micros is None:
            return
        is_latest_day = F.col("day").cast("string") == latest_day
        recent_offsets = offsets_table.read([latest_day]).filter(
            F.col("record_ts") >= F.timestamp_micros(F.lit(min_record_micros))
        )
        # Ignore offsets written by a failed attempt at this micro-batch: they were never applied to the totals.
        processed_offsets = recent_offsets.filter(F.col("delivery") < batch_id.number)
        new_bars = (
            bars.filter(is_latest_day)
            .distinct()
            .join(processed_offsets, _POSITION_SCHEMA.names, "left_anti")
        )
        offsets_table.append(
            new_bars.withColumn("delivery", F.lit(batch_id.number).cast("bigint"))
        )
        totals_table.replace(
            _merge_totals(
                _to_partial_totals(new_bars).unionByName(
                    stored_totals.filter(is_latest_day)
                )
            ),
            batch=batch_id,
        )

    def refresh_leaderboards(batch_df: DataFrame, batch_id: BatchId) -> None:
        if not totals_table.has_applied(batch_id):
            with cached(batch_df):
                update_totals(batch_df, batch_id)
        pct_change = rounded_percent_change(
            F.col("opening.price"), F.col("closing.price")
        )
        leaderboard_table.replace(
            build_leaderboards(
                totals_table.read().withColumn("pct_change", pct_change), size
            ),
            batch=batch_id,
        )

    bars = (
        validate_records(records.filter(F.col("topic") == topic), BAR_SPEC)
        .filter(F.col("flaw").isNull())
        .withColumn("day", utc_date("window_start"))
        .select(
            *_POSITION_SCHEMA.names,
            "day",
            "symbol",
            "window_start",
            "open",
            "close",
            "volume_sum"
        )
    )
    return app.for_each_delivery("boards", bars, refresh_leaderboards, owned=target)


def _to_partial_totals(bars: DataFrame) -> DataFrame:
    start_micros = F.unix_micros("window_start")
    price_candidates = [
        F.struct(
            precedence.alias("precedence"),
            *_POSITION_SCHEMA.names,
            F.col(price_col).alias("price")
        ).alias(name)
        for name, precedence, price_col in (
            ("opening", -start_micros, "open"),
            ("closing", start_micros, "close"),
        )
    ]
    return bars.select(
        "day",
        "symbol",
        F.coalesce("volume_sum", F.lit(0)).alias("total_volume"),
        *price_candidates
    )


def _merge_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("day", "symbol").agg(
        sum_volumes("total_volume").alias("total_volume"),
        F.max("opening").alias("opening"),
        F.max("closing").alias("closing"),
    )
