"""Queries that run a streaming job over all available data in a table and return its output."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotebars.operators.payloads import decode_quotes, decode_records
from quotebars.operators.quotes import check_messages, clean_quotes
from quotebars.plans.inputs import AS_OF, stream_clean_ticks
from quotebars.schemas import BAR_SCHEMA, DEAD_LETTER_SCHEMA, STORED_BAR_SCHEMA
from quotebars.session import new_run_id
from quotebars.settings import (
    DAILY_TOPIC,
    DAY,
    DEAD_LETTER_TOPIC,
    MINUTE,
    MINUTE_TOPIC,
    TOPIC_TABLES,
)
from quotebars.sources.dataset import stream_table
from quotebars.sources.topics import FolderTopic
from quotebars.streaming import (
    aggregator,
    boards,
    live_tables,
    loader,
    ordered,
    resends,
    sessions,
)
from quotebars.streaming.app import StreamApp, await_all


def aggregate_in_folder(
    app: StreamApp,
    messages: DataFrame,
    now: datetime = AS_OF,
    quote_clock: aggregator.QuoteClock | None = None,
) -> DataFrame:
    """Run the aggregator with its topics in the application directory and return all bars emitted so far."""
    topics = {
        MINUTE: FolderTopic(app.path(MINUTE_TOPIC)),
        DAY: FolderTopic(app.path(DAILY_TOPIC)),
    }
    dead_letter_topic = FolderTopic(app.path(DEAD_LETTER_TOPIC))
    await_all(
        *aggregator.start_aggregator(
            app, messages, topics, dead_letter_topic, quote_clock, now
        )
    )
    bar_records = reduce(
        DataFrame.union, [topic.read(app.spark) for topic in topics.values()]
    )
    return decode_records(bar_records, F.col("raw"), STORED_BAR_SCHEMA).select(
        *STORED_BAR_SCHEMA.names
    )


def stream_quote_aggregator(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Run the aggregator on the message log and return the finalized minute and daily bars."""
    app = StreamApp(spark, new_run_id("aggregator"))
    return aggregate_in_folder(
        app, stream_table(spark, data_dir, "quote_messages"), now
    )


def stream_bars_quote_clock(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    max_ahead_seconds: int = 60,
) -> DataFrame:
    """Aggregate by event time, quarantining future-dated quotes, and return the finalized bars."""
    app = StreamApp(spark, new_run_id("quote_clock"))
    quote_clock = aggregator.QuoteClock(
        FolderTopic(app.path("future_dated")), max_ahead_seconds
    )
    return aggregate_in_folder(
        app, stream_table(spark, data_dir, "quote_messages"), now, quote_clock
    )


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dead letters that the aggregator emits for the message log."""
    app = StreamApp(spark, new_run_id("dead_letters"))
    topic = FolderTopic(app.path(DEAD_LETTER_TOPIC))
    validated = check_messages(stream_table(spark, data_dir, "quote_messages"))
    await_all(aggregator.start_dead_letters(app, validated, topic))
    return decode_records(topic.read(spark), F.col("raw"), DEAD_LETTER_SCHEMA).select(
        "seq", "msg_key", *DEAD_LETTER_SCHEMA.names
    )


def stream_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the loader on the topic records and return the union of the three serving tables."""
    tables = [
        route.table.read().withColumn("target_table", F.lit(TOPIC_TABLES[topic]))
        for topic, route in _run_loader(spark, data_dir).routes.items()
    ]
    loaded = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )
    return loaded.select(
        "target_table",
        "topic_partition",
        "topic_offset",
        *BAR_SCHEMA.names,
        *DEAD_LETTER_SCHEMA.names
    )


def stream_load_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic records that the loader quarantines, with the reason for each."""
    return _run_loader(spark, data_dir).quarantine.read().drop("msg_key", "msg_value")


def stream_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the latest day's leaderboards from the minute-bar topic and return them."""
    app = StreamApp(spark, new_run_id("boards"))
    await_all(
        boards.start_leaderboards(
            app, stream_table(spark, data_dir, "topic_records"), app.path("boards")
        )
    )
    return boards.open_leaderboard_table(spark, app.path("boards")).read()


def stream_bars_strict_grace(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return finalized minute bars per topic partition, enforcing the grace period on each individual quote."""
    app = StreamApp(spark, new_run_id("strict_bars"))
    await_all(
        ordered.start_strict_bars(
            app, stream_clean_ticks(spark, data_dir, now), app.path("bars")
        )
    )
    return ordered.open_partition_bar_table(spark, app.path("bars")).read()


def stream_price_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for closes that differ by more than 5% from the previous close of the same symbol and source."""
    app = StreamApp(spark, new_run_id("jump_alerts"))
    await_all(
        ordered.start_jump_alerts(
            app, stream_clean_ticks(spark, data_dir), app.path("alerts")
        )
    )
    return ordered.open_alert_table(spark, app.path("alerts")).read()


def stream_live_bars(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the live daily bar table, with incomplete days flagged as provisional."""
    app = StreamApp(spark, new_run_id("live_bars"))
    await_all(
        live_tables.start_live_bars(
            app, stream_clean_ticks(spark, data_dir, now), app.path("bars")
        )
    )
    return (
        live_tables.open_live_bar_table(spark, app.path("bars"))
        .read()
        .select(*BAR_SCHEMA.names, "provisional")
    )


def stream_latest_quotes(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the latest valid quote for each symbol in the message log."""
    app = StreamApp(spark, new_run_id("latest_quotes"))
    quotes = clean_quotes(
        decode_quotes(stream_table(spark, data_dir, "quote_messages")), now
    )
    await_all(live_tables.start_latest_quotes(app, quotes, app.path("quotes")))
    return live_tables.open_latest_quote_table(spark, app.path("quotes")).read()


def stream_resend_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message log without the duplicates caused by producer retries."""
    app = StreamApp(spark, new_run_id("resends"))
    topic = FolderTopic(app.path("messages"))
    await_all(
        resends.start_resend_filter(
            app, stream_table(spark, data_dir, "quote_messages"), topic
        )
    )
    return topic.read(spark).select("msg_key", "raw", "record_ts")


def stream_quote_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each symbol's quotes with a two-minute inactivity gap and return the closed sessions."""
    app = StreamApp(spark, new_run_id("sessions"))
    await_all(
        sessions.start_sessions(
            app, stream_clean_ticks(spark, data_dir), app.path("sessions")
        )
    )
    return spark.read.schema(sessions.SESSION_SCHEMA).parquet(app.path("sessions"))


def _run_loader(spark: SparkSession, data_dir: str) -> loader.Warehouse:
    app = StreamApp(spark, new_run_id("loader"))
    warehouse = loader.open_warehouse(spark, app.path("tables"))
    await_all(
        loader.start_loader(
            app, stream_table(spark, data_dir, "topic_records"), warehouse
        )
    )
    return warehouse
