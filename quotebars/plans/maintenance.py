"""Queries that run a maintenance job on a copy of the stored data and return its output."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotebars.jobs import maintenance, publishing
from quotebars.operators.bars import daily_bars, minute_bars
from quotebars.operators.payloads import decode_quotes, decode_records
from quotebars.operators.quotes import normalize_quotes
from quotebars.plans.inputs import AS_OF, read_clean_ticks
from quotebars.schemas import (
    BAR_SCHEMA,
    QUOTE_SCHEMA,
    STORED_BAR_SCHEMA,
    STRING,
    TEXT_RECORD_SCHEMA,
    build_schema,
)
from quotebars.session import new_temp_path
from quotebars.settings import DAILY_TOPIC, DAY, MINUTE, MINUTE_TOPIC
from quotebars.sources.dataset import read_table
from quotebars.sources.topics import FolderTopic

_BAR_TOPICS = {"minute_bars": MINUTE_TOPIC, "daily_bars": DAILY_TOPIC}


def topic_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic records and read them back as deduplicated text records."""
    archive_path = new_temp_path(spark, "archive")
    maintenance.archive_records(
        read_table(spark, data_dir, "topic_records"), archive_path
    )
    # A partition directory cannot encode an empty topic name, so it is read back as null.
    return (
        maintenance.read_archive(spark, archive_path)
        .fillna({"topic": ""})
        .select(*TEXT_RECORD_SCHEMA.names)
    )


def balanced_topic_publish(
    spark: SparkSession, data_dir: str, partitions: int = 8
) -> DataFrame:
    """Publish the message log with partitions balanced by bytes; return each message with its partition and offset."""
    topic = FolderTopic(new_temp_path(spark, "balanced"))
    publishing.publish_balanced(
        read_table(spark, data_dir, "quote_messages"), topic, partitions
    )
    published = topic.read(spark, publishing.MESSAGE_WITH_OFFSET)
    return published.select(
        "seq", "topic_partition", "topic_offset", "msg_key", "raw", "record_ts"
    )


def bar_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish both bar tables and decode the messages, keeping the window bounds as serialized strings."""
    output_dir = new_temp_path(spark, "republished")
    published = []
    for table_name, topic_name in _BAR_TOPICS.items():
        topic = FolderTopic(f"{output_dir}/{topic_name}")
        publishing.republish_bars(read_table(spark, data_dir, table_name), topic)
        published.append(topic.read(spark).withColumn("topic", F.lit(topic_name)))
    wire_schema = build_schema(
        **{
            f.name: STRING if f.name in ("window_start", "window_end") else f.dataType
            for f in STORED_BAR_SCHEMA
        }
    )
    decoded = decode_records(
        reduce(DataFrame.union, published), F.col("raw"), wire_schema
    )
    return decoded.select("topic", "msg_key", *wire_schema.names)


def minute_bar_upsert(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Upsert bars rebuilt from the quotes into a copy of the minute table and return the result."""
    table = maintenance.open_maintained_table(
        spark, new_temp_path(spark, "minute_bars"), MINUTE
    )
    maintenance.initialize_table(read_table(spark, data_dir, "minute_bars"), table)
    maintenance.upsert_bars(minute_bars(read_clean_ticks(spark, data_dir, now)), table)
    return table.read().select(*BAR_SCHEMA.names, "action")


def daily_bar_merge(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Merge the quotes into a copy of the daily table as one incremental batch and return the result."""
    table = maintenance.open_maintained_table(
        spark, new_temp_path(spark, "daily_bars"), DAY
    )
    maintenance.initialize_table(read_table(spark, data_dir, "daily_bars"), table)
    maintenance.merge_bars(
        daily_bars(read_clean_ticks(spark, data_dir, now)), table, "quote_ticks"
    )
    return table.read().select(*BAR_SCHEMA.names, "action")


def bar_table_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact both bar tables to one row per bar, with each bar's original copy and version counts."""
    output_dir = new_temp_path(spark, "compacted")
    tables = [
        maintenance.compact_table(
            read_table(spark, data_dir, name), f"{output_dir}/{name}"
        )
        for name in _BAR_TOPICS
    ]
    return reduce(DataFrame.union, [table.read() for table in tables])


def dead_letter_replay(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Replay the recoverable dead letters and return the quotes decoded from the republished messages."""
    output_dir = new_temp_path(spark, "recovered")
    topic = FolderTopic(f"{output_dir}/quotes")
    publishing.recover_dead_letters(
        read_table(spark, data_dir, "dead_letters"), topic, f"{output_dir}/still_dead"
    )
    return normalize_quotes(decode_quotes(topic.read(spark)), now).select(
        F.col("record_ts").alias("refused_at"),
        F.col("raw").alias("repaired"),
        *QUOTE_SCHEMA.names,
        "event_time_ms",
    )
