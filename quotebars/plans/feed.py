"""Queries on watchlists and feed responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotebars.jobs.end_to_end import run_pipeline
from quotebars.jobs.polling import accept_watchlists, read_landed_responses, poll_once
from quotebars.jobs.publishing import publish_responses
from quotebars.operators import dashboard, feed
from quotebars.operators.payloads import decode_records
from quotebars.schemas import QUOTE_SCHEMA
from quotebars.session import get_app_folder, new_temp_path, new_run_id
from quotebars.settings import MINUTE_TOPIC
from quotebars.sources.dataset import read_table
from quotebars.sources.feeds import RecordedFeed
from quotebars.sources.topics import FolderTopic


def feed_poll_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll all watchlists once against the recorded feed and return each request with its stored response."""
    output_dir = new_temp_path(spark, "poll")
    watchlists = accept_watchlists(
        read_table(spark, data_dir, "watchlists"), output_dir
    )
    poll_once(
        watchlists,
        RecordedFeed(read_table(spark, data_dir, "feed_responses")),
        output_dir,
    )
    return (
        read_landed_responses(spark, output_dir)
        .drop("fetched_at")
        .withColumn("answered", feed.is_http_success())
    )


def feed_quote_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feed responses as quote messages and return the decoded quotes."""
    output_dir = new_temp_path(spark, "feed_quotes")
    topic = FolderTopic(f"{output_dir}/quotes")
    responses, watchlists = (
        read_table(spark, data_dir, name) for name in ("feed_responses", "watchlists")
    )
    publish_responses(responses, topic, f"{output_dir}/skipped", watchlists)
    quotes = decode_records(topic.read(spark), F.col("raw"), QUOTE_SCHEMA)
    return quotes.select(
        F.col("seq").alias("response_id"), "msg_key", *QUOTE_SCHEMA.names
    )


def feed_to_top_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feed responses through the producer, aggregator and loader, and return the top-volume panel."""
    app_id = new_run_id("end_to_end")
    warehouse = run_pipeline(
        read_table(spark, data_dir, "feed_responses"),
        app_id,
        get_app_folder(spark, app_id),
    )
    return dashboard.top_volumes(warehouse.routes[MINUTE_TOPIC].table.read_latest_day())


def feed_response_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed response with its parsed fields and outcome, for diagnosing skipped responses."""
    return feed.check_responses(read_table(spark, data_dir, "feed_responses"))


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize request outcomes per symbol and day, including skipped responses that never become dead letters."""
    return feed.summarize_feed_outcomes(read_table(spark, data_dir, "feed_responses"))


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages of three or more consecutive failed requests per watchlist and symbol."""
    return feed.find_outages(read_table(spark, data_dir, "feed_responses"))
